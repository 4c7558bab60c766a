"""Table schemas and the constants the pipeline runs with.

Column names follow the alert feed and the cleaning job's output; the Spanish
names of the clean and report relations are part of the data contract that
downstream readers rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 columns of the flat alert export, in file order, with their declared
# types (the export itself is all text; these are the types after loading).
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("country", T.StringType()),
    ("nThumbsUp", T.FloatType()),
    ("city", T.StringType()),
    ("reportRating", T.IntegerType()),
    ("reportByMunicipalityUser", T.StringType()),
    ("reliability", T.IntegerType()),
    ("tipo", T.StringType()),
    ("fromNodeId", T.StringType()),
    ("uuid", T.StringType()),
    ("speed", T.IntegerType()),
    ("reportMood", T.IntegerType()),
    ("subtype", T.StringType()),
    ("street", T.StringType()),
    ("additionalInfo", T.StringType()),
    ("toNodeId", T.StringType()),
    ("id", T.StringType()),
    ("nComments", T.FloatType()),
    ("reportBy", T.StringType()),
    ("inscale", T.StringType()),
    ("comments", T.StringType()),
    ("confidence", T.IntegerType()),
    ("roadType", T.IntegerType()),
    ("magvar", T.IntegerType()),
    ("wazeData", T.StringType()),
    ("location", T.StringType()),
    ("pubMillis", T.LongType()),
    ("provider", T.StringType()),
    ("providerId", T.StringType()),
    ("reportDescription", T.StringType()),
    ("imageUrl", T.StringType()),
    ("imageId", T.StringType()),
    ("nImages", T.IntegerType()),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_NAMES])
RAW_TYPED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType([
    T.StructField("comuna", T.StringType(), True),
    T.StructField("tipo_incidente", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("descripcion", T.StringType(), True),
    T.StructField("votos_positivos", T.DoubleType(), True),
    T.StructField("confiabilidad", T.IntegerType(), True),
    T.StructField("identificador_unico", T.StringType(), True),
])

# The report job reads the clean file back by its first six columns, with the
# votes as a single-precision float.
CLEAN_READBACK_SCHEMA = T.StructType([
    T.StructField("comuna", T.StringType(), True),
    T.StructField("tipo_incidente", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("descripcion", T.StringType(), True),
    T.StructField("votos_positivos", T.FloatType(), True),
    T.StructField("confiabilidad", T.IntegerType(), True),
])

POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("body", T.StringType(), True),
])

STORE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType(), False),
    T.StructField("poll_id", T.LongType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("doc", T.StringType(), False),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("uuid", T.StringType(), False),
    T.StructField("ts_ms", T.LongType(), False),
])

# Report folder names, as the report consumers expect them.
REPORT_BY_COMMUNE_TYPE = "conteo_por_comuna_tipo"
REPORT_BY_DAY_TYPE = "conteo_temporal"

MS_PER_DAY = 1000 * 60 * 60 * 24

# The collector stops admitting polls once a run has inserted this many alerts.
INGEST_CAP = 10500
# The id listing of the lookup service returns at most this many ids.
ID_LIST_LIMIT = 10000
# Cache time-to-live of the lookup service, in seconds.
CACHE_TTL_SECONDS = 300
# Time-to-live settings compared by the hit-rate report, in seconds.
TTL_CHOICES_SECONDS = (60, 300, 900, 3600)

# The collector's default map box over central Santiago (degrees).
DEFAULT_BOX = {
    "top": -33.44067122117045,
    "bottom": -33.44347517754554,
    "left": -70.6693357229233,
    "right": -70.64532458782197,
}
