"""Cleaning the flat alert export into normalised incidents.

raw (32 text columns) -> typed -> keep rows with type, commune and time ->
normalise seven columns -> drop exact repeats. Validation comes before
trimming: a commune of spaces only passes and becomes ``''``. The repeat
removal covers all seven columns including the id, so the same alert with
other votes stays twice and two ids with equal fields both stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.functions.numbers import lenient_number
from roadpulse.functions.text import default_if_null, empty_to_null, lower_text, trim_text

REQUIRED = ("tipo", "city", "pubMillis")


def type_raw(raw: DataFrame) -> DataFrame:
    """Give the 32 text columns their declared types.

    Text keeps its value except that ``''`` becomes null; numbers parse
    leniently (padding ignored, decimal text truncated for integers, ``'NaN'``
    kept for floats, anything else null). Rows are never dropped.
    """
    cols = []
    for name, dtype in schemas.RAW_COLUMNS:
        c = F.col(name).cast("string")
        if name in raw.columns:
            value = empty_to_null(c) if dtype.typeName() == "string" else lenient_number(c, dtype)
        else:
            value = F.lit(None)
        cols.append(value.cast(dtype).alias(name))
    return raw.select(*cols)


def filter_required(typed: DataFrame, cols: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Keep rows whose required columns are all non-null."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def normalize(valid: DataFrame) -> DataFrame:
    """Project the seven clean columns: trimmed, lower-cased keys; defaults for
    missing description, votes and reliability; the id as it is.

    Adding zero turns -0.0 votes into 0.0, which streams would otherwise keep apart.
    """
    return valid.select(
        lower_text(trim_text(F.col("city"))).alias("comuna"),
        lower_text(trim_text(F.col("tipo"))).alias("tipo_incidente"),
        F.col("pubMillis").cast("long").alias("timestamp"),
        default_if_null(trim_text(F.col("reportDescription")), "").alias("descripcion"),
        (default_if_null(F.col("nThumbsUp").cast("double"), 0.0) + 0.0).alias("votos_positivos"),
        default_if_null(F.col("reliability"), 0).cast("int").alias("confiabilidad"),
        F.col("uuid").alias("identificador_unico"),
    )


def distinct_incidents(clean: DataFrame) -> DataFrame:
    """Collapse rows equal in all seven columns (a hash aggregate with a
    map-side partial step, so repeated rows shrink before the shuffle)."""
    return clean.distinct()


def clean_rows(raw: DataFrame) -> DataFrame:
    """Type, validate and normalise, keeping repeats (the streaming jobs
    de-duplicate with checkpointed state instead)."""
    return raw.transform(type_raw).transform(filter_required).transform(normalize)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The cleaning job: type, validate, normalise, de-duplicate."""
    return clean_rows(raw).transform(distinct_incidents)


def raw_alert_rejects(raw: DataFrame) -> DataFrame:
    """Rows the cleaning drops before normalising, with the first failing reason.

    ``no_tipo``, then ``no_city``, then ``no_pubMillis`` (missing or not a
    number). Raw text of city, tipo, pubMillis and uuid is carried unchanged.
    """
    typed_time = lenient_number(F.col("pubMillis").cast("string"), schemas.RAW_TYPED_SCHEMA["pubMillis"].dataType)
    tipo = empty_to_null(F.col("tipo"))
    city = empty_to_null(F.col("city"))
    reason = (
        F.when(tipo.isNull(), F.lit("no_tipo"))
        .when(city.isNull(), F.lit("no_city"))
        .when(typed_time.isNull(), F.lit("no_pubMillis"))
    )
    return (
        raw.select(
            reason.alias("reason"),
            F.col("city").cast("string").alias("city"),
            F.col("tipo").cast("string").alias("tipo"),
            F.col("pubMillis").cast("string").alias("pubMillis"),
            F.col("uuid").cast("string").alias("uuid"),
        )
        .where(F.col("reason").isNotNull())
    )
