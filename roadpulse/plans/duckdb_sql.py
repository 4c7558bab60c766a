"""DuckDB expressions shared by the SQL statements that state, independently
of Spark, what each job returns. Tests run those statements in DuckDB over the
same tables and compare results with the Spark jobs."""

from __future__ import annotations

from roadpulse import schemas

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_ctl(x: str) -> str:
    """Strip characters U+0000..U+0020 at both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def lenient_int(x: str, sql_type: str) -> str:
    """Text to an integral type: whole numbers exactly, decimal text truncated."""
    t = trim_ctl(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) "
        rf"WHEN regexp_full_match({t}, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN "
        rf"TRY_CAST(regexp_extract({t}, '^[+-]?', 0) || COALESCE(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS {sql_type}) "
        f"WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,18))) AS {sql_type}) END)"
    )


def lenient_float(x: str, sql_type: str = "FLOAT") -> str:
    """Text to a float: decimal text or exactly 'NaN'; infinities give null."""
    t = trim_ctl(x)
    v = f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') OR {t} = 'NaN' THEN TRY_CAST({t} AS {sql_type}) END)"
    return f"(CASE WHEN NOT isinf({v}) THEN {v} END)"


_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "float": "FLOAT", "double": "DOUBLE"}


def typed_raw_select(source: str = "raw_alerts") -> str:
    """SELECT of the 32 typed raw columns from a text table."""
    cols = []
    for name, dtype in schemas.RAW_COLUMNS:
        q = f'"{name}"'
        s = dtype.simpleString()
        if s == "string":
            cols.append(f"NULLIF({q}, '') AS {q}")
        elif s in ("float", "double"):
            cols.append(f"{lenient_float(q, _SQL_TYPES[s])} AS {q}")
        else:
            cols.append(f"{lenient_int(q, _SQL_TYPES[s])} AS {q}")
    return f"SELECT {', '.join(cols)} FROM {source}"


def clean_select(typed: str) -> str:
    """The seven clean columns from a typed raw relation, repeats removed."""
    return f"""SELECT DISTINCT
  lower({trim_ctl('city')}) AS comuna,
  lower({trim_ctl('tipo')}) AS tipo_incidente,
  "pubMillis" AS "timestamp",
  COALESCE({trim_ctl('"reportDescription"')}, '') AS descripcion,
  COALESCE(CAST("nThumbsUp" AS DOUBLE), 0.0) AS votos_positivos,
  COALESCE(reliability, 0) AS confiabilidad,
  uuid AS identificador_unico
FROM ({typed}) typed
WHERE tipo IS NOT NULL AND city IS NOT NULL AND "pubMillis" IS NOT NULL"""


CLEAN_FROM_RAW = clean_select(typed_raw_select("raw_alerts"))

REPORT_COMMUNE_SELECT = """SELECT NULLIF(comuna, '') AS comuna, NULLIF(tipo_incidente, '') AS tipo_incidente,
  CAST(count(NULLIF(comuna, '')) AS BIGINT) AS cantidad_eventos,
  avg(votos_positivos) AS avg_votos, avg(CAST(confiabilidad AS DOUBLE)) AS avg_confiabilidad
FROM clean GROUP BY 1, 2"""

REPORT_COMMUNE_DAY_SELECT = """SELECT NULLIF(comuna, '') AS comuna, "timestamp" // 86400000 AS dia, NULLIF(tipo_incidente, '') AS tipo_incidente,
  CAST(count(NULLIF(comuna, '')) AS BIGINT) AS cantidad_eventos,
  avg(votos_positivos) AS avg_votos, avg(CAST(confiabilidad AS DOUBLE)) AS avg_confiabilidad
FROM clean GROUP BY 1, 2, 3"""

REPORT_DAY_SELECT = """SELECT "timestamp" // 86400000 AS dia, NULLIF(tipo_incidente, '') AS tipo_incidente,
  CAST(count(NULLIF(comuna, '')) AS BIGINT) AS total_eventos, avg(votos_positivos) AS avg_votos
FROM clean GROUP BY 1, 2"""

# Alert elements of distinct successful polls whose body is one JSON value
# with an array under 'alerts': poll_id, pos (from 0), element JSON.
POLL_ELEMENTS = """SELECT poll_id, CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS pos, unnest(lst) AS elem
FROM (
  SELECT poll_id, CAST(json_extract(body, '$.alerts[*]') AS JSON[]) AS lst
  FROM (SELECT DISTINCT poll_id, status_code, body FROM feed_polls) p
  WHERE status_code = 200 AND (CASE WHEN json_valid(body) THEN json_type(body, '$.alerts') = 'ARRAY' ELSE false END)
) s"""

# First-seen occurrence per non-empty string uuid.
FIRST_SEEN = f"""SELECT uuid, poll_id, pos, elem FROM (
  SELECT json_extract_string(elem, '$.uuid') AS uuid, poll_id, pos, elem,
    row_number() OVER (PARTITION BY json_extract_string(elem, '$.uuid') ORDER BY poll_id, pos) AS rn
  FROM ({POLL_ELEMENTS}) e
  WHERE json_type(elem, '$.uuid') = 'VARCHAR' AND json_extract_string(elem, '$.uuid') <> ''
) f WHERE rn = 1"""


def ingest_counts_sql(cap: int | None) -> str:
    """Per successful poll: candidates, inserted, rejected, running total (optionally capped)."""
    capped = "" if cap is None else f" WHERE total - inserted < {int(cap)}"
    return f"""WITH fs AS ({FIRST_SEEN}),
flagged AS (SELECT fs.poll_id, s.uuid IS NOT NULL AS stored FROM fs LEFT JOIN alert_store s ON s.uuid = fs.uuid),
per AS (SELECT poll_id, count(*) AS candidates, count(*) FILTER (WHERE stored) AS rejected FROM flagged GROUP BY poll_id),
ok AS (SELECT DISTINCT poll_id FROM feed_polls WHERE status_code = 200),
c AS (SELECT ok.poll_id, CAST(COALESCE(candidates, 0) AS BIGINT) AS candidates, CAST(COALESCE(rejected, 0) AS BIGINT) AS rejected,
        CAST(COALESCE(candidates, 0) - COALESCE(rejected, 0) AS BIGINT) AS inserted FROM ok LEFT JOIN per USING (poll_id)),
t AS (SELECT poll_id, candidates, inserted, rejected,
        CAST(sum(inserted) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM c)
SELECT poll_id, candidates, inserted, rejected, total FROM t{capped}"""


def ttl_labels_sql(ttl_ms: int) -> str:
    """Every request labelled under a time-to-live with a recursive scan per id:
    request_id, uuid, ts_ms, found, status."""
    return f"""WITH RECURSIVE r AS (
  SELECT q.request_id, q.uuid, q.ts_ms, s.uuid IS NOT NULL AS found,
    row_number() OVER (PARTITION BY q.uuid ORDER BY q.ts_ms, q.request_id) AS rn
  FROM lookup_requests q LEFT JOIN (SELECT DISTINCT uuid FROM alert_store) s ON s.uuid = q.uuid
),
walk(uuid, rn, request_id, ts_ms, expiry, status) AS (
  SELECT uuid, rn, request_id, ts_ms, ts_ms + {int(ttl_ms)}, 'miss' FROM r WHERE rn = 1 AND found
  UNION ALL
  SELECT r.uuid, r.rn, r.request_id, r.ts_ms,
    CASE WHEN r.ts_ms < w.expiry THEN w.expiry ELSE r.ts_ms + {int(ttl_ms)} END,
    CASE WHEN r.ts_ms < w.expiry THEN 'hit' ELSE 'miss' END
  FROM walk w JOIN r ON r.uuid = w.uuid AND r.rn = w.rn + 1
)
SELECT r.request_id, r.uuid, r.ts_ms, r.found, COALESCE(w.status, 'miss') AS status
FROM r LEFT JOIN walk w ON w.request_id = r.request_id"""


def _json_text(doc: str, key: str) -> str:
    p = f"'$.{key}'"
    return (f"(CASE json_type({doc}, {p}) WHEN 'VARCHAR' THEN json_extract_string({doc}, {p}) WHEN 'NULL' THEN NULL "
            f"ELSE CAST(json_extract({doc}, {p}) AS VARCHAR) END)")


def _json_num(doc: str, key: str, sql_type: str) -> str:
    p = f"'$.{key}'"
    if sql_type in ("FLOAT", "DOUBLE"):
        value = f"TRY_CAST(json_extract({doc}, {p}) AS {sql_type})"
    else:
        value = (f"(CASE json_type({doc}, {p}) WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract({doc}, {p}) AS DOUBLE)) AS {sql_type}) "
                 f"ELSE TRY_CAST(json_extract({doc}, {p}) AS {sql_type}) END)")
    return f"(CASE WHEN json_type({doc}, {p}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END)"


def _as_written_text(x: str) -> str:
    """A text value after a trip through the TSV export: tab, CR, LF become
    spaces and the empty string reads back as null."""
    return rf"NULLIF(regexp_replace({x}, '[\t\r\n]', ' ', 'g'), '')"


def flat_clean_columns(docs: str) -> str:
    """The seven raw columns the cleaning reads, flattened from JSON documents
    (column ``doc`` of relation ``docs``) and passed through the TSV export."""
    d = "doc"
    return f"""SELECT
  {_as_written_text(_json_text(d, 'city'))} AS city,
  {_as_written_text(f"COALESCE({_json_text(d, 'tipo')}, {_json_text(d, 'type')})")} AS tipo,
  {_json_num(d, 'pubMillis', 'BIGINT')} AS "pubMillis",
  {_as_written_text(_json_text(d, 'reportDescription'))} AS "reportDescription",
  {_json_num(d, 'nThumbsUp', 'FLOAT')} AS "nThumbsUp",
  {_json_num(d, 'reliability', 'INTEGER')} AS reliability,
  {_as_written_text(_json_text(d, 'uuid'))} AS uuid
FROM ({docs}) docs WHERE json_valid(doc)"""
