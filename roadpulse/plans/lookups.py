"""Lookup-log jobs: resolving logged id requests against the store and the
cache hits and misses a time-to-live implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.operators import lookup as L
from roadpulse.operators.cache_size import hit_rate_by_cache_size
from roadpulse.plans import duckdb_sql as D
from roadpulse.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests").select(*schemas.REQUESTS_SCHEMA.fieldNames())


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_store").select(*schemas.STORE_SCHEMA.fieldNames())


def cache_lookups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request labelled hit or miss under the 300 s time-to-live."""
    return L.label_requests(_requests(spark, tables_dir), _store(spark, tables_dir))


def cache_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cache entry lifetime: opening request, expiry, hits served."""
    return L.cache_windows(_requests(spark, tables_dir), _store(spark, tables_dir))


def hit_miss_tally_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, misses and not-found misses over the whole log."""
    return L.hit_miss_tally(_requests(spark, tables_dir), _store(spark, tables_dir))


def hit_miss_by_uuid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested id: requests, hits, misses and whether the store holds it."""
    return L.hit_miss_by_uuid(_requests(spark, tables_dir), _store(spark, tables_dir))


def hit_miss_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and misses per UTC hour of request time."""
    return L.hit_miss_by_hour(_requests(spark, tables_dir), _store(spark, tables_dir))


def hit_rate_by_ttl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rates under 60, 300, 900 and 3600 s time-to-live."""
    return L.hit_rate_by_ttl(_requests(spark, tables_dir), _store(spark, tables_dir))


def hit_rate_by_cache_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rates of caches of several memory sizes that evict the least recently used alert."""
    return hit_rate_by_cache_size(_requests(spark, tables_dir), _store(spark, tables_dir))


def lookup_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request resolved against the store with document and 200/404."""
    return L.lookup_alerts(_requests(spark, tables_dir), _store(spark, tables_dir))


def lookup_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON body the lookup service returns for each request."""
    return L.lookup_responses(_requests(spark, tables_dir), _store(spark, tables_dir))


def approx_top_requested_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most requested ids and their request counts."""
    return L.approx_top_requested(_requests(spark, tables_dir), 100)


# What the jobs above return, stated in DuckDB SQL over lookup_requests and
# alert_store; the time-to-live rule is a recursive walk per id.
_LABELS = D.ttl_labels_sql(schemas.CACHE_TTL_SECONDS * 1000)

CACHE_LOOKUPS_SQL = f"""SELECT request_id, uuid, ts_ms, found, CASE WHEN found THEN 200 ELSE 404 END AS http_status, status
FROM ({_LABELS}) l"""

CACHE_WINDOWS_SQL = f"""WITH l AS ({_LABELS}),
o AS (SELECT request_id, uuid, ts_ms AS opened_ms, ts_ms + {schemas.CACHE_TTL_SECONDS * 1000} AS expires_ms
      FROM l WHERE found AND status = 'miss')
SELECT o.request_id, o.uuid, o.opened_ms, o.expires_ms, CAST(count(h.request_id) AS BIGINT) AS hits
FROM o LEFT JOIN l h ON h.uuid = o.uuid AND h.status = 'hit' AND h.ts_ms >= o.opened_ms AND h.ts_ms < o.expires_ms
GROUP BY o.request_id, o.uuid, o.opened_ms, o.expires_ms"""

HIT_MISS_TALLY_SQL = f"""SELECT CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE status <> 'hit') AS BIGINT) AS misses,
  CAST(count(*) FILTER (WHERE NOT found) AS BIGINT) AS not_found
FROM ({_LABELS}) l"""

HIT_MISS_BY_UUID_SQL = f"""SELECT uuid, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE status <> 'hit') AS BIGINT) AS misses, bool_or(found) AS found
FROM ({_LABELS}) l GROUP BY uuid"""

HIT_MISS_BY_HOUR_SQL = f"""SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour_start,
  CAST(count(*) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE status <> 'hit') AS BIGINT) AS misses
FROM ({_LABELS}) l GROUP BY 1"""

HIT_RATE_BY_TTL_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({s} AS INTEGER) AS ttl_seconds, CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE status <> 'hit') AS BIGINT) AS misses,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'hit') / count(*) END AS hit_rate
FROM ({D.ttl_labels_sql(s * 1000)}) l{s}"""
    for s in schemas.TTL_CHOICES_SECONDS
)

LOOKUP_ALERTS_SQL = """SELECT q.request_id, q.uuid, s.uuid IS NOT NULL AS found,
  CASE WHEN s.uuid IS NOT NULL THEN 200 ELSE 404 END AS http_status, s.doc
FROM lookup_requests q LEFT JOIN alert_store s ON s.uuid = q.uuid"""

APPROX_TOP_REQUESTED_ALERTS_SQL = """SELECT uuid, CAST(count(*) AS DOUBLE) AS requests_est FROM lookup_requests
GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 100"""
