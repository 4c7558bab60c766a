"""Feed jobs: from landed responses to the alert store, with per-poll counts,
run summaries and response quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.operators import polls as P
from roadpulse.operators.partitioning import spread_narrow_scan
from roadpulse.plans import duckdb_sql as D
from roadpulse.sources.polls import read_polls, write_polls_json
from roadpulse.sources.store import append_to_store, read_store
from roadpulse.sources.tables import read_table
from roadpulse.sources.workspace import ensure_checkpoint_dir, work_dir


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_narrow_scan(read_polls(spark, f"{tables_dir.rstrip('/')}/feed_polls.parquet"))


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_store").select(*schemas.STORE_SCHEMA.fieldNames())


def ingest(spark: SparkSession, polls: DataFrame, store_path: str, cap: int | None = None) -> DataFrame:
    """Ingest responses into the store at ``store_path``; return per-poll counts.

    Keeps the first version of each id, appends only ids the store lacks, and
    admits whole polls while the run's inserted total is below ``cap``. The
    first-seen rows with their stored flag are checkpointed (to the shared
    checkpoint folder) before the append, so neither the appended rows nor the
    returned counts can be recomputed against the grown store. A rerun finds
    every id stored and inserts nothing.
    """
    ensure_checkpoint_dir(spark)
    store = read_store(spark, store_path)
    first = P.first_seen_alerts(polls)
    flagged = P.flag_stored(first, store).checkpoint()
    counts = P.cap_ingest(P.ingest_counts(polls, flagged), cap).checkpoint()
    new_rows = flagged.where(~F.col("stored"))
    if cap is not None:
        new_rows = new_rows.join(counts.select("poll_id"), "poll_id", "left_semi")
    append_to_store(new_rows.select(*schemas.STORE_SCHEMA.fieldNames()), store_path)
    return counts


def copy_store(spark: SparkSession, tables_dir: str, dest: str | None = None) -> str:
    """Copy the given store table into a new store folder and return its path."""
    path = dest or work_dir(spark, "store")
    _store(spark, tables_dir).write.parquet(path)
    return path


def ingest_polls_job(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Ingest every landed poll (no cap) into a copy of the store; per-poll counts."""
    path = store_path or copy_store(spark, tables_dir)
    return ingest(spark, _polls(spark, tables_dir), path, cap=None)


def ingest_polls_capped_job(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                            cap: int = schemas.INGEST_CAP) -> DataFrame:
    """Ingest as the collector does, stopping after the poll that reaches ``cap``."""
    path = store_path or copy_store(spark, tables_dir)
    return ingest(spark, _polls(spark, tables_dir), path, cap=cap)


def explode_poll_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert element of successful polls."""
    return P.explode_alerts(_polls(spark, tables_dir))


def first_seen_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first version of every alert id."""
    return P.first_seen_alerts(_polls(spark, tables_dir))


def unstored_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen alerts whose id the store lacks: what an ingest would insert."""
    return P.exclude_stored(P.first_seen_alerts(_polls(spark, tables_dir)), _store(spark, tables_dir))


def ingest_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: polls read and failed, alert elements, candidates, inserted,
    rejected and the store size after an uncapped run (computed, not written)."""
    polls = _polls(spark, tables_dir)
    store = _store(spark, tables_dir)
    flagged = P.flag_stored(P.first_seen_alerts(polls), store)
    zero = F.lit(0).cast("long")
    per_poll = polls.groupBy("poll_id").agg(F.max((F.col("status_code") == 200).cast("int")).alias("ok"))
    elements = P.explode_alerts(polls)
    parts = (
        per_poll.select(F.lit(1).cast("long").alias("polls"), F.col("ok").cast("long").alias("polls_ok"),
                        zero.alias("elements"), zero.alias("candidates"), zero.alias("rejected"), zero.alias("stored_before"))
        .unionByName(elements.select(zero.alias("polls"), zero.alias("polls_ok"), F.lit(1).cast("long").alias("elements"),
                                     zero.alias("candidates"), zero.alias("rejected"), zero.alias("stored_before")))
        .unionByName(flagged.select(zero.alias("polls"), zero.alias("polls_ok"), zero.alias("elements"),
                                    F.lit(1).cast("long").alias("candidates"), F.col("stored").cast("long").alias("rejected"),
                                    zero.alias("stored_before")))
        .unionByName(store.select(zero.alias("polls"), zero.alias("polls_ok"), zero.alias("elements"), zero.alias("candidates"),
                                  zero.alias("rejected"), F.lit(1).cast("long").alias("stored_before")))
    )
    s = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                    for c in ("polls", "polls_ok", "elements", "candidates", "rejected", "stored_before")])
    inserted = F.col("candidates") - F.col("rejected")
    return s.select(
        "polls",
        "polls_ok",
        (F.col("polls") - F.col("polls_ok")).alias("polls_failed"),
        "elements",
        "candidates",
        inserted.alias("inserted"),
        "rejected",
        (F.col("stored_before") + inserted).alias("store_rows"),
    )


def poll_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per HTTP status: repeated, empty, unreadable and array-less responses."""
    return P.poll_quality(_polls(spark, tables_dir))


def dropped_alert_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id seen more than once: how many differing versions the first-version rule drops."""
    return P.dropped_alert_versions(_polls(spark, tables_dir))


def feed_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch in which the collector got no usable response."""
    return P.feed_outages(_polls(spark, tables_dir))


def lookup_latency_by_poll_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after the poll that first saw it each stored alert was first looked up on the live map."""
    polls = read_polls(spark, f"{tables_dir.rstrip('/')}/feed_polls.parquet")
    return P.lookup_latency(_store(spark, tables_dir), polls, read_table(spark, tables_dir, "live_requests"))


def read_landed_polls_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all responses as JSON lines in ``out_dir`` and read them back by their declared types."""
    path = out_dir or work_dir(spark, "landed-polls")
    write_polls_json(read_polls(spark, f"{tables_dir.rstrip('/')}/feed_polls.parquet"), path)
    return read_polls(spark, path, "json")


# What the jobs above return, stated in DuckDB SQL over feed_polls and alert_store.
INGEST_POLLS_SQL = D.ingest_counts_sql(None)

INGEST_POLLS_CAPPED_SQL = D.ingest_counts_sql(schemas.INGEST_CAP)

FIRST_SEEN_UUIDS_SQL = f"SELECT uuid FROM ({D.FIRST_SEEN}) f"

INGEST_RUN_SUMMARY_SQL = f"""WITH c AS ({D.ingest_counts_sql(None)}),
p AS (SELECT poll_id, max(CASE WHEN status_code = 200 THEN 1 ELSE 0 END) AS ok FROM feed_polls GROUP BY poll_id)
SELECT CAST((SELECT count(*) FROM p) AS BIGINT) AS polls,
  CAST((SELECT sum(ok) FROM p) AS BIGINT) AS polls_ok,
  CAST((SELECT count(*) - sum(ok) FROM p) AS BIGINT) AS polls_failed,
  CAST((SELECT count(*) FROM ({D.POLL_ELEMENTS}) e) AS BIGINT) AS elements,
  CAST((SELECT COALESCE(sum(candidates), 0) FROM c) AS BIGINT) AS candidates,
  CAST((SELECT COALESCE(sum(inserted), 0) FROM c) AS BIGINT) AS inserted,
  CAST((SELECT COALESCE(sum(rejected), 0) FROM c) AS BIGINT) AS rejected,
  CAST((SELECT count(*) FROM alert_store) + (SELECT COALESCE(sum(inserted), 0) FROM c) AS BIGINT) AS store_rows"""

POLL_QUALITY_SQL = """WITH d AS (
  SELECT status_code, poll_id, count(*) AS copies, any_value(body) AS body FROM feed_polls GROUP BY status_code, poll_id
), v AS (
  SELECT status_code, copies, body, CASE WHEN json_valid(body) THEN body END AS doc FROM d
), a AS (
  SELECT status_code, copies, body, doc,
    CASE WHEN doc IS NOT NULL THEN (CASE WHEN json_type(doc, '$.alerts') = 'ARRAY' THEN doc END) END AS with_array
  FROM v
), f AS (
  SELECT status_code, copies,
    CASE WHEN body IS NULL THEN 1 ELSE 0 END AS no_body,
    CASE WHEN body IS NOT NULL AND doc IS NULL THEN 1 ELSE 0 END AS unreadable,
    CASE WHEN doc IS NOT NULL AND with_array IS NULL THEN 1 ELSE 0 END AS no_alerts,
    CASE WHEN with_array IS NOT NULL THEN json_array_length(with_array, '$.alerts') ELSE 0 END AS elements,
    CASE WHEN with_array IS NOT NULL THEN
      len(list_filter(CAST(json_extract(with_array, '$.alerts[*]') AS JSON[]),
        lambda e: COALESCE(json_type(e, '$.uuid'), 'NULL') <> 'VARCHAR' OR json_extract_string(e, '$.uuid') = '')) ELSE 0 END AS bad_uuid
  FROM a
)
SELECT status_code, CAST(count(*) AS BIGINT) AS polls, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  CAST(sum(no_body) AS BIGINT) AS no_body, CAST(sum(unreadable) AS BIGINT) AS unreadable,
  CAST(sum(no_alerts) AS BIGINT) AS no_alerts, CAST(sum(elements) AS BIGINT) AS elements, CAST(sum(bad_uuid) AS BIGINT) AS bad_uuid
FROM f GROUP BY status_code"""

FEED_OUTAGES_SQL = """WITH d AS (
  SELECT poll_id, any_value(fetched_at) AS fetched_at, any_value(status_code) AS status_code, any_value(body) AS body
  FROM feed_polls GROUP BY poll_id
), u AS (
  SELECT poll_id, fetched_at, COALESCE(status_code = 200 AND
    json_type(CASE WHEN json_valid(body) THEN body END, '$.alerts') = 'ARRAY', false) AS usable FROM d
), r AS (
  SELECT *, count(*) FILTER (WHERE usable) OVER (ORDER BY fetched_at, poll_id) AS run,
    lag(fetched_at) OVER (ORDER BY fetched_at, poll_id) AS before, lead(fetched_at) OVER (ORDER BY fetched_at, poll_id) AS after
  FROM u
)
SELECT arg_min(poll_id, (fetched_at, poll_id)) AS first_poll_id, count(*) AS polls, min(fetched_at) AS started_at,
  min(before) AS last_ok_at, CASE WHEN count(after) = count(*) THEN max(after) END AS next_ok_at
FROM r WHERE NOT usable GROUP BY run"""

LOOKUP_LATENCY_BY_POLL_SQL = """WITH p AS (SELECT poll_id, epoch_us(any_value(fetched_at)) // 1000 AS fetched_ms FROM feed_polls GROUP BY poll_id),
s AS (SELECT a.uuid, a.poll_id, p.fetched_ms FROM alert_store a LEFT JOIN p USING (poll_id))
SELECT s.uuid, s.poll_id, s.fetched_ms, min(r.ts_ms) AS first_lookup_ms, min(r.ts_ms) - s.fetched_ms AS latency_ms
FROM s LEFT JOIN live_requests r ON r.uuid = s.uuid AND r.ts_ms >= s.fetched_ms
GROUP BY s.uuid, s.poll_id, s.fetched_ms"""

LANDED_POLLS_SQL = "SELECT poll_id, fetched_at, status_code, body FROM feed_polls"
