"""Feed responses to alerts, and alerts into the store.

A landed response is one row per poll. Successful bodies are parsed once into
a Variant and their ``alerts`` array is exploded into one row per element with
its position. The store keeps the first version of every id: the earliest
occurrence by (poll_id, pos) wins and later versions are dropped, never merged.

Scale notes. One long-running road closure appears in every good poll, so its
id is a hot key. The first-seen rule is a ``row_number() == 1`` window, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle: every
input partition forwards at most one row per id. Per-poll counts are computed
from the first-seen rows (one per id), so repeated poll rows never have to be
shuffled with their bodies. The running total uses a two-level prefix sum
(per block of poll ids, then within a block) instead of a global window over
every poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.jsonfields import is_json_document, json_string, parse_json, same_json

# Poll ids per block of the two-level running total. A block is the unit one
# task sums in order; the block totals are few enough for a single ordered pass.
RUNNING_TOTAL_BLOCK = 1 << 16


def filter_ok_polls(polls: DataFrame) -> DataFrame:
    """Responses with HTTP status 200."""
    return polls.where(F.col("status_code") == 200)


def alerts_array(body: Column, parsed: Column | None = None) -> Column:
    """The ``alerts`` array of a body as ``array<variant>``; null when the body
    is not one valid JSON value, not an object, or has no array under ``alerts``.
    ``parsed`` may pass the body already parsed into a Variant."""
    v = parse_json(body) if parsed is None else parsed
    return F.when(is_json_document(body, v), F.try_variant_get(v, "$.alerts", "array<variant>"))


def with_parsed_body(polls: DataFrame) -> DataFrame:
    """Add ``_v``, the body parsed once into a Variant. Later expressions read
    the column, so each body is parsed a single time."""
    return polls.withColumn("_v", parse_json(F.col("body")))


def explode_alerts(polls: DataFrame, keep_copies: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """(poll_id, pos, uuid, doc): one row per alert element of successful polls.

    ``uuid`` is the element's ``uuid`` when it is a JSON string (possibly
    ``''``), else null; ``doc`` is the element as JSON text (keys sorted,
    every field kept). Repeated poll rows count once unless ``keep_copies``
    (callers that de-duplicate by id later can skip that shuffle). Columns of
    the poll named in ``keep`` are added.
    """
    elems = (
        with_parsed_body(filter_ok_polls(polls))
        .select("poll_id", *keep, F.posexplode(alerts_array(F.col("body"), F.col("_v"))).alias("pos", "elem"))
        .select(
            "poll_id",
            F.col("pos").cast("int").alias("pos"),
            json_string(F.col("elem"), "$.uuid").alias("uuid"),
            F.to_json(F.col("elem")).alias("doc"),
            *keep,
        )
    )
    return elems if keep_copies else elems.distinct()


def filter_has_uuid(alerts: DataFrame) -> DataFrame:
    """Drop elements whose id is missing, not a string, or empty."""
    return alerts.where(F.col("uuid") != "")


def first_seen(alerts: DataFrame, key: str = "uuid", order: tuple[str, ...] = ("poll_id", "pos")) -> DataFrame:
    """The earliest occurrence of every id, by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return alerts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_seen_alerts(polls: DataFrame) -> DataFrame:
    """(uuid, poll_id, pos, doc) of the first version of every alert id."""
    alerts = filter_has_uuid(explode_alerts(polls, keep_copies=True))
    return first_seen(alerts).select("uuid", "poll_id", "pos", "doc")


def exclude_stored(alerts: DataFrame, store: DataFrame) -> DataFrame:
    """Alerts whose id the store does not hold (exact match)."""
    return alerts.join(store.select("uuid"), "uuid", "left_anti")


def flag_stored(first: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``stored``: whether the store already holds the id. Both sides are
    unique on ``uuid``, so this join has no hot key."""
    held = store.select("uuid", F.lit(True).alias("stored"))
    return first.join(held, "uuid", "left").withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str = "total",
                  block: int = RUNNING_TOTAL_BLOCK) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_col`` order (``order_col`` unique).

    Two levels: block totals are prefix-summed in one small ordered pass, and
    each block (at most ``block`` consecutive keys) is summed in order by its
    own task. No step moves all rows into one partition.
    """
    b = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    with_block = df.withColumn("_block", b)
    offsets = (
        with_block.groupBy("_block").agg(F.sum(value_col).alias("_block_sum"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_block_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_block", "_offset")
    )
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(offsets, "_block")
        .withColumn(out_col, (F.col("_offset") + F.sum(value_col).over(within)).cast("long"))
        .drop("_block", "_offset")
    )


def ingest_counts(polls: DataFrame, flagged: DataFrame) -> DataFrame:
    """(poll_id, candidates, inserted, rejected, total) per successful poll.

    ``flagged`` is the first-seen rows with their ``stored`` flag. Polls with
    no new alert give zeros; ``total`` runs over polls in id order.
    """
    ok_ids = filter_ok_polls(polls).select("poll_id").distinct()
    per_poll = flagged.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("stored")).alias("rejected"),
    )
    counts = (
        ok_ids.join(per_poll, "poll_id", "left")
        .select(
            "poll_id",
            F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        )
        .withColumn("inserted", F.col("candidates") - F.col("rejected"))
    )
    return running_total(counts, "poll_id", "inserted").select("poll_id", "candidates", "inserted", "rejected", "total")


def cap_ingest(counts: DataFrame, cap: int | None) -> DataFrame:
    """Admit whole polls while the total before the poll is below ``cap``.

    The cap is tested between polls, so the last admitted poll goes in whole
    and the total may pass it. ``cap=None`` admits everything.
    """
    if cap is None:
        return counts
    return counts.where(F.col("total") - F.col("inserted") < F.lit(cap))


def poll_quality(polls: DataFrame) -> DataFrame:
    """Per HTTP status: polls, repeated rows, and over distinct polls the
    missing, unreadable and array-less bodies, alert elements and unusable ids.

    Flags are computed per row and reduced to one row per poll before any
    shuffle, so bodies never leave the scan.
    """
    body = F.col("body")
    arr = F.try_variant_get(F.col("_v"), "$.alerts", "array<variant>")
    valid = F.coalesce(is_json_document(body, F.col("_v")), F.lit(False))
    elems = F.when(valid, arr)
    bad = F.filter(elems, lambda e: F.coalesce(json_string(e, "$.uuid"), F.lit("")) == "")
    per_row = with_parsed_body(polls).select(
        "status_code",
        "poll_id",
        body.isNull().cast("int").alias("no_body"),
        (body.isNotNull() & ~valid).cast("int").alias("unreadable"),
        (valid & arr.isNull()).cast("int").alias("no_alerts"),
        F.coalesce(F.array_size(elems), F.lit(0)).cast("long").alias("elements"),
        F.coalesce(F.array_size(bad), F.lit(0)).cast("long").alias("bad_uuid"),
    )
    per_poll = per_row.groupBy("status_code", "poll_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("no_body").alias("no_body"),
        F.max("unreadable").alias("unreadable"),
        F.max("no_alerts").alias("no_alerts"),
        F.max("elements").alias("elements"),
        F.max("bad_uuid").alias("bad_uuid"),
    )
    return per_poll.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("polls"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("no_body").cast("long").alias("no_body"),
        F.sum("unreadable").cast("long").alias("unreadable"),
        F.sum("no_alerts").cast("long").alias("no_alerts"),
        F.sum("elements").cast("long").alias("elements"),
        F.sum("bad_uuid").cast("long").alias("bad_uuid"),
    )


def feed_outages(polls: DataFrame) -> DataFrame:
    """One row per unbroken run of polls without a usable response, in the order of their fetch times.

    A response is usable when its status is 200 and its body has an array under ``alerts``. Polls are
    ordered within their hour; only one row per hour goes through a single ordered pass, which
    carries the nearest usable polls over to the hours before and after.
    """
    usable = (F.col("status_code") == 200) & alerts_array(F.col("body"), F.col("_v")).isNotNull()
    seen = (
        with_parsed_body(polls)
        .select("poll_id", "fetched_at", F.coalesce(usable, F.lit(False)).alias("usable"))
        .distinct()
        .select(F.struct("fetched_at", "poll_id").alias("at"), "usable", F.floor(F.unix_seconds("fetched_at") / 3600).alias("hour"))
        .withColumn("ok", F.when(F.col("usable"), F.col("at")))
    )
    earlier = (Window.unboundedPreceding, -1)
    hours = seen.groupBy("hour").agg(F.min("ok").alias("first_ok"), F.max("ok").alias("last_ok")).select(
        "hour",
        F.last("last_ok", ignorenulls=True).over(Window.orderBy("hour").rowsBetween(*earlier)).alias("ok_before"),
        F.last("first_ok", ignorenulls=True).over(Window.orderBy(F.desc("hour")).rowsBetween(*earlier)).alias("ok_after"),
    )
    hour = Window.partitionBy("hour")
    placed = seen.select(
        "hour", "at", "usable",
        F.last("ok", ignorenulls=True).over(hour.orderBy("at").rowsBetween(*earlier)).alias("before"),
        F.last("ok", ignorenulls=True).over(hour.orderBy(F.desc("at")).rowsBetween(*earlier)).alias("after"),
    )
    return (
        placed.where(~F.col("usable")).join(hours, "hour")
        .groupBy(F.coalesce("before", "ok_before").alias("last_ok"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("polls"), F.min(F.coalesce("after", "ok_after")).alias("next_ok"))
        .select(
            F.col("first.poll_id").alias("first_poll_id"),
            "polls",
            F.col("first.fetched_at").alias("started_at"),
            F.col("last_ok.fetched_at").alias("last_ok_at"),
            F.col("next_ok.fetched_at").alias("next_ok_at"),
        )
    )


def lookup_latency(store: DataFrame, polls: DataFrame, requests: DataFrame) -> DataFrame:
    """Per stored alert, the time from the poll that first saw it to the first lookup from then on.

    A much requested id is reduced to its different milliseconds first. Those of the poll's own minute are
    compared one by one, and of every later minute only the earliest is.
    """
    fetched = polls.select("poll_id", F.unix_millis("fetched_at").alias("fetched_ms")).distinct()
    minute = F.floor(F.col("ts_ms") / 60_000).alias("minute")
    alerts = store.select("uuid", "poll_id").join(fetched, "poll_id", "left")
    since = alerts.where("fetched_ms is not null").select("uuid", "fetched_ms", F.floor(F.col("fetched_ms") / 60_000).alias("poll_minute"))
    moments = requests.select("uuid", "ts_ms", minute).distinct()
    own = moments.join(since.withColumnRenamed("poll_minute", "minute"), ["uuid", "minute"]).where("ts_ms >= fetched_ms").select("uuid", "ts_ms")
    minutes = requests.groupBy("uuid", minute).agg(F.min("ts_ms").alias("ts_ms"))
    later = minutes.join(since, "uuid").where("minute > poll_minute").select("uuid", "ts_ms")
    first = own.union(later).groupBy("uuid").agg(F.min("ts_ms").alias("first_lookup_ms"))
    return alerts.join(first, "uuid", "left").select(
        "uuid", "poll_id", "fetched_ms", "first_lookup_ms", (F.col("first_lookup_ms") - F.col("fetched_ms")).alias("latency_ms")
    )


def dropped_alert_versions(polls: DataFrame) -> DataFrame:
    """Per id seen more than once: occurrences, polls, first and last poll,
    distinct versions (however their numbers are spelt) and versions dropped by the
    first-version rule."""
    alerts = filter_has_uuid(explode_alerts(polls))
    return (
        alerts.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("poll_id").alias("polls"),
            F.min("poll_id").alias("first_poll_id"),
            F.max("poll_id").alias("last_poll_id"),
            F.count_distinct(same_json(F.col("doc"))).alias("versions"),
        )
        .where(F.col("occurrences") > 1)
        .withColumn("dropped_versions", F.col("versions") - 1)
    )
