"""Every version of each alert that the feed showed, and from when to when it held.

An alert can be in every response for years. So its responses are compared within each hour first, and only one row
per hour tells how the hours fit together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.jsonfields import same_json
from roadpulse.operators.live_map import HOUR_MICROS, alert_versions

_HOUR = ("uuid", "hour")


def hourly_runs(polls: DataFrame) -> DataFrame:
    """Runs of successive responses with the same version of an alert, cut at full hours.

    ``run`` counts an alert's runs within an ``hour``. ``first`` is the run's first response, with ``doc`` as it stood there.
    ``state`` is equal for versions that are equal as parsed JSON. In a response that holds an alert several times,
    the first place counts; repeated responses change nothing.
    """
    in_order = Window.partitionBy(*_HOUR).orderBy("fetched_at", "poll_id", "pos")
    seen = (
        alert_versions(polls)
        .withColumn("hour", F.floor(F.unix_micros("fetched_at") / HOUR_MICROS))
        .withColumn("again", F.lag("poll_id").over(in_order).eqNullSafe(F.col("poll_id")))
        .where("not again")
        .withColumn("state", F.sha2(same_json(F.col("doc")), 256))
    )
    changed = ~F.lag("state").over(in_order).eqNullSafe(F.col("state"))
    return (
        seen.withColumn("changed", changed.cast("int"))
        .withColumn("run", F.sum("changed").over(in_order))
        .groupBy(*_HOUR, "run")
        .agg(F.min(F.struct("fetched_at", "poll_id", "pos", "doc")).alias("first"), F.first("state").alias("state"), F.count(F.lit(1)).alias("polls"))
    )


def alert_history(runs: DataFrame) -> DataFrame:
    """One row per version of an alert, from :func:`hourly_runs`, which should be a written table as it is read twice.

    A version that returns after another is a new one. Responses without the alert don't end a version.
    ``valid_to`` is when the next version began, null for the last. An empty table gives an empty history.
    """
    hours = runs.groupBy(*_HOUR).agg(
        F.min_by("state", "run").alias("first_state"), F.max_by("state", "run").alias("last_state"), F.max("run").alias("runs"),
        F.min("first.fetched_at").alias("opened_at"), F.min(F.when(F.col("run") == 2, F.col("first.fetched_at"))).alias("changed_at"),
    )
    by_hour = Window.partitionBy("uuid").orderBy("hour")
    goes_on = F.lag("last_state").over(by_hour).eqNullSafe(F.col("first_state"))
    hours = hours.withColumn("goes_on", goes_on.cast("int")).withColumn("opens_at", F.when(F.col("goes_on") == 1, F.col("changed_at")).otherwise(F.col("opened_at")))
    placed = hours.select(
        *_HOUR,
        # The version of the hour's first run, less one.
        (F.sum(F.col("runs") - F.col("goes_on")).over(by_hour) - F.col("runs")).alias("before"),
        F.first("opens_at", ignorenulls=True).over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("next_at"),
    )
    next_run = F.lead("first.fetched_at").over(Window.partitionBy(*_HOUR).orderBy("run"))
    return (
        runs.select(*_HOUR, "run", "first", "polls", next_run.alias("next_run_at"))
        .join(placed, list(_HOUR))
        .groupBy("uuid", (F.col("before") + F.col("run")).alias("version"))
        .agg(F.min("first").alias("first"), F.sum("polls").alias("polls"), F.max(F.coalesce("next_run_at", "next_at")).alias("valid_to"))
        .select("uuid", "version", "first.poll_id", "first.pos", "first.doc", "polls", F.col("first.fetched_at").alias("valid_from"), "valid_to")
    )
