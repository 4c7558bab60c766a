"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer
    partitions than there are cores.

    Parsing JSON bodies and cleaning text is CPU-bound. A large table is read
    in many splits and is left as it is; a table stored as a few large row
    groups would otherwise be parsed by a few tasks while the rest of the
    cluster idles, so it is spread first (one shuffle of a small input).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# At most this many keys are treated as hot, so the hot-key list is small
# enough to broadcast whatever the data size.
MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, min_rows: int, max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """(key) of the up to ``max_keys`` heaviest keys with at least ``min_rows`` rows.

    The count runs map-side first, so a hot key costs one row per input
    partition. Keys beyond ``max_keys`` are still handled exactly by the
    plain path; the limit only bounds what is broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= min_rows).orderBy(F.col("_rows").desc(), F.col(key)).limit(max_keys).select(key)


def salted_left_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None,
                     salt_of: Column, salts: int = 256, how: str = "left") -> DataFrame:
    """``big.join(small, key, how)`` (``left``, ``left_semi`` or ``left_anti``),
    with the rows of hot keys spread over ``salts`` tasks.

    Rows of keys listed in ``hot`` (a small list, broadcast) get a salt from
    ``salt_of`` (any well-spread column of ``big``, reduced modulo ``salts``);
    their ``small`` rows are copied once per salt. Every other row has salt 0
    and one copy. One join on (key, salt) then gives exactly the plain join's
    rows, each side scanned once. ``hot`` of None gives the plain join (an
    empty list gives the same rows through the salted plan).
    """
    if hot is None:
        return big.join(small, key, how)
    flag = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    left = big.join(flag, key, "left").withColumn(
        "_salt", F.when(is_hot, F.pmod(salt_of, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    right = small.join(flag, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.when(is_hot, F.lit(salts - 1)).otherwise(F.lit(0))))
    ).drop("_hot")
    return left.join(right, [key, "_salt"], how).drop("_salt")
