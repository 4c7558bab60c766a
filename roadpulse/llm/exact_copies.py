"""Removing exact copies with a minimal perfect hash over the digests seen so far.

The index holds every distinct digest once. It is cut into buckets by digest, and in each
bucket a minimal perfect hash gives every digest a slot of its own, which stores the full
digest and where the winning copy is. A look-up compares all 32 bytes, so a text that the
index doesn't hold is never taken for one that it does; such texts are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadpulse.llm.rows import SPACE_RUN, stored
from roadpulse.sources.tables import read_table

BUCKET_DIGESTS = 50_000
#: What a slot stores besides the digest: id, length, load and row number of the copy that stays, and the group's size.
_WINNER = ("keep_id", "keep_chars", "keep_load", "keep_row", "group_size")
_INDEX = pa.schema(
    [("bucket", pa.int32()), ("levels", pa.list_(pa.binary())), ("digests", pa.binary()), *((x, pa.list_(pa.int64())) for x in _WINNER)]
)


def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The place of each digest in the bit table of a level."""
    mixed = (keys[:, 0] + np.uint64(level + 1) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(20)) % np.uint64(size)


def build_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit tables of a minimal perfect hash and the slot it gives to each of the distinct ``keys``.

    At each level the keys that hit a place alone keep it; the others try the next level.
    """
    levels: list[np.ndarray] = []
    slots, left, taken = np.empty(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = max(8, 2 * len(left))
        spot = _spot(keys[left], len(levels), size)
        alone = np.bincount(spot.astype(np.int64), minlength=size) == 1
        placed = alone[spot]
        slots[left[placed]] = taken + np.cumsum(alone)[spot[placed]] - 1
        taken, left = taken + int(alone.sum()), left[~placed]
        levels.append(alone)
    return levels, slots


def find_slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key; -1 or another key's slot for keys that the hash wasn't built on."""
    slots, left, taken = np.full(len(keys), -1), np.arange(len(keys)), 0
    for i, alone in enumerate(levels):
        spot = _spot(keys[left], i, len(alone))
        hit = alone[spot]
        slots[left[hit]] = taken + np.cumsum(alone)[spot[hit]] - 1
        taken, left = taken + int(alone.sum()), left[~hit]
    return slots


def _keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 4)


def _index_bucket(key: tuple, groups: pa.Table) -> pa.Table:
    digests = b"".join(groups["digest"].to_pylist())
    levels, slots = build_levels(_keys(digests))
    groups = groups.take(np.argsort(slots))
    entry = {
        "bucket": key[0].as_py(),
        "levels": [np.packbits(x).tobytes() + bytes([len(x) % 8]) for x in levels],
        "digests": b"".join(groups["digest"].to_pylist()),
        **{of: groups[of].to_pylist() for of in _WINNER},
    }
    return pa.Table.from_pylist([entry], _INDEX)


def _unpack(packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed[:-1], np.uint8)).astype(bool)
    return bits[: len(bits) - (8 - packed[-1]) % 8]


_FOUND = "digest binary, member boolean, " + ", ".join(f"{x} bigint" for x in _WINNER)


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    """Whether the index holds each digest asked for, and what its slot says."""
    digests = asked["digest"]
    if asked.num_rows == 0 or index.num_rows == 0:
        nothing = pa.nulls(asked.num_rows, pa.int64())
        return pa.table([digests, pa.array(np.zeros(asked.num_rows, bool)), *[nothing] * len(_WINNER)], ["digest", "member", *_WINNER])
    entry, keys = {c: index[c][0] for c in index.column_names}, _keys(b"".join(digests.to_pylist()))
    slots = find_slots(keys, [_unpack(x.as_py()) for x in entry["levels"]])
    member = pa.array((slots >= 0) & (_keys(entry["digests"].as_py())[slots] == keys).all(axis=1))
    winners = [pc.if_else(member, entry[of].values.take(pa.array(slots.clip(0))), None) for of in _WINNER]
    return pa.table([digests, member, *winners], ["digest", "member", *_WINNER])


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACE_RUN, ""), 256))


def digest_rows(docs: DataFrame, load: int = 0) -> DataFrame:
    """Number, id, length in code points and digest of each row, written once. ``load`` tells the rows of several loads apart."""
    numbered = docs.select(
        F.lit(load).cast("bigint").alias("load"),
        F.monotonically_increasing_id().alias("row_no"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("bigint").alias("n_chars"),
        text_digest(F.col("text")).alias("digest"),
    )
    return stored(docs.sparkSession, numbered, "digests")


def merge_groups(groups: DataFrame) -> DataFrame:
    """One row per distinct digest: the longest copy, among equals the smallest id, and the group's size.

    Copies without an id come last, and of copies equal in all this the first one read stays.
    """
    best = F.min(F.struct((-F.col("keep_chars")).alias("less"), F.col("keep_id").isNull().alias("no_id"), "keep_id", "keep_load", "keep_row"))
    merged = groups.groupBy("digest").agg(best.alias("best"), F.sum("group_size").alias("group_size"))
    return merged.select("digest", "best.keep_id", (-F.col("best.less")).alias("keep_chars"), "best.keep_load", "best.keep_row", "group_size")


def group_copies(rows: DataFrame) -> DataFrame:
    """The groups (see :func:`merge_groups`) of the rows of :func:`digest_rows`.

    Groups of a later load are joined to earlier ones by merging their union.
    """
    return merge_groups(rows.select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("n_chars").alias("keep_chars"), F.col("load").alias("keep_load"),
        F.col("row_no").alias("keep_row"), F.lit(1).cast("bigint").alias("group_size"),
    ))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index over groups of copies: one row per bucket."""
    return _bucketed(groups, buckets).groupBy("bucket").applyInArrow(_index_bucket, from_arrow_schema(_INDEX))


def mark_copies(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``rows`` with ``keep_id``, ``group_size`` and ``kept``.

    Each distinct digest is looked up in ``index`` once, and its slot names the copy that stays. Only texts that the
    index lacks are grouped among themselves. An index over all loads gives what one run over all their rows would; with
    one that lacks ``rows``, copies of earlier texts go.
    """
    asked = _bucketed(rows.select("digest").distinct(), buckets)
    found = asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up, _FOUND)
    found = stored(rows.sparkSession, found, "looked-up")
    lacking = group_copies(rows.join(found.where("not member").select("digest"), "digest", "left_semi"))
    winners = found.where("member").drop("member").unionByName(lacking)
    kept = (F.col("load") == F.col("keep_load")) & (F.col("row_no") == F.col("keep_row"))
    return rows.join(winners, "digest").withColumn("kept", kept)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each one, over the whole table."""
    rows = digest_rows(read_table(spark, tables_dir, "documents"))
    groups = group_copies(rows)
    buckets = max(1, -(-rows.count() // BUCKET_DIGESTS)) * 2
    marked = mark_copies(rows, stored(spark, build_index(groups, buckets), "digest-index"), buckets)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
