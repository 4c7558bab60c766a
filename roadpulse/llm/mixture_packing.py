"""Packing tokenised documents into training sequences with a steady mixture of sources.

Every source has a queue. Queues are served by deficit round-robin: in each window a source may
place its share of the window's tokens, and what it could not place or placed too much is
carried into the next window, also from one lane (a part that one task packs) to the next. Once a
source runs out, the others share what it leaves. A document is cut into pieces whose sizes are powers of two, so pieces of equal size
combine into full sequences without padding, like carries in binary addition.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.rows import column_or_null, stored
from roadpulse.llm.word_pieces import BYTE_CHARACTERS, UNSETTLED
from roadpulse.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Tokens in which the mixture must hold: 64 sequences.
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
#: Tokens that one lane gets; lanes are packed side by side.
LANE_TOKENS = 1 << 22
END_ID = 1

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id bigint, source string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
_PACKED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class ByteTokens:
    """Ids of a byte-level BPE vocabulary in a ``tokenizers`` JSON file, by the faster ``tiktoken``."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        special = {x.content: i for i, x in self.library.get_added_tokens_decoder().items()}
        byte_of = {c: b for b, c in enumerate(BYTE_CHARACTERS)}
        ranks = {bytes(map(byte_of.__getitem__, x)): i for x, i in self.library.get_vocab(False).items() if x not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.blank = regex.compile(r"\s{5000}")

    def encode(self, text: str) -> np.ndarray:
        """The text's ids; special tokens written out in the text count as such."""
        if (not text.isascii() and UNSETTLED.search(text)) or self.blank.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@cache
def load_tokens(path: str) -> ByteTokens:
    """The vocabulary in ``path``, read once per Python worker."""
    return ByteTokens(path)


def cut_sizes(tokens: int) -> list[int]:
    """Full sequences, then falling powers of two."""
    full, rest = divmod(tokens, SEQUENCE_TOKENS)
    return [SEQUENCE_TOKENS] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def cut_documents(docs: DataFrame, path: str) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``, ``source``); a null text is just the end id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(path)
        for batch in batches:
            rows = []
            for doc_id, text, source in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                ids = np.append(tokens.encode(text.as_py() or ""), END_ID).astype("<u4")
                start = 0
                for size in cut_sizes(len(ids)):
                    rows.append((doc_id, source, start, size, zlib.crc32(ids[start : start + size].tobytes()), len(ids)))
                    start += size
            if rows:
                kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _PIECES.split(", ")])

    read = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), column_or_null(docs, "source", "string"))
    return read.mapInArrow(cut, _PIECES)


def serve_queues(pieces: DataFrame, shares: Mapping[str, float] | None = None) -> DataFrame:
    """``pieces`` with the window in which their source's queue places them, and that window's lane.

    ``shares`` gives sources' parts of every window. A source that runs out leaves its part to the others in
    proportion, and sources without a share come after all that have one. Without ``shares``, each
    source gets what it holds of the collection. A queue goes on from window to window and from lane to
    lane where it stopped, so what a window lacks or has too much of is made up for in the next.
    """
    wanted = {source: float(share) for source, share in (shares or {}).items() if share > 0}
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    # A queue's order is by hash, so that its parts can be counted side by side.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, round(total / LANE_TOKENS)))))
    held = parted.groupBy("part", "source").agg(F.sum("length").alias("held"))
    queue = Window.partitionBy("source")
    earlier = F.coalesce(F.sum("held").over(queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    queues = held.select(F.col("part").alias("in_part"), F.col("source").alias("of"), earlier.alias("before"), F.sum("held").over(queue).alias("supply"))
    within = Window.partitionBy("part", "source").orderBy(F.xxhash64(F.lit("queue"), "doc_id"), "doc_id", "start")
    placed = F.coalesce(F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    matched = parted.join(queues, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
    position = placed + F.col("before")

    # One row for each source named by the caller.
    supply = {r["source"]: r["supply"] for r in held.where(F.col("source").isin(list(wanted))).groupBy("source").agg(F.sum("held").alias("supply")).collect()} if wanted else {}
    first = sum(supply.values())
    served = first + position * F.lit(float(total - first)) / F.col("supply")
    for source in supply:
        # When this source has placed so much, every other one has placed its own share, or all that it had.
        others = [F.least(position * F.lit(wanted[x] / wanted[source]), F.lit(float(supply[x]))) for x in supply]
        served = F.when(F.col("source") == source, sum(others[1:], others[0])).otherwise(served)
    window = F.floor(served / WINDOW_TOKENS)
    return matched.withColumn("window", window).withColumn("lane", F.floor(F.col("window") * WINDOW_TOKENS / LANE_TOKENS)).drop("part", "in_part", "of", "before", "supply")


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in the order in which they are placed, lane by lane, to sequences."""
    lane, number, waiting, out = None, 0, {}, []

    def close(pieces: list[tuple]) -> None:
        nonlocal number
        offset = 0
        for x in pieces:
            out.append((*x, (lane << 36) + number, offset))
            offset += x[2]
        number += 1

    def flush() -> pa.RecordBatch:
        columns = [pa.array(x, pa.int64()) for x in zip(*out, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _PACKED.split(", ")])

    for batch in batches:
        for at, *piece in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if at != lane:
                for rest in waiting.values():
                    close(rest)
                lane, number, waiting = at, 0, {}
            size, pieces = piece[2], [tuple(piece)]
            while size < SEQUENCE_TOKENS and size in waiting:
                pieces, size = waiting.pop(size) + pieces, 2 * size
            if size == SEQUENCE_TOKENS:
                close(pieces)
            else:
                waiting[size] = pieces
        if out:
            yield flush()
    for rest in waiting.values():
        close(rest)
    if out:
        yield flush()


def pack(docs: DataFrame, path: str, shares: Mapping[str, float] | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and where in which sequence.

    Sequences have 2048 tokens, but for the last few of a lane, whose sizes are smaller powers of two.
    """
    pieces = stored(docs.sparkSession, cut_documents(docs, path), "pieces")
    order = ["lane", "window", F.xxhash64("source", "window"), "doc_id", "start"]
    queued = serve_queues(pieces, shares).repartition("lane").sortWithinPartitions(*order)
    return queued.select("lane", "doc_id", "start", "length", "ids_crc32", "doc_tokens").mapInArrow(_combine, _PACKED)


def pack_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, packed in the collection's own mixture."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), path)
