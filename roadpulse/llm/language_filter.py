"""Recognising a text's language by the letter sequences it shares with texts of known language.

Each language has a Bloom filter of its usual letter sequences. The filters are bit-sliced: position
``p`` of all of them lies in one number, with a bit for each language, so that a few look-ups and their
bitwise "and" tell all languages that know a sequence. A text gets the language that knows most of its
sequences, after taking off what each filter answers by mistake.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import stored, whole_row
from roadpulse.sources.tables import read_table

#: About so many texts of each language are read for the filters: those with the smallest hashes.
TEXTS_PER_LANGUAGE = 2000
#: Lengths of the letter sequences. A word has a space on each side, so that even a single letter gives one.
LENGTHS = (3, 4)
#: A language knows a sequence if its share of the language's sequences is at least this part of the largest such share.
USUAL = 0.35
#: Numbers in the bit-sliced filters (8 bytes each for up to 64 languages), and positions for each sequence.
POSITIONS, HASHES = 1 << 20, 3
#: Characters handled at a time, so that memory doesn't grow with a text.
PIECE = 1 << 20

LETTER = regex.compile(r"\p{L}")
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def word_characters() -> np.ndarray:
    """For each code point, whether it is a letter or a mark."""
    found = np.zeros(sys.maxunicode + 1, bool)
    found[[c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LM"]] = True
    return found


def sequences(text: str) -> Iterator[np.ndarray]:
    """Hashes of all letter sequences of ``text``, in arrays of bounded size."""
    for start in range(0, len(text), PIECE):
        # Pieces overlap, so that sequences at their borders aren't lost.
        codes = np.frombuffer(f" {text[max(0, start - max(LENGTHS) + 1) : start + PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = word_characters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        hashed = codes
        for length in range(2, max(LENGTHS) + 1):
            if len(hashed) < 2:
                break
            hashed = (hashed[:-1] ^ codes[length - 1 :]) * MIX
            hashed ^= hashed >> np.uint64(29)
            if length in LENGTHS:
                inside = letter[1 : 1 + len(hashed)]
                for at in range(2, length - 1):
                    inside = inside & letter[at : at + len(hashed)]
                yield hashed[inside]


def positions(hashes: np.ndarray) -> list[np.ndarray]:
    """The filters' positions for each hash."""
    second = (hashes * MIX) | np.uint64(1)
    return [((hashes + np.uint64(i) * second) >> np.uint64(20)) & np.uint64(POSITIONS - 1) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """``languages``, by bit; ``slices``: for each position the bits of the filters in which it is set."""

    languages: list[str]
    slices: np.ndarray

    def __post_init__(self):
        bits = [self.slices[:, i // 64] >> np.uint64(i % 64) & np.uint64(1) for i in range(len(self.languages))]
        self.mistaken = np.array([float(np.mean(x)) ** HASHES for x in bits])

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language of ``text``, and the part of its sequences that this language knows; ``und`` without letters."""
        if not text or not LETTER.search(text) or not self.languages:
            return "und", 0.0
        known, total = np.zeros(len(self.languages)), 0
        for hashes in sequences(text):
            first, *others = positions(hashes)
            found = self.slices[first]
            for place in others:
                found &= self.slices[place]
            total += len(hashes)
            known += [np.count_nonzero(found[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(known))]
        share = (known / max(total, 1) - self.mistaken) / np.maximum(1 - self.mistaken, 1e-9)
        best = int(np.argmax(share))
        return self.languages[best], float(min(max(share[best], 0.0), 1.0))


def learn(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from ``text`` and ``lang`` of ``texts``; rows without either teach nothing.

    About ``per_language`` texts of each language are read, equal ones once. Sequences are counted and turned into positions
    on the executors; what reaches the driver is at most one row for each position.
    """
    spark = texts.sparkSession
    labelled = texts.select("lang", "text").where("lang is not null and text rlike '\\\\p{L}'")
    parts = labelled.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("part"))
    hashed = labelled.join(F.broadcast(parts), "lang").withColumn("hash", F.xxhash64("text"))
    sample = hashed.where(F.shiftrightunsigned("hash", 33) < F.col("part") * 2**31).groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for hashes in sequences(text):
                    values, times = np.unique(hashes.view(np.int64), return_counts=True)
                    langs = pa.array([lang] * len(values), pa.string())
                    yield pa.RecordBatch.from_arrays([langs, pa.array(values), pa.array(times)], ["lang", "sequence", "times"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, sequence long, times long")
    counted = stored(spark, counted.groupBy("lang", "sequence").agg(F.sum("times").alias("times")), "sequences")
    totals = {lang: total for lang, total in counted.groupBy("lang").agg(F.sum("times")).collect()}
    languages = sorted(totals)
    slices = np.zeros((POSITIONS, (len(languages) + 63) // 64 or 1), np.uint64)
    if not languages:
        return LanguageFilters([], slices)
    table = spark.createDataFrame([(lang, i, float(totals[lang])) for i, lang in enumerate(languages)], "lang string, bit int, total double")
    shares = counted.join(F.broadcast(table), "lang").select("sequence", "bit", (F.col("times") / F.col("total")).alias("share"))
    usual = shares.join(shares.groupBy("sequence").agg(F.max("share").alias("top")), "sequence").where(F.col("share") >= USUAL * F.col("top"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bits = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for at in positions(hashes):
                mask = np.left_shift(np.uint64(1), (bits % 64).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.array(bits // 64), pa.array(mask)], ["at", "word", "mask"])

    placed = usual.select("sequence", "bit").mapInArrow(place, "at long, word int, mask long").groupBy("at", "word").agg(F.bit_or("mask").alias("mask")).toPandas()
    slices[placed["at"], placed["word"]] = placed["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, slices)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``row`` (the input row), ``lang_pred`` and ``score`` (0 to 1) for each row of ``docs``, from its whole ``text``.

    A text that is null or has no letter gets ``und``, and so does every text if the filters know no language.
    Repeated rows are all returned; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*(shared.value.judge(x.as_py()) for x in batch.column(1)), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    read = docs.select(whole_row(docs.drop("text")).alias("row"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(judge, read.select("row").schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure how well others are recognised: one in four, by its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    filters = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), filters).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
