"""Finding license notices: exact phrases, and wordings close to a known notice.

The second part is a set-similarity join between a fixed list of notices and all blocks of
text, for containment: a block matches a notice when it holds at least the given share of the
notice's distinct words. Words are ordered by how often the whole collection uses them. A
matching block must hold one of the notice's rarest words, so only blocks around such words
are looked at; length and position then bound the possible overlap before it is counted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_table

#: Phrases that name a license outright, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: The opening words of license notices, as their authors publish them, by label.
NOTICES = {
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc0": "to the extent possible under law the author has dedicated all copyright and related rights to the public domain cc0",
    "gpl-2": "licensed under the gnu general public license version 2",
    "gpl-3": "licensed under the gnu general public license version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "licensed under the gnu lesser general public license version",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
#: A text matches a notice if it holds at least this part of its distinct words.
MIN_CONTAINMENT = 0.85

#: Lower-cases A-Z and blanks what ends a word: all of ASCII but digits and letters.
_PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits, in UTF-8."""
    return (text or "").encode().translate(_PLAIN).split()


def count_words(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the texts of ``docs`` use each word of a fixed ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0):
                words = plain_words(text.as_py())
                for word in vocabulary.intersection(words):
                    totals[word] += words.count(word)
        yield pa.RecordBatch.from_pydict({"word": [x.decode() for x in totals], "n": list(totals.values())})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return {row.word.encode(): row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_phrases(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """Start (in words) and label of every place where a phrase's words stand one after another."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        at, seen, start = joined.find(sought), 0, 0
        while at >= 0:
            start += joined.count(b" ", seen, at)
            found.append((start, label))
            seen, at = at, joined.find(sought, at + 1)
    return found


class Place(NamedTuple):
    """Where a notice stands: its first and last word in the text, and how many of its distinct words lie between."""

    start: int
    end: int
    held: int

    def density(self) -> float:
        return self.held / (self.end - self.start + 1)

    def covers_most_of(self, other: Place) -> bool:
        return 2 * (min(self.end, other.end) - max(self.start, other.start) + 1) > other.end - other.start + 1


class NoticeIndex:
    """The notices' words in one global order, and the rarest words of each.

    A block of text matches a notice if it holds at least ``min_containment`` of the notice's distinct words, among them those
    that tell it from a notice which is as similar; blocks are as much longer than the notice.
    """

    def __init__(self, notices: Mapping[str, str], frequency: Mapping[bytes, int], min_containment: float = MIN_CONTAINMENT):
        words = {label: plain_words(x) for label, x in notices.items()}
        rank = {w: i for i, w in enumerate(sorted({w for x in words.values() for w in x}, key=lambda w: (frequency.get(w, 0), w)))}
        self.notices = {label: frozenset(x) for label, x in words.items()}
        self.needed = {label: ceil(min_containment * len(x) - 1e-9) for label, x in self.notices.items()}
        self.width = {label: ceil(len(x) / min_containment - 1e-9) for label, x in words.items()}
        self.telling = {
            label: frozenset().union(*(x - y for other, y in self.notices.items() if other != label and len(x & y) >= self.needed[label]))
            for label, x in self.notices.items()
        }
        self.rare: dict[bytes, list[str]] = {}
        for label, x in self.notices.items():
            for word in sorted(x, key=rank.__getitem__)[: len(x) - self.needed[label] + 1]:
                self.rare.setdefault(word, []).append(label)
        self.rare_words, self.known = frozenset(self.rare), frozenset(rank)

    def places(self, words: list[bytes]) -> dict[str, list[Place]]:
        """All blocks of ``words`` that match a notice, by label: for each last word the longest block without needless words before it."""
        found: dict[str, list[Place]] = {}
        if self.rare_words.isdisjoint(words):
            return found
        known = [(i, w) for i, w in enumerate(words) if w in self.known]
        around: dict[str, list[int]] = {}
        for i, w in known:
            for label in self.rare.get(w, ()):
                around.setdefault(label, []).append(i)
        for label, rare in around.items():
            own, width, held, block = self.notices[label], self.width[label], Counter(), deque()
            for i, w in known:
                # A match holds a rare word, so blocks that are too far from any can't match.
                near = bisect_left(rare, i - width + 1)
                if w not in own or near == len(rare) or rare[near] >= i + width:
                    continue
                block.append((i, w))
                held[w] += 1
                while block[0][0] <= i - width or held[block[0][1]] > 1:
                    first = block.popleft()[1]
                    held[first] -= 1
                    if not held[first]:
                        del held[first]
                if len(held) >= self.needed[label] and self.telling[label] <= held.keys():
                    found.setdefault(label, []).append(Place(block[0][0], i, len(held)))
        return found

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices that ``words`` contain, with the best containment of each.

        Where two notices match at the same place, as "attribution noncommercial" and plain "attribution" do, the one with fewer
        foreign words between its own counts.
        """
        places = self.places(words)
        rivals = {label: [y for other, ys in places.items() if other != label for y in ys] for label in places}
        found: dict[str, float] = {}
        for label, own in places.items():
            for x in own:
                if not any(y.density() > x.density() and y.covers_most_of(x) for y in rivals[label]):
                    found[label] = max(found.get(label, 0.0), x.held / len(self.notices[label]))
        return found


def find_licenses(docs: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """License labels of every row of ``docs`` (``doc_id``, ``text``); a null text has no words.

    ``n_base``, ``first_word`` and ``last_word`` tell how many places hold one of ``PHRASES``
    and where the first and last begin, ``base_labels`` which licenses these are. ``labels``
    adds those of similar notices, and ``score`` is the highest containment: 1 for a phrase,
    0 where nothing was found.
    """
    index = NoticeIndex(NOTICES, count_words(docs, {w for x in NOTICES.values() for w in plain_words(x)}), min_containment)
    kinds = [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = plain_words(text.as_py())
                places, similar = find_phrases(words, PHRASES), index.match(words)
                starts, base = [x for x, _ in places], {x for _, x in places}
                rows.append(
                    (
                        doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | similar.keys())), 1.0 if base else max(similar.values(), default=0.0),
                    )
                )
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds, strict=True)], [x for x, _ in kinds])

    read = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return read.mapInArrow(
        find,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
