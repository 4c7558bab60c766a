"""Encoding texts with a word-ending BPE vocabulary, and decoding them again.

A word's symbols form a doubly linked list, and a priority queue yields the next merge by rank;
queue entries whose symbols have merged in the meantime are skipped. Texts repeat
most of their words, so each task merges a word once and keeps the result. Reads the JSON files
of the ``tokenizers`` library and gives the same ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.sources.tables import read_table

#: Characters that have been letters, digits, marks or neither since early Unicode versions. Texts with
#: any other go through the library's own tables, as newer characters differ between versions.
UNSETTLED = regex.compile(
    r"[^\u0000-\u052F\u1E00-\u1FFF\u2010-\u205E\u20A0-\u20B5\u2100-\u2140\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\U0001F300-\U0001F5FF]"
)
#: Words whose pieces a task remembers, and the longest such word.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 60


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


BYTE_CHARACTERS = _byte_characters()


class WordPieces:
    """A vocabulary with its merges; ``path`` is a ``tokenizers`` JSON file of a lower-casing BPE with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.ids: dict[str, int] = described["model"]["vocab"]
        self.end: str = described["model"]["end_of_word_suffix"] or ""
        pairs = (x if isinstance(x, list) else x.split(" ") for x in described["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.strings = {i: x for x, i in (self.ids | self.special).items()}
        self.known: dict[str, tuple[str, str, int]] = {}

    def merge(self, spelled: str) -> list[str]:
        """The pieces of one word, given by the characters of its bytes."""
        symbols: list[str | None] = [*spelled[:-1], spelled[-1] + self.end]
        last = len(symbols) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        rank = lambda i, j: self.ranks.get((symbols[i], symbols[j]))
        queue = [(r, i, symbols[i], symbols[i + 1]) for i in range(last) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i] if symbols[i] is not None else last + 1
            if j > last or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j] = left + right, None
            after[i] = after[j]
            if after[j] <= last:
                before[after[j]] = i
                if (r := rank(i, after[i])) is not None:
                    heapq.heappush(queue, (r, i, symbols[i], symbols[after[i]]))
            if before[i] >= 0 and (r := rank(before[i], i)) is not None:
                heapq.heappush(queue, (r, before[i], symbols[before[i]], symbols[i]))
        return [x for x in symbols if x is not None]

    def _word(self, word: str, spelled: str | None = None) -> tuple[str, str, int]:
        """A word's ids and decoded pieces, both joined by spaces, and their number."""
        pieces = [x for x in self.merge(spelled or "".join(map(BYTE_CHARACTERS.__getitem__, word.encode()))) if x in self.ids]
        ids = [self.ids[x] for x in pieces]
        found = " ".join(map(str, ids)), self.decode(ids), len(ids)
        if len(word) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings for ``ids``, joined by spaces, as this kind of file has no decoder of its own."""
        return " ".join(map(self.strings.__getitem__, ids))

    def _part(self, text: str) -> list[tuple[str, str, int]]:
        known = self.known
        if not text.isascii() and UNSETTLED.search(text):
            spelled = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [self._word(x, x) if x.isascii() else self._word("\0" + x, x) for x, _ in spelled]
        # A capital sigma gets the same small letter everywhere, not another one at a word's end.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [known.get(x) or self._word(x) for x in self.words.findall(plain)]

    def encode(self, text: str) -> tuple[str, str, int]:
        """The text's ids and its decoded text, each joined by spaces, and the number of ids."""
        if "<|" in text:
            parts = []
            for i, part in enumerate(self.cut.split(text)):
                parts += [(str(self.special[part]), part, 1)] if i % 2 else self._part(part)
        else:
            parts = self._part(text)
        parts = [x for x in parts if x[2]]
        if not parts:
            return "", "", 0
        ids, decoded, sizes = zip(*parts, strict=True)
        return " ".join(ids), " ".join(decoded), sum(sizes)


@cache
def load_pieces(path: str) -> WordPieces:
    """The vocabulary in ``path``, read once per Python worker."""
    return WordPieces(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` of each row of ``docs``; a null text counts as empty.

    ``ids`` are decimal and, like the decoded pieces, joined by single spaces. ``path`` must be
    readable under the same name on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # decoded texts are larger than the texts
                part = batch.slice(start, 256)
                ids, decoded, sizes = zip(*(pieces.encode(x.as_py() or "") for x in part.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(ids), pa.array(decoded)], ["doc_id", "n_tokens", "ids", "decoded"]
                )

    read = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return read.mapInArrow(encode, "doc_id bigint, n_tokens bigint, ids string, decoded string")


def encode_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
