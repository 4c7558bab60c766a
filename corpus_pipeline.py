"""Turning a raw table of documents into packed training sequences.

The stages run one after another; each one's result is written to shared storage and read
back before the next begins, so a run that loses executors only repeats part of a stage:

1. remove lines that break quality rules, and documents that lose too much that way;
2. remove lines that repeat an earlier line of the collection;
3. keep one document of each group of near-duplicates;
4. mask personal data and the words that give it away;
5. tokenise and pack everything into sequences with a steady mixture of sources.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.line_rules import keep_clean
from roadpulse.llm.mixture_packing import pack
from roadpulse.llm.near_duplicates import keep_one_of_each
from roadpulse.llm.personal_data import sanitise
from roadpulse.llm.repeated_lines import remove_repeats
from roadpulse.llm.rows import stored
from roadpulse.sources.tables import read_table

#: Near-duplicates share at least this much of their five-word runs, in percent of the union.
NEAR_PERCENT = 80


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return keep_clean(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one."""
    return remove_repeats(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs, NEAR_PERCENT)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return sanitise(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and the sequences they lie in; the vocabulary's folder is in ``TOKENIZER_DIR``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("repeated lines", lines),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
