"""Quality rules that judge lines first and documents by what their lines leave.

Every line is held against punctuation, symbol, shouting, navigation and boilerplate
rules. Lines that fail are removed, and a document that loses too much of its text this way,
is too short or mostly repeats itself, is rejected. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import SPACE_RUN, whole_row, words_of
from roadpulse.sources.tables import read_table

MIN_WORDS = 50
#: Percentage of a document's words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Percentage of a document's non-blank characters that its failing lines may hold.
MAX_LOST_PERCENT = 40

SYMBOLS = r"[#*$%&|<>]"
#: A line needs one of these somewhere: the end of a sentence, in any common script.
SENTENCE_MARK = r"[.!?…。！？؟۔।]"
#: Separators between the items of a menu or a breadcrumb.
MENU_MARK = r" [|»›·•>/] "
#: Phrases of web page furniture; only short lines are judged by them.
BOILERPLATE = (
    r"(?i)\b(cookie policy|use(s)? cookies|privacy policy|terms of (use|service)|all rights reserved|"
    r"(enable|requires) javascript|click here|subscribe to our|sign up for|skip to (main )?content|"
    r"share (this|on)|back to top|powered by|lorem ipsum)\b"
)
BOILERPLATE_CHARS = 200


def line_fails(line: Column) -> Column:
    """True for a line that breaks a rule; lines without a word never fail."""
    size = F.length(line)
    return (
        ~line.rlike(SENTENCE_MARK)
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 20 > size)
        | (F.regexp_count(line, F.lit("[!?]{2}")) * 40 > size)
        | (F.regexp_count(line, F.lit(MENU_MARK)) * 40 > size)
        | ((size <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
    ) & line.rlike(r"[^\x20\x09-\x0D]")


def repeated_starts(windows: Column) -> Column:
    """Starts of the three-word windows that a text holds more than once, ascending.

    ``windows`` is the sorted array of (hash, start); equal windows are neighbours there.
    """
    pairs = F.zip_with(
        F.slice(windows, 1, F.size(windows) - 1),
        F.slice(windows, 2, F.size(windows)),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))


def judge_lines(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``): its counts, verdict and clean text.

    Columns: ``row`` (all input columns as a struct), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``lost_chars``,
    ``kept`` and ``clean_text`` (the text without failing lines). A null or empty text has no
    words and is rejected, with an empty clean text. Rows are judged one by one, so repeated
    rows get the same verdict each.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    split = docs.select(whole_row(docs).alias("row")).select(
        "row", text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines")
    )
    n = F.size("words")
    triples = F.zip_with(
        F.zip_with(F.slice("words", 1, n - 2), F.slice("words", 2, n - 2), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        F.slice("words", 3, n - 2),
        lambda ab, c: F.xxhash64(ab["a"], ab["b"], c),
    )
    counted = split.select(
        "row",
        "lines",
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE_RUN, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("worded"),
        F.filter("lines", lambda x: ~line_fails(x)).alias("good"),
        F.when(n >= 3, triples).alias("hashes"),
    )
    # Most texts repeat no window; only the others need theirs sorted.
    windows = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    counted = counted.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), windows))
    marked = counted.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("windows").isNotNull(), repeated_starts(F.col("windows"))), F.array().cast("array<int>")).alias("starts"),
        F.array_join("good", "\n").alias("clean_text"),
    )
    # A repeated window covers three words, fewer where the next repeated one begins sooner.
    steps = F.zip_with(
        F.col("starts"), F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = (
        marked.withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x))
        .withColumn("base_failed", failed)
        .withColumn("lost_chars", F.col("word_chars") - F.length(F.regexp_replace("clean_text", SPACE_RUN, "")))
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= MAX_LOST_PERCENT * F.col("word_chars")))
        .drop("starts")
    )
    # The generator keeps a later filter on the verdict from being pushed down, which would
    # compute the counts once more for the filter alone.
    return judged.select(F.explode(F.array(F.struct("*"))).alias("judged")).select("judged.*")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines and with the columns of ``docs``."""
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return judge_lines(docs).where("kept").select(row.alias("row")).select("row.*")


def line_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge_lines(read_table(spark, tables_dir, "documents"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_chars",
    )
