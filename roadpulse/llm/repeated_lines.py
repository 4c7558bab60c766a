"""Removing lines that repeat, word for word or with one word changed, across a collection.

Lines within the edit bound are found by their deletion neighbourhoods: both lines give the
same text once the differing word is left out. To emit few variants, a first pass leaves out
a quarter of each line at a time; only lines that share such a variant with another line go on
and leave out single words of that quarter. Of lines that match, the earliest by document
id and line number stays. All of it is DataFrame expressions.

Words are what single spaces separate. Lines of fewer than ``MIN_WORDS`` words only match
when equal, as one word of so few can change all. White space around a line doesn't count, and
lines of nothing else stay. Rows that share a ``doc_id`` are documents of their own, in any order, and rows
without one come last.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.rows import SPACE, stored, whole_row
from roadpulse.sources.tables import read_table

MIN_WORDS = 8
#: Lines are cut as if their number of words were the next lower multiple of this.
STEP = 4


_LINES, _ROWS = 1 << 31, 1 << 32
#: Stands for a missing document id: more than any id.
_NO_ID = Decimal(1 << 63)
#: Size of the filter for documents to read again: 4 MB for a collection of any size.
_FILTER_BITS = 1 << 25


def numbered(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``doc_id`` and ``number``, which tells rows with the same id, or none, apart.

    Only such rows are stored with their numbers; where all ids differ, nothing is.
    """
    read = docs.select(whole_row(docs).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"))
    unique = read.withColumn("number", F.lit(0).cast("bigint"))
    shared = read.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("shared"))
    if shared.isEmpty():
        return unique
    shared = stored(docs.sparkSession, shared, "shared-ids")
    same = F.col("doc_id").eqNullSafe(F.col("shared"))
    # The upper bits of the id are the partition, the lower 33 count its rows.
    again = stored(docs.sparkSession, read.join(shared, same, "left_semi").withColumn("at", F.monotonically_increasing_id()), "rows-with-shared-ids")
    again = again.withColumn("part", F.shiftright("at", 33))
    parts = again.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return unique.join(shared, same, "left_anti").union(again.join(F.broadcast(before), "part").select("row", "doc_id", number))


def _place(doc_id: Column, number: Column, line_no: Column) -> Column:
    """Where a line stands, as one number in the order in which lines are kept.

    A number, unlike a struct, lets Spark find minima by hashing instead of sorting.
    """
    document = F.coalesce(doc_id.cast("decimal(20,0)"), F.lit(_NO_ID)) * F.lit(Decimal(_ROWS * _LINES))
    return (document + (number.cast("decimal(10,0)") * F.lit(_LINES) + line_no)).cast("decimal(38,0)")


def _line_no(place: Column) -> Column:
    return F.pmod(place, F.lit(_LINES)).cast("int")


def _number(place: Column) -> Column:
    return F.shiftright(F.pmod(place, F.lit(Decimal(_ROWS * _LINES))).cast("bigint"), 31)


def _doc_id(place: Column) -> Column:
    document = F.lit(Decimal(_ROWS * _LINES))
    doc_id = ((place - F.pmod(place, document)) / document).cast("decimal(20,0)")
    return F.when(doc_id < F.lit(_NO_ID), doc_id).cast("bigint")


def _line_key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def _n_words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def split_lines(rows: DataFrame) -> DataFrame:
    """``place``, ``key`` and bare ``line`` of every line of ``numbered`` rows that has a word."""
    read = rows.select("doc_id", "number", F.posexplode(F.split(F.col("row.text").cast("string"), "\n")).alias("line_no", "line"))
    bare = read.select("doc_id", "number", "line_no", F.btrim("line", F.lit(SPACE)).alias("line")).where("line != ''")
    return bare.select(_place(F.col("doc_id"), F.col("number"), F.col("line_no")).alias("place"), _line_key(F.col("line")).alias("key"), "line")


def _kept_words(quarter: int, size: Column) -> tuple[Column, Column]:
    """Words kept on the left and on the right of a quarter that is left out."""
    return F.floor(size * quarter / 4).cast("int"), (size - F.floor(size * (quarter + 1) / 4)).cast("int")


def quarter_variants(line: Column) -> Column:
    """A hash for each quarter that the line can lack: of the quarter's number, its size and what remains.

    A line whose number of words is a multiple of ``STEP`` may match one a word shorter,
    which is cut by the next lower multiple; it is cut both ways.
    """

    def cut(size: Column) -> list[Column]:
        kept = [_kept_words(q, size) for q in range(4)]
        part = lambda words: F.call_function("substring_index", line, F.lit(" "), words)
        return [F.xxhash64(F.lit(q), size, part(left), part(-right)) for q, (left, right) in enumerate(kept)]

    n = _n_words(line)
    size = (n - n % STEP).cast("int")
    both = F.array(*cut(size), *cut(size - STEP))
    return F.when(n < MIN_WORDS, F.array().cast("array<bigint>")).when((n % STEP == 0) & (n > MIN_WORDS), both).otherwise(F.array(*cut(size)))


def word_variants(lines: DataFrame) -> DataFrame:
    """For each line (``hash``, ``line``, ``gaps`` and ``n`` words) the variants that lack one word within its gaps.

    A variant is a hash of the word's position and of what stands left and right of it. The places
    between words give one each as well, which equals that of a line with one more word there.
    Exclusive ors run along the line, so the work grows with its words and not their square.
    """
    read = lines.select("hash", "gaps", "n", F.posexplode(F.split("line", " ")).alias("at", "word"))
    read = read.select("hash", "gaps", "n", "at", F.xxhash64("at", "word").alias("l"), F.xxhash64(F.col("n") - F.col("at"), "word").alias("r"))
    line = Window.partitionBy("hash")
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = read.select(
        "hash", "gaps", "n", "at", "l", "r", F.bit_xor("l").over(so_far).alias("left"), F.bit_xor("r").over(so_far).alias("right"), F.bit_xor("r").over(line).alias("all")
    )
    before, after = F.col("left").bitwiseXOR(F.col("l")), F.col("all").bitwiseXOR(F.col("right"))
    lacking = F.xxhash64("at", before, after)
    between = F.xxhash64("at", before, after.bitwiseXOR(F.col("r")))
    last = F.when(F.col("at") == F.col("n") - 1, F.xxhash64("n", "left", F.lit(0).cast("bigint")))
    inside = F.exists("gaps", lambda gap: F.col("at").between(gap["start"], gap["end"]))
    return summed.where(inside).select("hash", F.explode(F.array_compact(F.array(lacking, between, last))).alias("variant"))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lines differ by at most one word replaced, added or left out."""
    a, b = F.split(a, " "), F.split(b, " ")
    long, short = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    same = lambda x, y: F.coalesce(F.size(F.filter(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), lambda e: ~e)), F.lit(0))
    first = F.coalesce(F.array_position(F.zip_with(a, b, lambda p, q: p.eqNullSafe(q)), False), F.lit(0)).cast("int")
    tail = lambda x: F.slice(x, first + F.when(F.size(x) == long, 1).otherwise(0), long)
    return (long - short <= 1) & ((first == 0) | (same(tail(a), tail(b)) == 0))


def _shared(variants: DataFrame) -> DataFrame:
    """The rows whose variant another line has too; no line has a variant twice."""
    return variants.withColumn("lines", F.count("*").over(Window.partitionBy("variant"))).where("lines > 1").drop("lines")


def _likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``numbered`` rows of all ``wanted`` documents (``near_id``, ``near_number``) and of few others.

    A join with ``wanted`` then moves little text. Each wanted document sets one bit of a filter of
    fixed size, so with very many of them more others get through, but none is lost.
    """
    bit = lambda doc_id, number: F.pmod(F.xxhash64(doc_id, number), F.lit(_FILTER_BITS))
    bits = wanted.select(bit("near_id", "near_number").alias("bit"))
    bits = bits.select(F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("at")).repartition("bucket")
    bitmaps = bits.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bitmap"))
    own = bit("doc_id", "number")
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(own) == F.col("bucket"))
    return found.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def _repeats(rows: DataFrame) -> DataFrame:
    """The ``place`` of every line of ``numbered`` rows to remove, and of the line to ``keep`` for it."""
    spark = rows.sparkSession
    lines = split_lines(rows)
    read = lines.select("place", "key.*", _n_words(F.col("line")).alias("n_words"), quarter_variants(F.col("line")).alias("cuts"))
    cuts = [F.first(F.get("cuts", F.lit(i))).alias(f"cut{i}") for i in range(8)]
    grouped = read.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("n_words").alias("n_words"), *cuts)
    distinct = stored(spark, grouped, "distinct-lines")

    variants = F.posexplode(F.array(*[f"cut{i}" for i in range(8)])).alias("cut", "variant")
    near = _shared(distinct.select("first", "n_words", variants).where("variant is not null"))
    size = F.col("n_words") - F.col("n_words") % STEP - F.when(F.col("cut") < 4, 0).otherwise(STEP)
    left = F.floor(size * (F.col("cut") % 4) / 4)
    gap = F.struct(left.alias("start"), (F.floor(size * (F.col("cut") % 4 + 1) / 4) + F.col("n_words") - size).alias("end"))
    near = near.groupBy("first").agg(F.collect_set(gap).alias("gaps"))
    near = near.select(_doc_id(F.col("first")).alias("near_id"), _number(F.col("first")).alias("near_number"), _line_no(F.col("first")).alias("line_no"), "gaps")
    near = near.groupBy("near_id", "near_number").agg(F.collect_list(F.struct("line_no", "gaps")).alias("wanted"))
    near = stored(spark, near, "near-places")
    read = _likely_in(rows, near).select("doc_id", "number", F.split(F.col("row.text").cast("string"), "\n").alias("all"))
    found = read.join(near, F.col("doc_id").eqNullSafe(F.col("near_id")) & (F.col("number") == F.col("near_number")))
    found = found.select("doc_id", "number", "all", F.inline("wanted"))
    place = _place(F.col("doc_id"), F.col("number"), F.col("line_no")).alias("place")
    found = found.select(place, F.btrim(F.get("all", F.col("line_no")), F.lit(SPACE)).alias("line"), "gaps")
    found = found.where("line != ''").select("*", _line_key(F.col("line")).alias("key"), F.size(F.split("line", " ")).alias("n"))
    found = found.withColumn("hash", F.col("key.a"))
    texts = stored(spark, found, "near-lines")

    near = _shared(word_variants(texts)).join(texts.select("hash", "key", "place"), "hash")
    near = stored(spark, near, "near-variants")
    earliest = near.groupBy("variant").agg(F.min("place").alias("earlier"))
    pairs = near.join(earliest, "variant").where("earlier < place").groupBy("place", "key").agg(F.min("earlier").alias("earlier"))
    checked = (
        pairs.join(texts.select("place", "line", F.col("key").alias("own")), "place").where("own = key")
        .join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
        .where(one_word_apart(F.col("line"), F.col("other"))).select("key", "earlier")
    )
    changed = checked.groupBy("key.a", "key.b").agg(F.min("earlier").alias("earlier"))
    decided = distinct.select("a", "b", "first", "n").join(changed, ["a", "b"], "left").where("n > 1 or earlier < first")
    decided = decided.select("a", "b", F.least("first", F.coalesce("earlier", "first")).alias("keep"))
    return lines.select("key.*", "place").join(decided, ["a", "b"]).where("place != keep").select("place", "keep")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Every line to remove: ``doc_id``, ``line_no`` (from 0), and ``keep_doc_id``, ``keep_line_no``
    of the line that stands for it, which for a changed line may itself be removed for an earlier one.
    """
    at, keep = F.col("place"), F.col("keep")
    return _repeats(numbered(docs.select("doc_id", "text"))).select(
        _doc_id(at).alias("doc_id"), _line_no(at).alias("line_no"), _doc_id(keep).alias("keep_doc_id"), _line_no(keep).alias("keep_line_no")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines to remove; documents that only had such lines go."""
    rows, at = numbered(docs), F.col("place")
    removed = _repeats(rows).groupBy(_doc_id(at).alias("at"), _number(at).alias("at_number")).agg(F.collect_set(_line_no(at)).alias("removed"))
    split = rows.select("row", "doc_id", "number", F.split(F.col("row.text").cast("string"), "\n").alias("lines"))
    joined = split.join(removed, F.col("doc_id").eqNullSafe(F.col("at")) & (F.col("number") == F.col("at_number")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    cut = joined.select("row", text.alias("text"), F.col("removed").isNull().alias("whole"))
    return cut.where(F.col("whole") | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(row.alias("row")).select("row.*")


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all documents that repeat an earlier one, and which."""
    return find_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
