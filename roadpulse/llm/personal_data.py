"""Removing personal data, and the words that give it away.

Addresses, cards and phone numbers are found by pattern. A word can reveal them as well: where
the collection shows that a word mostly occurs next to one entity, whoever reads the word
learns most of what the entity's name would tell. The share of that information is the word's
disclosure: pointwise mutual information of word and entity, over the entity's own information content.
Words beyond one threshold are generalised, beyond a higher one removed. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import stored, whole_row
from roadpulse.sources.tables import read_table

#: Possessive groups and the looks behind keep long runs of letters or digits linear; matches are the same without.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a kind to occur at all; most texts hold none of it.
CLUES = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
ANY_CLUE = r"@|[0-9]\.[0-9]|[0-9](?:[\x20-]?[0-9]){15}|\+[0-9]"
WORD = r"\p{L}+"
#: The same in a masked text, where the names of kinds are no words.
MASK_OR_WORD = r"\[(?:EMAIL|IP|CARD|PHONE)\]|" + WORD

#: Characters on either side of an entity whose words count as occurring with it.
CONTEXT_CHARS = 80
#: Different contexts in which a word must stand beside an entity before it can reveal it.
MIN_CONTEXTS = 2
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit fits."""
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    weighed = lambda i: F.when(i % 2 == 1, value(i)).when(value(i) > 4, value(i) * 2 - 9).otherwise(value(i) * 2)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


#: Which matches of a pattern count.
VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
    "card": lambda match: F.when(F.length(_digits(match)).between(16, 19), _luhn(_digits(match))).otherwise(False),
    "phone": lambda match: F.length(_digits(match)).between(8, 15),
}


def _matches(text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` and, one more, the stretches of text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.struct(found.alias("found"), F.split(text, pattern).alias("between"))


def _spans(matches: Column, valid: Callable[[Column], Column]) -> Column:
    """Start and end, in code points, of the valid matches."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["before"])
        end = begin + F.length(x["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(valid(x["match"]), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    steps = F.zip_with(matches["found"], F.slice(matches["between"], F.lit(1), F.size(matches["found"])), lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    return F.aggregate(steps, start, step, lambda done: done["spans"])


def _replaced(text: Column, pattern: str, by: Callable[[Column], Column]) -> Column:
    """``text`` with each match replaced by what ``by`` makes of it."""
    parts = F.zip_with(
        F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda between, match: F.concat(between, F.when(match.isNull(), "").otherwise(by(match)))
    )
    return F.array_join(parts, "")


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def find_entities(docs: DataFrame) -> DataFrame:
    """``row``, ``text`` and, for each kind, its matches and valid spans."""
    read = docs.select(whole_row(docs).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    nothing = "struct<found:array<string>,between:array<string>>"
    matched = [F.when(F.col("text").rlike(CLUES[k]), _matches(F.col("text"), p)).otherwise(F.lit(None).cast(nothing)).alias(f"{k}_matches") for k, p in PATTERNS.items()]
    found = read.select("row", "text", *matched)
    spans = [F.coalesce(_spans(F.col(f"{k}_matches"), VALID[k]), F.array().cast("array<struct<start:int,end:int>>")).alias(k) for k in PATTERNS]
    return found.select("*", *spans)


def _contexts(found: DataFrame) -> DataFrame:
    """One row per entity of each text: the text's ``key``, ``entity`` and the ``context`` around it."""

    def of(kind: str) -> Column:
        between = lambda i: F.get(F.col(f"{kind}_matches.between"), i)
        around = lambda i: F.concat_ws(" ", F.right(between(i), F.lit(CONTEXT_CHARS)), F.left(between(i + 1), F.lit(CONTEXT_CHARS)))
        name = lambda m: F.concat(F.lit(f"{kind}:"), F.lower(m) if kind in ("email", "ip") else _digits(m))
        each = F.transform(f"{kind}_matches.found", lambda m, i: F.when(VALID[kind](m), F.struct(name(m).alias("entity"), around(i).alias("context"))))
        return F.coalesce(F.filter(each, lambda x: x.isNotNull()), F.array().cast("array<struct<entity:string,context:string>>"))

    return found.select(F.xxhash64("text").alias("key"), F.inline(F.concat(*map(of, PATTERNS))))


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def text_words(docs: DataFrame) -> DataFrame:
    """A ``key`` for each text, a hash of it, and its different ``words``."""
    text = F.col("text").cast("string")
    return docs.where(text.isNotNull()).select(F.xxhash64(text).alias("key"), _words(text).alias("words"))


def _one_of_each(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """``texts`` without copies; only those with a ``copied`` key are dealt out anew for it."""
    return texts.join(copied, "key", "left_anti").union(texts.join(copied, "key", "left_semi").dropDuplicates(["key"]))


def disclosing_words(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Words that reveal an entity: ``entity``, ``word`` and ``disclosure`` (at most 1).

    Everything is counted in different texts, so copies neither hide nor make a disclosure. The same
    context in several texts is no further evidence: a word needs ``MIN_CONTEXTS`` different ones.
    """
    spark = texts.sparkSession
    pairs = contexts.distinct().select("entity", "key", F.xxhash64("context").alias("context"), F.explode(_words(F.col("context"))).alias("word"))
    pairs = pairs.groupBy("entity", "word").agg(F.countDistinct("key").alias("together"), F.countDistinct("context").alias("contexts"))
    pairs = stored(spark, pairs.where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"), "word-pairs")
    keys = stored(spark, texts.groupBy("key").agg(F.count("*").alias("n")), "text-keys")
    copied = stored(spark, keys.where("n > 1").select("key"), "copied-texts")
    used = _one_of_each(texts, copied).select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    entities = contexts.groupBy("entity").agg(F.countDistinct("key").alias("texts"))
    information = F.log2(F.lit(max(2, keys.count())) / F.greatest("texts", F.lit(1)))
    weighed = pairs.join(used, "word").join(entities, "entity").select(
        "entity", "word", (1 + F.log2(F.least(F.lit(1.0), F.col("together") / F.col("uses"))) / F.greatest(information, F.lit(1e-9))).alias("disclosure")
    )
    return weighed.where(F.col("disclosure") >= GENERALISE_FROM)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): what it discloses, and its sanitised text.

    Columns: ``row`` (all input columns), an array of spans for each kind and for ``term``,
    and ``clean_text``. Null and empty texts have no spans, and a null text stays null. A word that
    reveals an entity is a term in every text that holds it, also where the entity itself is missing.
    """
    clue = F.coalesce(F.col("text").cast("string").rlike(ANY_CLUE), F.lit(False))
    contexts = stored(docs.sparkSession, _contexts(find_entities(docs.where(clue))), "contexts")
    texts = text_words(docs)
    # Stored, both are known to be small where they are, and the texts stay in place for the joins.
    revealing = stored(docs.sparkSession, disclosing_words(texts, contexts).groupBy("word").agg(F.max("disclosure").alias("disclosure")), "revealing-words")
    terms = texts.select("key", F.explode("words").alias("word")).join(revealing, "word").groupBy("key")
    terms = terms.agg(
        F.collect_set("word").alias("words"), F.collect_set(F.when(F.col("disclosure") >= REMOVE_FROM, F.col("word"))).alias("to_remove")
    )
    terms = stored(docs.sparkSession, terms, "terms")
    joined = find_entities(docs).join(terms.withColumnRenamed("key", "at"), F.xxhash64("text") == F.col("at"), "left")

    revealed = lambda word: F.array_contains("words", F.lower(word))
    term = F.when(F.col("words").isNotNull(), _spans(_matches(F.col("text"), WORD), revealed))
    general = lambda word: F.when(F.array_contains("to_remove", F.lower(word)), "").when(revealed(word), "[WORD]").otherwise(word)
    clean = F.when(F.col("words").isNotNull(), _replaced(F.col("text"), MASK_OR_WORD, general)).otherwise(F.col("text"))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    # Entities go first: their own letters are no words.
    masked = reduce(
        lambda df, k: df.withColumn("text", F.when(F.size(k) > 0, _replaced(F.col("text"), PATTERNS[k], lambda m: F.when(VALID[k](m), f"[{k.upper()}]").otherwise(m))).otherwise(F.col("text"))),
        ("email", "card", "phone", "ip"),
        joined.withColumn("term", F.coalesce(term, empty)),
    )
    return masked.select("row", *PATTERNS, "term", F.when(F.col("row.text").isNotNull(), clean).alias("clean_text"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with sanitised texts."""
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType))
    return find_personal_data(docs).select(row.alias("row")).select("row.*")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kinds, numbers and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.concat(*[_listed(k, F.col(k)) for k in PATTERNS])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in [*PATTERNS, "term"]],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _listed("term", F.col("term"))), ",").alias("spans"),
    )
