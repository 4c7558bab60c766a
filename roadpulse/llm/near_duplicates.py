"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its runs of five words. From a signature of minwise tokens, trees of
nodes are grown: at each node a few token positions are chosen, and every document goes on to the
children that its own tokens there name. Alike documents make the same choices and meet. Small nodes
are compared exhaustively, larger ones branch on. Several independent trees bring the
chance to miss a link close to nothing, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from roadpulse.llm.components import connect
from roadpulse.llm.rows import stored, whole_row
from roadpulse.sources.tables import read_table

RUN_WORDS = 5
#: Documents are linked from this similarity on, in percent of the union, unless a caller asks for another one.
MIN_PERCENT = 85
TREES = 12
POSITIONS = 128
#: Levels that are grown at once before nodes are counted, and how often large nodes branch on.
LEVELS, ROUNDS = 3, 3
NODE_DOCS = 400
#: About so many documents of a node that stays large are compared with all of its blocks at first.
GUESTS = 16
#: Length of the signatures that tell pairs apart where components meet.
FINE_POSITIONS = 1024
#: A pair is worth confirming if its signatures agree at no fewer positions than this many deviations below the limit.
DEVIATIONS = 4.58

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(1, 1 << 63, FINE_POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, FINE_POSITIONS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def second_position(min_percent: int) -> float:
    """How often a node chooses a second position, so that a pair at the limit meets in one child on average."""
    return 100 / min_percent - 1


def min_agreeing(positions: int, min_percent: int) -> int:
    """Positions of a signature that must agree before a pair is worth confirming."""
    limit = min_percent / 100
    return int(positions * limit - DEVIATIONS * (positions * limit * (1 - limit)) ** 0.5)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's different five-word runs; a shorter text is one run, an empty one none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(RUN_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs * _MIX + hashes[i : i + len(runs)])
    return np.unique(runs)


def sign(shingles: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """The smallest hash of the set under each of ``positions`` functions."""
    lowest = np.full(positions, np.iinfo(np.uint32).max, np.uint32)
    factors, terms = _FACTORS[:positions, None], _TERMS[:positions, None]
    step = (1 << 19) // positions
    for start in range(0, len(shingles), step):
        part = shingles[start : start + step]
        lowest = np.minimum(lowest, ((part[None, :] * factors + terms) >> np.uint64(32)).astype(np.uint32).min(axis=1))
    return lowest


def descend(nodes: np.ndarray, signatures: np.ndarray, levels: int, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that documents reach some levels below ``nodes``, and the row of the document of each."""
    rows = np.arange(len(nodes))
    for _ in range(levels):
        draw = _mixed(nodes)
        second = (draw >> np.uint64(32)).astype(np.float64) < second_position(min_percent) * 2**32
        chosen = [(nodes, rows, draw % np.uint64(POSITIONS)), (nodes[second], rows[second], _mixed(draw[second]) % np.uint64(POSITIONS))]
        nodes = np.concatenate([_mixed(n * _MIX + (signatures[r, p].astype(np.uint64) << np.uint64(8)) + p) for n, r, p in chosen])
        rows = np.concatenate([r for _, r, _ in chosen])
    return nodes, rows


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x.as_py()) for x in batch.column(1)]
        digests = [np.frombuffer(xxh3_128_digest(x.tobytes()), np.int64) for x in sets]
        signatures = [sign(x) for x in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([x[0] for x in digests], pa.int64()),
                pa.array([x[1] for x in digests], pa.int64()), pa.array([x.tobytes() for x in signatures], pa.binary()),
            ],
            ["doc_id", "n_shingles", "high", "low", "signature"],
        )


def _table(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _grow(min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes below those in the first column; where that is null, below the roots of all trees."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures, ids = _table(batch.column(2), np.uint32), batch.column(1)
            if batch.column(0).null_count:
                roots = [np.full(len(ids), _mixed(np.array([t + 1], np.uint64))[0]) for t in range(TREES)]
            else:
                roots = [batch.column(0).to_numpy().view(np.uint64)]
            for nodes, rows in (descend(x, signatures, LEVELS, min_percent) for x in roots):
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), ids.take(pa.array(rows))], ["node", "doc_id"])

    return grow


def spanning_links(sketches: np.ndarray, least: int) -> np.ndarray:
    """Pairs of a node's documents that connect all that can be connected, by the most alike ones."""
    n, links = len(sketches), []
    best, partner, left = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        left[at] = False
        alike = (sketches == sketches[at]).sum(axis=1)
        closer = left & (alike > best)
        best[closer], partner[closer] = alike[closer], at
        at = int(np.where(left, best, -2).argmax())
        if best[at] >= least:
            links.append((int(partner[at]), at))
    return np.array(links, np.int64).reshape(-1, 2)


def links_between(sketches: np.ndarray, labels: np.ndarray, blocks: np.ndarray, least: int) -> np.ndarray:
    """All pairs of documents under different labels that may be links; where two blocks meet, only pairs across them."""
    links, across = [], blocks.min() != blocks.max()
    for i in range(len(sketches) - 1):
        others = np.flatnonzero((labels[i + 1 :] != labels[i]) & (~across | (blocks[i + 1 :] != blocks[i]))) + i + 1
        close = others[(sketches[others] == sketches[i]).sum(axis=1) >= least]
        links.append(np.stack([np.full(len(close), i), close], axis=1))
    return np.concatenate(links)


def is_reported_at(node: int, one: frozenset[int], other: frozenset[int]) -> bool:
    """Whether two documents that meet in ``node``, and in all nodes they have in common, form a pair there.

    They do so in the smallest of these nodes, so that the pair comes up once however many trees bring them together.
    """
    return min(one & other, default=node) == node


def _compare(find: Callable[..., np.ndarray], min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Candidate pairs of each node, as ``find`` gives them for its sketches, labels, blocks and the positions that must agree.

    Rows come sorted by the place where documents are compared, which is a node or two blocks of one, and a place has few rows.
    """

    def pairs(places: np.ndarray, ids: np.ndarray, labels: np.ndarray, nodes: np.ndarray, blocks: np.ndarray, meets: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(places, prepend=places[0] - 1, append=places[-1] + 1)) if len(places) else np.zeros(1, int)
        starts, rows = edges[:-1], np.diff(edges)
        two = starts[rows == 2]
        least = min_agreeing(sketches.shape[1], min_percent)
        two = two[((sketches[two] == sketches[two + 1]).sum(axis=1) >= least) & (labels[two] != labels[two + 1])]
        found = [np.stack([two, two + 1], axis=1)]
        for start, n in zip(starts[rows > 2], rows[rows > 2], strict=True):
            own = slice(start, start + n)
            found.append(start + find(sketches[own], labels[own], blocks[own], least))
        at = np.concatenate(found)
        both = ids[at[[is_reported_at(nodes[i], meets[i], meets[j]) for i, j in at]]] if len(at) else at
        return pa.RecordBatch.from_arrays([pa.array(both.min(axis=1)), pa.array(both.max(axis=1))], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            meets = np.array([frozenset(x) for x in batch.column(5).to_pylist()], object)
            read = [batch.column(i).to_numpy() for i in range(5)] + [meets, _table(batch.column(6), np.uint8)]
            if rest is not None:
                read = [np.concatenate(x) for x in zip(rest, read, strict=True)]
            last = int(np.argmax(read[0] == read[0][-1]))  # the last place may go on in the next batch
            rest = [x[last:] for x in read]
            if last:
                yield pairs(*(x[:last] for x in read))
        if rest is not None:
            yield pairs(*rest)

    return compare


def _confirm(min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike, last, y = [], None, None
            for one, b, other in zip(batch.column(2), batch.column(1).to_pylist(), batch.column(3), strict=True):
                if b != last:  # pairs come sorted by b
                    last, y = b, shingle_set(other.as_py())
                x = shingle_set(one.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * shared >= min_percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    return confirm


def _branch(signed: DataFrame, min_percent: int) -> DataFrame:
    """``place``, ``doc_id``, ``node`` and whether the document is a ``guest``, for all nodes with at least two documents.

    A small node is one place. What is still large after ``ROUNDS`` consists of similar documents, and to branch on
    would lose more pairs at the limit. It is cut into blocks, each a place of its own, and a few documents are guests
    in all other blocks, which holds most of a large group together. Pairs across blocks are left to ``_places``.
    """
    spark, kind = signed.sparkSession, "node bigint, doc_id bigint"
    grown = signed.select(F.lit(None).cast("bigint").alias("node"), "doc_id", "signature").mapInArrow(_grow(min_percent), kind)
    small = []
    for turn in range(ROUNDS):
        grown = stored(spark, grown, "nodes")
        sizes = grown.groupBy("node").agg(F.count("*").alias("n"))
        shared = stored(spark, grown.join(sizes.where("n > 1"), "node"), "shared-nodes")
        small.append(shared.where(F.col("n") <= NODE_DOCS).select(F.col("node").alias("place"), "doc_id", "node", F.lit(False).alias("guest")))
        large = shared.where(F.col("n") > NODE_DOCS)
        if large.isEmpty():
            break
        if turn < ROUNDS - 1:
            grown = large.join(signed, "doc_id").select("node", "doc_id", "signature").mapInArrow(_grow(min_percent), kind).distinct()
        else:
            blocks = F.ceil(F.col("n") / NODE_DOCS)
            block = F.pmod(F.xxhash64("node", "doc_id"), blocks)
            small.append(large.select(F.xxhash64("node", block), "doc_id", "node", F.lit(False)))
            guests = large.where(F.pmod(F.xxhash64("doc_id", "node"), F.col("n")) < GUESTS)
            guests = guests.select("node", "doc_id", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"))
            small.append(guests.where("block != own").select(F.xxhash64("node", "block"), "doc_id", "node", F.lit(True)))
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.union(more)
    return nodes


def _places(nodes: DataFrame, labelled: DataFrame) -> DataFrame:
    """``place``, ``doc_id``, ``node`` and ``block``, such that all pairs of a node's documents under different labels meet.

    Nodes under one label are left out. In a large node, each block meets each other one in a place of its own. Documents
    under the most common label have their own blocks, and these needn't meet each other.
    """
    rows = nodes.where("not guest").select("node", "doc_id").join(labelled, "doc_id")
    sizes = rows.groupBy("node", "label").agg(F.count("*").alias("n")).groupBy("node")
    sizes = sizes.agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("most")).where("most.n < n")
    large, common = F.col("n") > NODE_DOCS, F.col("most.n")
    sizes = sizes.select(
        "node", F.when(large, F.col("most.label")).alias("common"), F.when(large, F.ceil((F.col("n") - common) / NODE_DOCS)).otherwise(1).alias("rest"),
        F.when(large, F.ceil(common / NODE_DOCS)).otherwise(0).alias("more"),
    )
    at = lambda blocks: F.pmod(F.xxhash64("doc_id", "node"), F.greatest(F.col(blocks), F.lit(1)))
    placed = rows.join(sizes, "node").withColumn("block", F.when(F.col("label") == F.col("common"), F.col("rest") + at("more")).otherwise(at("rest")))
    others = F.when(F.col("block") < F.col("rest"), F.col("rest") + F.col("more")).otherwise(F.col("rest"))
    met = placed.select("node", "doc_id", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)).alias("other"))
    return met.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("place"), "doc_id", "node", "block")


def _candidates(places: DataFrame, sketches: DataFrame, find: Callable[..., np.ndarray], min_percent: int) -> DataFrame:
    """Pairs worth confirming among documents with the same ``place``; ``sketches`` has ``doc_id``, ``label``, ``meets`` and ``sketch``.

    A pair that meets in several nodes is reported at the smallest one that both list under ``meets``, or at
    every node where they list none in common.
    """
    rows = places.join(sketches, "doc_id").select("place", "doc_id", "label", "node", "block", "meets", "sketch")
    return rows.repartition("place").sortWithinPartitions("place", "doc_id").mapInArrow(_compare(find, min_percent), "a bigint, b bigint").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """``a``, ``b`` and whether they are ``alike``, judged on the full sets."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(min_percent), "a bigint, b bigint, alike boolean")


def find_components(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets share at least ``min_percent`` of their union.
    ``component_id`` is the smallest id that links lead to, and the document with that id is kept. Texts
    without words and rows without an id are linked with nothing and kept. Rows that share an id
    count as one document.
    """
    spark = docs.sparkSession
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(spark, read.mapInArrow(_signed, "doc_id bigint, n_shingles bigint, high bigint, low bigint, signature binary"), "signatures")
    # Equal sets are one class, and only its first document takes part in the search.
    classes = stored(spark, signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first")), "classes")
    first = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature").dropDuplicates(["doc_id"])
    nodes = stored(spark, _branch(first, min_percent), "small-nodes")
    searched = first.join(nodes.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_sketched, "doc_id bigint, sketch binary")
    sketches = stored(spark, searched, "sketches")

    alone = sketches.select("doc_id", F.col("doc_id").alias("label"), F.array().cast("array<bigint>").alias("meets"), "sketch")
    pairs = stored(spark, _candidates(nodes.withColumn("block", F.lit(0).cast("bigint")), alone, lambda own, labels, blocks, least: spanning_links(own, least), min_percent), "pairs")
    # Documents of nodes in blocks may have their only links in other blocks.
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(nodes.where("place != node").select("doc_id")).distinct()
    texts = stored(spark, read.join(involved, "doc_id", "left_semi"), "pair-texts")
    judged = stored(spark, _confirmed(pairs, texts, min_percent), "links")
    labels = stored(spark, connect(judged.where("alike").select("a", "b")), "components")

    # A link may be hidden where the pairs tried instead of it failed, so nodes that still fall apart are searched
    # again, for all pairs between their components.
    labelled = involved.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("label"))
    labelled = stored(spark, labelled, "labelled")
    apart = stored(spark, _places(nodes, labelled), "nodes-apart")
    meets = apart.groupBy("doc_id").agg(F.collect_set("node").alias("meets"))
    left = texts.join(meets, "doc_id").select("doc_id", "text").dropDuplicates(["doc_id"])
    fine = stored(spark, left.mapInArrow(_sketched_finely, "doc_id bigint, sketch binary"), "fine-sketches")
    again = _candidates(apart, fine.join(labelled, "doc_id").join(meets, "doc_id"), links_between, min_percent).join(judged.select("a", "b"), ["a", "b"], "left_anti")
    more = stored(spark, _confirmed(again, texts, min_percent), "links")
    links = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more.where("alike").select("a", "b"))
    labels = stored(spark, connect(links), "components")

    placed = classes.join(labels, F.col("first") == F.col("node"), "left").select("high", "low", F.coalesce("component", "first").alias("component"))
    found = signed.select("doc_id", "n_shingles", "high", "low").join(placed, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    return found.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte of each position of the signature, enough to compare documents by."""
    for batch in batches:
        if batch.num_rows:
            small = _table(batch.column(1), np.uint32).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in small], pa.binary())], ["doc_id", "sketch"])


def _sketched_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte of each position of longer signatures, from the texts."""
    for batch in batches:
        small = [sign(shingle_set(x.as_py()), FINE_POSITIONS).astype(np.uint8).tobytes() for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())], ["doc_id", "sketch"])


def keep_one_of_each(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` without those whose component keeps another document."""
    dropped = find_components(docs, min_percent).where("not kept").select(F.col("doc_id").alias("at")).distinct()
    return docs.select(whole_row(docs).alias("row")).join(dropped, F.col("row.doc_id").cast("bigint") == F.col("at"), "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document."""
    return find_components(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
