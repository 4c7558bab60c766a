"""Whitening of embeddings: projecting vectors on their principal components, each scaled to variance one.

Centred rows become the blocks of a distributed matrix. The transposed matrix times itself gives the
scatter of all dimensions, whose eigenvectors are found on the driver (a matrix of dimensions by
dimensions, whatever the number of rows), and a second multiplication projects every row.

Vectors are rounded down to a grid first. Statistics count each distinct vector once, so that
thousands of copies of one text don't pull the components towards themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import DenseMatrix, Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.rows import stored, whole_row
from roadpulse.sources.tables import read_table

#: Numbers in one block of the distributed matrix (512 kB).
BLOCK_ENTRIES = 1 << 16
#: Tasks that the scatter's sum is divided over.
SCATTER_PARTS = 64
#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33


def on_grid(vector: Column, steps: int) -> Column:
    """``vector`` with each entry as the whole number of ``1/steps`` below it; null if an entry is missing or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("bigint")))


def number_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df``, written once, with ``index``: its rows numbered from 0 without gaps.

    Only the row counts of partitions are gathered to turn numbers within partitions into such an index.
    """
    kept = stored(spark, df.select("*", F.monotonically_increasing_id().alias("id")), "vectors")
    counts = sorted(tuple(r) for r in kept.groupBy(F.shiftright("id", ROW_BITS)).count().collect())
    before = np.cumsum([0] + [n for _, n in counts]).tolist()
    starts = spark.createDataFrame([(part, start) for (part, _), start in zip(counts, before)], "part long, start long")
    within = F.col("id").bitwiseAND((1 << ROW_BITS) - 1)
    return kept.join(F.broadcast(starts), F.shiftright("id", ROW_BITS) == F.col("part")).select(*df.columns, (F.col("start") + within).alias("index"))


def to_blocks(rows: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The vectors ``x`` of ``rows``, less ``mean``, as a distributed matrix whose rows are given by ``index``."""
    width = len(mean)
    height = max(1, BLOCK_ENTRIES // width)

    def block(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.zeros((height, width))
        values[[r.at for r in row.rows]] = np.array([r.x for r in row.rows], float) - mean
        return (row.block, 0), DenseMatrix(height, width, values.ravel(), isTransposed=True)

    # A block never gathers more than its own rows.
    at = (F.col("index") % height).cast("int").alias("at")
    gathered = rows.groupBy(F.floor(F.col("index") / height).cast("int").alias("block")).agg(F.collect_list(F.struct(at, "x")).alias("rows"))
    return BlockMatrix(gathered.rdd.map(block), height, width)


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself, summed in ``SCATTER_PARTS`` tasks.

    The product is a single block, which ``BlockMatrix.multiply`` of PySpark would sum in one task. The
    method it calls takes the number of partial sums as a second argument.
    """
    model = blocks._java_matrix_wrapper._java_model
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", model, SCATTER_PARTS)
    return BlockMatrix(product, blocks.numCols(), blocks.numCols()).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """``row`` (the input row) and, for each of the first ``components`` components, its number from 1 as ``component``, the
    row's scaled projection as ``whitened`` and the component's share of the variance as ``explained``.

    Every row also has ``n``, the number of distinct vectors; ``deviation``, the squared distance of its vector from their
    mean, in grid steps and times ``n * n`` (an exact decimal); and ``identity_error``, by how much the covariance of the
    projected distinct vectors differs from the identity at most.

    Rows whose vector is missing, or holds a missing or infinite entry, are left out. Repeated rows are all returned. A vector
    shorter than others counts as ending in zeros. Components without variance are left out, so a table that is empty or
    whose vectors are all equal gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select(whole_row(vectors).alias("row"), on_grid(F.col(f"`{column}`"), steps).alias("x")).where("x is not null")
    rows = number_rows(spark, usable)
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("x"))))
    fit = stored(spark, rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    n = fit.count()
    kinds = {"component": "int", "whitened": "double", "explained": "double", "n": "bigint", "deviation": "decimal(38,0)", "identity_error": "double"}
    nothing = usable.where("false").select("row", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])
    if not size or not n:
        return nothing
    sums = [total for _, total in sorted(map(tuple, fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()))]
    mean = np.array([total / n for total in sums])

    covariance = scatter(to_blocks(fit, mean)) / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, int(np.sum(variances > max(variances[0], 0) * size * np.finfo(float).eps)))
    if not kept:
        return nothing
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(size, kept, scaled.flatten("F")))], 1), size, kept)
    blocks = to_blocks(rows, mean).multiply(projection)
    height = blocks.rowsPerBlock
    projected = blocks.blocks.flatMap(lambda b: [(b[0][0] * height + i, values) for i, values in enumerate(b[1].toArray().tolist())])
    projected = stored(spark, spark.createDataFrame(projected, "index long, whitened array<double>"), "whitened")

    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    found = projected.join(fit.select("index"), "index").agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))

    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    dot = lambda other: F.aggregate(F.zip_with("x", other, lambda a, b: (a * b).cast("decimal(38,0)")), whole(0), lambda s, v: (s + v).cast("decimal(38,0)"))
    deviation = whole(n * n) * dot(F.col("x")) - whole(2 * n) * dot(F.array(*map(F.lit, sums))) + whole(sum(s * s for s in sums))
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances[:kept]])
    return (
        rows.join(projected, "index")
        .select("row", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("pos", "whitened"))
        .select("row", (F.col("pos") + 1).alias("component"), "whitened", F.get(explained, F.col("pos")).alias("explained"),
                F.lit(n).cast("bigint").alias("n"), "deviation", F.lit(float(error)).alias("identity_error"))
    )


def whiten_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every usable row of ``embeddings``; ``deviation`` is null where it exceeds a bigint."""
    whitened = whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return whitened.select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained", "identity_error"
    )
