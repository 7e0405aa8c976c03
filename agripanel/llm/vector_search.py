"""Exact top-k inner-product search with block-at-a-time pruning.

Similar vectors are put together: in slabs by the nearest of a few sampled vectors, and within a slab in small
blocks by repeated halving.  Slabs and blocks keep the extremes of every component, whose summed best
products bound all scores inside.  A query first searches the slab with the greatest bound; with the k-th score
found there it goes on only to slabs that may hold a better one.  Blocks are visited in the order of their
bounds, scored through their own vectors, and skipped once the bound falls below the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store

BLOCK = 64
PIVOTS = 256  # sampled vectors that slabs are ordered by; they only decide what lies together
MOST_SLABS = 4096  # whose extremes go to all tasks: beyond 67 million vectors slabs grow instead
NONE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
SCORES = "query_id long, vec_id long, score long"


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, by floating point where all sums are small enough for it."""
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64) if most < 1 << 53 else queries @ vectors.T


def bounds_of(queries: np.ndarray, most: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each query and group of vectors, a score that none of the group exceeds, from the group's extremes."""
    return products(np.maximum(queries, 0), most) + products(np.minimum(queries, 0), least)


def halved(vectors: np.ndarray) -> np.ndarray:
    """An order that puts similar vectors next to each other: halves by the component that varies most, again and again."""
    parts, order = [np.arange(len(vectors))], []
    while parts:
        rows = parts.pop()
        if len(rows) <= BLOCK:
            order.append(rows)
            continue
        widest = vectors[rows].var(axis=0).argmax()
        half = -(-len(rows) // (2 * BLOCK)) * BLOCK  # whole blocks on the left
        split = np.argpartition(vectors[rows, widest], half - 1)
        parts += [rows[split[half:]], rows[split[:half]]]
    return np.concatenate(order) if order else np.empty(0, np.int64)


class BlockIndex:
    """Blocks of a slab's vectors with the largest and smallest value of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = halved(vectors)
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.vectors, starts)
        self.least = np.minimum.reduceat(self.vectors, starts)
        self.scored = 0  # pairs of query and block so far

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of the query, vector id, score) of each query's best ``k``, ties to the smaller id; never the query itself.

        Scores below a query's floor may be missing.
        """
        bounds = bounds_of(queries, self.most, self.least)
        order = np.argsort(-bounds, axis=1, kind="stable")
        floors = np.full(len(queries), NONE) if floors is None else floors
        scores = np.full((len(queries), k), NONE)
        found = np.full((len(queries), k), NO_ID)
        for step in range(order.shape[1]):
            block = order[:, step]
            # A block whose bound equals the k-th score may still hold an equal score of a smaller id.
            open_rows = np.flatnonzero(bounds[np.arange(len(queries)), block] >= np.maximum(scores[:, -1], floors))
            if not len(open_rows):
                break
            self.scored += len(open_rows)
            by_block = open_rows[np.argsort(block[open_rows], kind="stable")]
            for rows in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                inside = slice(block[rows[0]] * BLOCK, (block[rows[0]] + 1) * BLOCK)
                ids = self.ids[inside]
                own = ids == query_ids[rows, None]
                all_scores = np.concatenate([scores[rows], np.where(own, NONE, products(queries[rows], self.vectors[inside]))], axis=1)
                all_ids = np.concatenate([found[rows], np.where(own, NO_ID, ids)], axis=1)
                best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]  # ~x falls as x rises, without overflow
                scores[rows] = np.take_along_axis(all_scores, best, 1)
                found[rows] = np.take_along_axis(all_ids, best, 1)
        row, place = np.nonzero(found != NO_ID)
        return row, found[row, place], scores[row, place]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def usual_length(table: DataFrame, column: str) -> int:
    """The most frequent length of the vectors, the longer one on a tie; 0 without any."""
    lengths = table.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return usual["length"] if usual else 0


def put_together(vectors: DataFrame, slabs: int) -> DataFrame:
    """(id, vector, slab): the vectors in slabs of about equal size, ordered by the nearest of ``PIVOTS`` sampled ones."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()
    pivots = _matrix(sample["vector"]).astype(float)
    lengths = (pivots**2).sum(axis=1)

    @F.arrow_udf("int")
    def nearest(some: pa.Array) -> pa.Array:
        given = _matrix(some).astype(float).reshape(len(some), pivots.shape[1])
        return pa.array((2 * given @ pivots.T - lengths).argmax(axis=1).astype(np.int32))

    ordered = vectors.withColumn("near", nearest("vector")).repartitionByRange(slabs, "near", "id")
    return store(ordered.select("id", "vector", F.spark_partition_id().alias("slab")), "slabs")


def top_scores(
    queries: DataFrame, vectors: DataFrame, k: int = 5, slab_rows: int = 16_384, batch_rows: int = 65_536,
    id_column: str = "vec_id", vector_column: str = "vector",
) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all vectors but its own id.

    Both tables hold integer vectors under ``vector_column``; null vectors and those without the most
    frequent length take no part.  Returns query_id, rank, vec_id and score; fewer rows where there are fewer vectors.  Equal scores go to the smaller id.
    """
    size = usual_length(vectors, vector_column)
    if size == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries, vectors = (
        t.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(F.size("vector") == size) for t in (queries, vectors)
    )
    together = put_together(vectors, min(MOST_SLABS, max(1, -(-vectors.count() // slab_rows))))
    extremes = together.groupBy("slab").agg(*[F.array(*[best(F.get("vector", i)) for i in range(size)]).alias(name) for name, best in (("most", F.max), ("least", F.min))])
    extremes = extremes.toArrow()  # at most MOST_SLABS rows
    slabs = extremes["slab"].to_numpy()
    most, least = (_matrix(extremes[c]) for c in ("most", "least"))
    batches = max(1, -(-queries.count() // batch_rows))

    def routed(asking: DataFrame, first: bool) -> DataFrame:
        """(id, vector, floor, slab): each query with the slab of the greatest bound, or with all others that may hold a score from its floor on."""

        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for at in range(0, len(part), 1000):
                    some = part.slice(at, 1000)
                    bounds = bounds_of(_matrix(some.column(1)), most, least)
                    home = np.arange(len(slabs)) == bounds.argmax(axis=1)[:, None]
                    row, slab = np.nonzero(home if first else ~home & (bounds >= some.column(2).to_numpy()[:, None]))
                    yield pa.RecordBatch.from_arrays([*some.take(pa.array(row)).columns, pa.array(slabs[slab])], names=["id", "vector", "floor", "slab"])

        return asking.select("id", "vector", "floor").mapInArrow(run, "id long, vector array<long>, floor long, slab int")

    def search(wanted: pa.Table, given: pa.Table) -> pa.Table:
        if not len(wanted) or not len(given):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        query_ids = wanted["id"].to_numpy()
        index = BlockIndex(given["id"].to_numpy(), _matrix(given["vector"]))
        row, found, scores = index.search(query_ids, _matrix(wanted["vector"]), k, wanted["floor"].to_numpy())
        return pa.table({"query_id": query_ids[row], "vec_id": found, "score": scores})

    def searched(asking: DataFrame) -> DataFrame:
        left = asking.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
        right = together.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
        return store(left.groupBy("batch", "slab").cogroup(right.groupBy("batch", "slab")).applyInArrow(search, SCORES), "scores")

    scored = searched(routed(queries.withColumn("floor", F.lit(int(NONE))), first=True))
    if len(slabs) > 1:
        floors = scored.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        known = queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", F.coalesce("floor", F.lit(int(NONE))))
        scored = scored.unionByName(searched(routed(known, first=False)))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(table: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """Keep rows whose vector is whole and finite, as floor(scale * x) under ``vector``."""
    x = F.col(column)
    fine = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(F.coalesce(fine, F.lit(False))).withColumn("vector", F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = quantised(read_table(spark, data_dir, "embeddings")).select("vec_id", "vector")
    return top_scores(vectors.where(F.col("vec_id") % 50 == 0), vectors)
