"""Place documents in shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  From the root down, every document draws an exponential time for each
child of the node it has reached, the shorter the greater the child's weight, and goes to the best.  A change of weights moves documents
only into or out of the subtrees whose weights change.  A new shard opens a region of its own, so it takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store

SHARDS_PER_RACK, RACKS_PER_REGION = 5, 4
NUMBERING_GROUPS = 256  # per shard, numbered apart so that no task orders a whole shard


def tree_of(weights: Sequence[float]) -> list[list[list[float]]]:
    """The shards' weights by region and rack."""
    racks = [list(map(float, weights[at : at + SHARDS_PER_RACK])) for at in range(0, len(weights), SHARDS_PER_RACK)]
    return [racks[at : at + RACKS_PER_REGION] for at in range(0, len(racks), RACKS_PER_REGION)]


def child(key: Column, weights: Column, *path: Column) -> Column:
    """The number of the child that ``key`` goes to at the node reached over ``path``, given the children's weights."""
    def time(i: Column) -> Column:
        drawn = F.xxhash64(key, F.lit(len(path)), *path, i.cast("int"))
        return -F.log((F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)) / F.get(weights, i)

    times = F.transform(F.sequence(F.lit(0), F.size(weights) - 1), time)
    return (F.array_position(times, F.array_min(times)) - 1).cast("int")


def descend(docs: DataFrame, key: str, tree: list[list[list[float]]], column: str) -> DataFrame:
    """Add ``column``, the shard that ``key`` reaches through region and rack; shards are numbered through the whole tree."""
    region, rack = F.col(f"{column}_region"), F.col(f"{column}_rack")
    racks = [[sum(shards) for shards in racks] for racks in tree]
    before = [[sum(len(s) for r in tree[:i] for s in r) + sum(map(len, tree[i][:j])) for j in range(len(tree[i]))] for i in range(len(tree))]
    docs = docs.withColumn(f"{column}_region", child(F.col(key), F.lit([sum(weights) for weights in racks])))
    docs = docs.withColumn(f"{column}_rack", child(F.col(key), F.get(_nested(racks), region), region))
    docs = docs.withColumn(column, child(F.col(key), F.get(F.get(_nested(tree), region), rack), region, rack) + F.get(F.get(_nested(before), region), rack))
    return docs.drop(f"{column}_region", f"{column}_rack")


def _nested(values: list) -> Column:
    return F.array(*map(_nested, values)) if isinstance(values, list) else F.lit(values)


def number_rows(rows: DataFrame, group: str, order: str, column: str) -> DataFrame:
    """Add ``column``, a gapless number from 0 within each ``group``, in parts that are numbered apart."""
    parted = rows.withColumn("numbering_part", F.pmod(F.xxhash64(order), F.lit(NUMBERING_GROUPS)))
    counts = parted.groupBy(group, "numbering_part").agg(F.count("*").alias("part_rows"))
    earlier = Window.partitionBy(group).orderBy("numbering_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(group, "numbering_part", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_shift"))
    within = F.row_number().over(Window.partitionBy(group, "numbering_part").orderBy(order)) - 1
    numbered = parted.withColumn("part_place", within)
    # At most NUMBERING_GROUPS rows for each shard.
    return numbered.join(F.broadcast(shifts), [group, "numbering_part"]).withColumn(column, F.col("part_place") + F.col("part_shift")).drop(
        "numbering_part", "part_place", "part_shift"
    )


def place_documents(
    docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place each row in a shard of ``range(len(weights))``, and say where it goes once one more is added.

    Columns: doc_id, size (UTF-8 bytes of the text and 16), text_crc32, shard, slot (gapless in the shard) and
    grown_shard.  Only the id and the weights decide, so repeated ids share a shard; null ids count as
    one id, null texts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    tree = tree_of(weights)
    placed = descend(descend(sized, "doc_id", tree, "shard"), "doc_id", [*tree, [[float(added_weight)]]], "grown_shard")
    placed = store(placed, "shards")  # drawn once, though numbering reads it twice
    return number_rows(placed, "shard", "doc_id", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal weight, with the shard each has among 41."""
    placed = place_documents(read_table(spark, data_dir, "documents"), [1.0] * 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")
