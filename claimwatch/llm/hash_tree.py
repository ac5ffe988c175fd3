"""Shard documents by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.ranking import hash_rank

Tree = Sequence[Sequence[Sequence[float]]]

#: Weights of 24 shards in 2 regions of 3 racks.
EVEN_TREE: Tree = [[[1.0] * 4] * 3] * 2


def draw(weights: Column, *key: Column | str) -> Column:
    """The index that wins a draw among weights.

    Each index draws an exponential number from the key, divided by its weight, and the smallest
    wins. A larger weight makes only its own number smaller, so keys move to that index alone.
    """
    def number(weight: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, index), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct(F.when(weight > 0, -F.log(uniform) / weight).otherwise(F.lit(float("inf"))), index.alias("index"))

    return F.array_min(F.transform(weights, number))["index"]


def tree_shard(key: str, tree: Tree) -> Column:
    """The shard that a key reaches: region, rack and shard are drawn one after the other.

    Shards are numbered in the order of the tree. A key leaves its shard only if a weight on its way
    changes, or that of a node which now wins its draw. A shard added in a region of its own
    therefore takes keys into itself and moves no others.
    """
    racks = [[float(sum(rack)) for rack in region] for region in tree]
    before, firsts = 0, []
    for region in tree:
        firsts.append([])
        for rack in region:
            firsts[-1].append(before)
            before += len(rack)
    array = lambda x: F.array(*map(array, x)) if isinstance(x, (list, tuple)) else F.lit(x)
    region = draw(array([sum(x) for x in racks]), F.col(key), F.lit("region"))
    ways = F.transform(F.array(region), lambda r: F.struct(r.alias("region"), draw(F.get(array(racks), r), F.col(key), F.lit("rack"), r).alias("rack")))
    return F.transform(ways, lambda w: F.get(F.get(array(firsts), w["region"]), w["rack"]) + draw(
        F.get(F.get(array([list(map(list, x)) for x in tree]), w["region"]), w["rack"]), F.col(key), F.lit("shard"), w["region"], w["rack"]))[0].cast("int")


def shard_documents(docs: DataFrame, tree: Tree = EVEN_TREE, buckets: int = 4096) -> DataFrame:
    """Give each document a shard and a place in it.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id, size (bytes
    of text plus 8), text_crc32, law, shard, slot (from 0 without gaps) and grown_shard, the shard if
    one more were added. The law is ``key``: id and tree alone decide. Equal ids, null included, share
    a shard. A null text counts as empty. Slots follow a hash of the id, counted in ``buckets`` parts
    of each shard, so that no shard is numbered by one task. An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        tree_shard("doc_id", tree).alias("shard"), tree_shard("doc_id", [*tree, [[1.0]]]).alias("grown_shard"),
        F.xxhash64("doc_id", F.lit("slot")).alias("place"))
    return hash_rank(rows, "place", by=["shard"], name="slot", buckets=buckets).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
