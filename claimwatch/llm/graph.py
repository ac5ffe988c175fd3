"""Connected components of a graph that is kept as a distributed table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by one from each node to the smallest that it reaches within the partition."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        for a, b in zip(*(batch[k].to_pylist() for k in ("a", "b"))):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    nodes = [x for x in root if find(x) != x]
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array([find(x) for x in nodes], pa.int64())})


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, component), from edges (a, b).

    Each partition first contracts its own edges. Then, until nothing changes, each node's larger
    neighbours and its smaller ones are hung on its smallest neighbour in turn, which ends with
    every component as a star. Nodes without an edge to another node are left out.
    """
    checkpoint_root(edges.sparkSession)
    shrunk = lambda df: df.distinct().mapInArrow(contract, "a long, b long").checkpoint()
    stars, seen = shrunk(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")), None
    while stars.rdd.getNumPartitions() > 1:  # one partition is contracted wholly
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = shrunk(small.union(least.select("a", F.col("m").alias("b"))))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
