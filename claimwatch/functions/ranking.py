"""Exact ranks and running sums that never put one key, or the whole table, into one task.

A plain ``row_number().over(Window.orderBy(...))`` or a window over a hot key runs in a single
task. Here rows are range-partitioned on the ordering (a per-row id breaks full ties, so even a
key or a group of identical copies holding a third of all rows spreads over many partitions).
Each partition computes local running sums; per-partition totals are small and give each
partition its offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root

_PID, _TB = "_rk_pid", "_rk_tiebreak"


def running_sum(df: DataFrame, values: dict[str, Column], order: list[Column],
                by: list[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums ``values`` (name -> column) ordered by ``order`` within ``by``.

    Rows that tie on every order column get distinct, consecutive positions in an arbitrary
    but deterministic order. Exact for integer-valued sums.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(values)
    base = df.select("*", *[values[k].alias(f"_rk_v_{k}") for k in names],
                     F.monotonically_increasing_id().alias(_TB))
    part_cols = [F.col(c).asc_nulls_first() for c in by]
    ranged = base.repartitionByRange(n, *part_cols, *order, F.col(_TB)).withColumn(_PID, F.spark_partition_id())

    local_w = Window.partitionBy(_PID, *by).orderBy(*order, F.col(_TB)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(f"_rk_v_{k}").over(local_w).alias(f"_rk_l_{k}") for k in names])
    # Partition ids are only meaningful for one execution of the range shuffle; materialize the
    # locally summed rows once (a reliable checkpoint in the shared checkpoint folder) so the
    # per-partition totals and the rows they offset come from the same data.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)

    totals = local.groupBy(_PID, *by).agg(*[F.sum(f"_rk_v_{k}").alias(f"_rk_t_{k}") for k in names])
    before_w = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *by, *[F.coalesce(F.sum(f"_rk_t_{k}").over(before_w), F.lit(0))
                                         .alias(f"_rk_o_{k}") for k in names])
    if not by:
        # One row per range partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_rk_loc.{c}").eqNullSafe(F.col(f"_rk_off.{c}")) for c in [_PID, *by]])
    joined = local.alias("_rk_loc").join(offsets.alias("_rk_off"), cond, "inner")
    out_cols = [F.col(f"_rk_loc.{c}") for c in df.columns]
    sums = [(F.col(f"_rk_loc._rk_l_{k}") + F.col(f"_rk_off._rk_o_{k}")).alias(k) for k in names]
    return joined.select(*out_cols, *sums)


def ranked(df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "rank",
           num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``row_number`` named ``name`` within ``by`` ordered by ``order``."""
    return running_sum(df, {name: F.lit(1).cast("long")}, order, by, num_partitions)


def top_k(df: DataFrame, order: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based int rank.

    Spark plans ``orderBy().limit()`` as a distributed top-k (each task keeps ``limit`` rows);
    only those ``limit`` rows are numbered in one task, a bound fixed by the caller.
    """
    top = df.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], limit: int,
                    name: str = "rank") -> DataFrame:
    """The first ``limit`` rows per group with a 1-based int rank.

    The ``rank <= limit`` filter lets Spark insert a group limit before the shuffle, so a hot
    group ships at most ``limit`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.select(*df.columns, F.row_number().over(w).alias(name))
            .where(F.col(name) <= limit)
            .withColumn(name, F.col(name).cast("int")))


def hash_rank(df: DataFrame, hash_col: str, by: list[str] | None = None, name: str = "rank",
              buckets: int = 1024) -> DataFrame:
    """1-based rank by a 64-bit hash column within ``by``, for rows whose hashes are distinct.

    Rows fall into ``buckets`` hash ranges (the top bits of the hash), which are balanced because
    the hashes are uniform and distinct; each bucket is numbered locally and offset by the sizes
    of the buckets before it (a table of at most groups x buckets rows). Deterministic, so every
    re-execution gives the same ranks.
    """
    by = list(by or [])
    bits = max(1, (buckets - 1).bit_length())
    b = F.shiftrightunsigned(F.col(hash_col), 64 - bits).alias("_hr_b")
    tagged = df.select("*", b)
    sizes = tagged.groupBy(*by, "_hr_b").agg(F.count(F.lit(1)).alias("_hr_n"))
    before = Window.partitionBy(*by).orderBy("_hr_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_hr_b", F.coalesce(F.sum("_hr_n").over(before), F.lit(0)).alias("_hr_o"))
    local = tagged.withColumn("_hr_l", F.row_number().over(Window.partitionBy(*by, "_hr_b").orderBy(hash_col)))
    keys = [*by, "_hr_b"]
    if not by:
        offsets = F.broadcast(offsets)  # at most ``buckets`` rows
    joined = local.join(offsets, keys)
    return joined.select(*df.columns, (F.col("_hr_l") + F.col("_hr_o")).cast("long").alias(name))


def sums_before(events: DataFrame, queries: DataFrame, by: list[str], at: str, values: list[str]) -> DataFrame:
    """Add to each query row the sums of ``values`` over its key's events strictly before its time ``at``.

    Both sides have the columns ``by`` and ``at``; sums are named ``<value>_before`` and are 0 where
    nothing comes before. The difference of two such rows gives the sum over any range of time
    without listing pairs of queries and events. Exact for integers; null times match nothing.
    """
    rows = queries.withColumn("_sb_event", F.lit(0)).unionByName(
        events.where(F.col(at).isNotNull()).select(*by, at, *values, F.lit(1).alias("_sb_event")), allowMissingColumns=True)
    sums = {f"{v}_before": F.coalesce(F.col(v), F.lit(0)).cast("long") for v in values}
    summed = running_sum(rows, sums, [F.col(at), F.col("_sb_event")], by)
    return summed.where("_sb_event = 0").select(*queries.columns, *[F.when(F.col(at).isNull(), 0).otherwise(F.col(s)).alias(s) for s in sums])
