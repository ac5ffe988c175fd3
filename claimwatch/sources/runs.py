"""Tables that jobs only add to: plain Parquet, partitioned by the run that wrote the rows.

A run's id is added to the small table ``finished_runs`` after all its rows are written. Readers take
rows of finished runs only, so the tables of a run appear together, and a failed run, whose partitions
the next one overwrites, never does. One job writes at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.sources.sinks import write_partitions
from claimwatch.sources.tables import read_if_exists


def finished_runs(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_exists(lambda: spark.read.schema("run long").parquet(f"{folder}/finished_runs"))


def last_run(spark: SparkSession, folder: str) -> int:
    """The newest finished run, or -1."""
    runs = finished_runs(spark, folder)
    last = None if runs is None else runs.agg(F.max("run")).first()[0]
    return -1 if last is None else int(last)


def read_runs(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """All rows of a table with the ``run`` that wrote them, or None before the first."""
    runs, rows = finished_runs(spark, folder), read_if_exists(lambda: spark.read.parquet(f"{folder}/{table}"))
    if runs is None or rows is None:
        return None
    return rows.withColumn("run", F.col("run").cast("long")).join(runs.distinct(), "run", "left_semi")


def write_run(spark: SparkSession, folder: str, tables: dict[str, DataFrame], run: int | None = None) -> int:
    """Add rows to the tables as one run, by default the next one."""
    run = last_run(spark, folder) + 1 if run is None else run
    for name, rows in tables.items():
        write_partitions(rows.withColumn("run", F.lit(run).cast("long")), f"{folder}/{name}", ["run"])
    spark.range(run, run + 1, numPartitions=1).select(F.col("id").alias("run")).write.mode("append").parquet(f"{folder}/finished_runs")
    return run
