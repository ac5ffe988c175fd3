"""Stored days merged into few large files while readers go on.

Streams leave one small file or more for each batch and day. Merging writes a day's rows anew beside
them, then adds the days to the small table ``merged_days`` in one file. Readers take a merged day from
its newest copy and only later batches from the small files, so each row is seen exactly once before,
during and after a run. Both choices are filters on partition columns: replaced files are never opened.

Nothing is deleted: replaced files can go once no reader is left that began before the run. Batches of
a stream are numbered; loads with other ids write few files anyway and stay as they are.
One merging job runs at a time.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions.time import DEFAULT_AS_OF, ts_lit
from claimwatch.sources.sinks import write_partitions
from claimwatch.sources.tables import read_if_exists

# The stored tables and the column that names a row's day.
STORED_DAYS = {"claims": "processing_date", "errors": "error_date"}
REPORT = "table_name string, day date, rows long, files_before long, files_after long"


def _batch() -> Column:
    """The number of the batch that wrote a row; null for other loads."""
    return F.col("batch_id").try_cast("long")


def _key(day: str) -> Column:
    return F.coalesce(F.col(day).cast("string"), F.lit(""))


def _per_day(day: str, values: dict[str, int]) -> Column:
    """The number given for a row's day, or null; one entry per calendar day, for filters on partitions."""
    return F.try_element_at(F.from_json(F.lit(json.dumps(values)), "map<string, bigint>"), _key(day))


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """Each stored row once, with the path and size of its file."""
    day, copies, batches = STORED_DAYS[table], {}, {}
    merged = read_if_exists(lambda: spark.read.parquet(f"{folder}/merged_days"))
    if merged is not None:
        for row in merged.where(F.col("table_name") == table).orderBy("run").toLocalIterator():
            key = str(row["day"] or "")
            copies[key], batches[key] = row["run"], row["last_batch"]

    def scan(path: str) -> DataFrame | None:
        rows = read_if_exists(lambda: spark.read.parquet(path))
        return None if rows is None else rows.select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")
        ).withColumn("batch_id", F.col("batch_id").cast("string"))

    small = scan(f"{folder}/{table}")
    if small is None or not copies:
        return small
    later = small.where(F.coalesce(_batch() > _per_day(day, batches), F.lit(True)))
    large = scan(f"{folder}/{table}_merged").where(F.col("run") == _per_day(day, copies)).drop("run")
    return later.unionByName(large)


def read_stored(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """All rows of a stored table, merged days included, or None before the first row is stored."""
    rows = _read(spark, folder, table)
    return None if rows is None else rows.drop("_file", "_bytes")


def _files_of_days(rows: DataFrame, day: str, as_of: str) -> dict[str, dict]:
    """Rows and files of each day that ended by ``as_of``, and what of it a merge would take in."""
    ended = F.col(day).isNull() | (F.to_timestamp(F.date_add(F.col(day), 1)) <= ts_lit(as_of))
    files = (rows.where(ended).groupBy(day, "_file")
             .agg(F.count(F.lit(1)).alias("rows"), F.first("_bytes").alias("bytes"), F.max(_batch()).alias("batch")))
    numbered = F.col("batch").isNotNull()
    days = files.groupBy(day).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.count_if(numbered).alias("small"),
        F.sum(F.when(numbered, F.col("bytes"))).alias("bytes"), F.max("batch").alias("last_batch"))
    return {str(row[day] or ""): {"day": row[day], **row.asDict()} for row in days.toLocalIterator()}


def merge_stored_days(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite every stored day that ended by ``as_of`` into files of about ``target_bytes``.

    A day below that size becomes one file; rows without a time are a day of their own, null. Days that
    already have no more files than they need are left alone, so a second run writes nothing. Returns
    table_name, day, rows, files_before and files_after for every ended day that has rows.
    """
    report = []
    for table, day in STORED_DAYS.items():
        rows = _read(spark, folder, table)
        if rows is None:
            continue
        before = _files_of_days(rows, day, as_of)
        parts = {key: math.ceil(d["bytes"] / target_bytes) for key, d in before.items() if d["small"]}
        parts = {key: n for key, n in parts.items() if before[key]["small"] > n}
        after = before
        if parts:
            _rewrite(spark, folder, table, rows, parts, before)
            after = _files_of_days(_read(spark, folder, table), day, as_of)
        report += [(table, d["day"], d["rows"], d["files"], after[key]["files"]) for key, d in before.items()]
    return spark.createDataFrame(report, REPORT)


def _rewrite(spark: SparkSession, folder: str, table: str, rows: DataFrame, parts: dict[str, int], found: dict[str, dict]) -> None:
    """Write the days of ``parts`` anew, each into that many files, then let readers switch to them."""
    day = STORED_DAYS[table]
    last = read_if_exists(lambda: spark.read.parquet(f"{folder}/merged_days").agg(F.max("run")).first()[0])
    run = 0 if last is None else last + 1
    chosen = rows.where(_batch().isNotNull() & _per_day(day, parts).isNotNull()).drop("_file", "_bytes")
    sizes = F.broadcast(spark.createDataFrame(list(parts.items()), "_day string, _parts long"))
    part = F.pmod(F.xxhash64(*chosen.columns), F.col("_parts"))
    dealt = (chosen.withColumn("_day", _key(day)).join(sizes, "_day").withColumn("_part", part)
             .repartition("_day", "_part").drop("_day", "_parts", "_part"))
    write_partitions(dealt.withColumn("run", F.lit(run).cast("long")), f"{folder}/{table}_merged", ["run", day], rebalance=False)
    done = [(table, found[key]["day"], run, found[key]["last_batch"]) for key in parts]
    (spark.createDataFrame(done, "table_name string, day date, run long, last_batch long")
     .coalesce(1).write.mode("append").parquet(f"{folder}/merged_days"))
