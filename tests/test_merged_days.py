"""Merging small files of stored days: rows stay, readers go on, later batches are seen."""

import pytest
from pyspark.sql import functions as F

from claimwatch.schemas import TABLES
from claimwatch.sources.merged_days import merge_stored_days, read_stored
from claimwatch.sources.sinks import write_claims, write_errors

AS_OF = "2026-12-03T00:00:00Z"


def _claims(spark, rows):
    made = spark.createDataFrame(rows, "claim_id string, at string").withColumn("processing_timestamp", F.col("at").cast("timestamp"))
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in TABLES["claim_facts"]])


def _stored(spark, folder):
    return sorted((r.claim_id, str(r.processing_date), r.batch_id) for r in read_stored(spark, folder, "claims").collect())


@pytest.fixture
def folder(spark, tmp_path):
    path = str(tmp_path)
    for batch in range(3):
        write_claims(_claims(spark, [(f"a{batch}", "2026-12-01 10:00:00"), ("again", "2026-12-01 23:59:59"),
                                     ("again", "2026-12-01 23:59:59"), (f"b{batch}", "2026-12-02 00:00:00"),
                                     (f"c{batch}", "2026-12-03 00:00:00"), (f"n{batch}", None)]), f"{path}/claims", batch)
    return path


def _report(merged):
    return {(r.table_name, str(r.day)): (r.rows, r.files_before, r.files_after) for r in merged.collect()}


def test_days_become_one_file_and_a_second_run_changes_nothing(spark, folder, tmp_path):
    errors = spark.createDataFrame([(None, "x", "2026-12-01 01:00:00", None, None)],
                                   "claim_id string, error string, error_timestamp string, raw_claim string, raw_message string")
    write_errors(errors.withColumn("error_timestamp", F.col("error_timestamp").cast("timestamp")), f"{folder}/errors", 0)
    before, early_reader = _stored(spark, folder), read_stored(spark, folder, "claims")
    got = _report(merge_stored_days(spark, folder, AS_OF))
    assert got == {("claims", "2026-12-01"): (9, 3, 1), ("claims", "2026-12-02"): (3, 3, 1), ("claims", "None"): (3, 3, 1),
                   ("errors", "2026-12-01"): (1, 1, 1)}
    assert _stored(spark, folder) == before
    assert early_reader.count() == len(before)

    files = sorted(tmp_path.rglob("*.parquet"))
    assert set(_report(merge_stored_days(spark, folder, AS_OF)).values()) == {(9, 1, 1), (3, 1, 1), (1, 1, 1)}
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_later_batches_and_loads_of_a_merged_day_are_seen(spark, folder):
    merge_stored_days(spark, folder, AS_OF)
    before = _stored(spark, folder)
    late = _claims(spark, [("late", "2026-12-01 12:00:00")])
    write_claims(late, f"{folder}/claims", 3)
    write_claims(late, f"{folder}/claims", "archive-7")
    after = sorted([*before, ("late", "2026-12-01", "3"), ("late", "2026-12-01", "archive-7")])
    assert _stored(spark, folder) == after
    assert _report(merge_stored_days(spark, folder, AS_OF))["claims", "2026-12-01"] == (11, 3, 2)
    assert _stored(spark, folder) == after


def test_days_above_the_target_size_become_several_files(spark, folder):
    before = _stored(spark, folder)
    size = sum(r.n for r in spark.read.parquet(f"{folder}/claims").where("processing_date = '2026-12-01'")
               .select("_metadata.file_path", F.col("_metadata.file_size").alias("n")).distinct().collect())
    rows, had, has = _report(merge_stored_days(spark, folder, AS_OF, size // 2 + 1))["claims", "2026-12-01"]
    assert (rows, had) == (9, 3) and has <= 2
    assert _stored(spark, folder) == before


def test_nothing_stored(spark, tmp_path):
    assert merge_stored_days(spark, str(tmp_path), AS_OF).count() == 0
