"""Writers for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.schemas import CLAIM_ERRORS, FACT_COLUMNS


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                     rebalance: bool = True) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite).

    Re-running the same write (a replayed micro-batch or batch job) replaces its own partitions
    and leaves every other partition alone, which makes the write idempotent. Rows are clustered
    by the partition columns first so each task writes few files;
    a large partition, such as a whole micro-batch, is split over many tasks. Without ``rebalance``
    the rows are written as the caller has dealt them.
    """
    dealt = df.hint("rebalance", *partition_cols) if rebalance else df
    (dealt.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).format(fmt).save(path))


def claims_layout(df: DataFrame, batch_id) -> DataFrame:
    """The 21 fact columns plus the partition columns processing_date and batch_id."""
    return df.select(*FACT_COLUMNS, F.to_date("processing_timestamp").alias("processing_date"),
                     F.lit(str(batch_id)).alias("batch_id"))


def errors_layout(df: DataFrame, batch_id) -> DataFrame:
    cols = CLAIM_ERRORS.fieldNames()
    extra = [c for c in ("error_code", "message_id") if c in df.columns]
    return df.select(*cols, *extra, F.to_date("error_timestamp").alias("error_date"),
                     F.lit(str(batch_id)).alias("batch_id"))


def write_claims(df: DataFrame, path: str, batch_id) -> None:
    """Write stored claims into the fact table, partitioned by processing day and batch."""
    write_partitions(claims_layout(df, batch_id), path, ["processing_date", "batch_id"])


def write_errors(df: DataFrame, path: str, batch_id) -> None:
    """Write dead letters into the dead-letter table, partitioned by error day and batch."""
    write_partitions(errors_layout(df, batch_id), path, ["error_date", "batch_id"])
