"""Readers for the Parquet tables, always with a declared schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from claimwatch.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema.

    Filters and projections applied afterwards reach the Parquet reader (pushed filters,
    pruned read schema), so callers simply select what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: every new Parquet file in its folder is new input.

    ``root`` may hold one ``name.parquet`` file (an archive) or a folder of that name that an
    upstream job keeps appending to; both are picked up with the declared schema.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_messages(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """The raw claim message archive, as a batch or as a stream."""
    if streaming:
        return read_table_stream(spark, root, "claim_messages")
    return read_table(spark, root, "claim_messages")


def read_if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist or has no data yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
