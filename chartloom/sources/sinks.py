"""Versioned writers for tables and JSON documents.

Output is never overwritten. Each write goes to the next numbered version under its path (``v000001``, ...)
and becomes current once its completion marker is created. Readers therefore never see partial output, and a
failed run leaves the last successful version in place. Deleting old versions is left to a retention job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.sources.storage import glob, read_text, write_text

COMPLETE_MARKER = "_COMPLETE"
VERSION_GLOB = "v" + "[0-9]" * 6


def publish(
    spark: SparkSession, path: str, write_fn: Callable[[str], object], note: str = ""
) -> str:
    """Call ``write_fn`` on a new version directory, write ``note`` to its completion marker, and return its path."""
    existing_versions = [
        version_number(directory) for directory in glob(spark, f"{path}/{VERSION_GLOB}")
    ]
    version = f"{path}/v{max(existing_versions, default=0) + 1:06d}"
    write_fn(version)
    write_text(spark, f"{version}/{COMPLETE_MARKER}", note)
    return version


def version_number(version: str) -> int:
    """Parse the version number from a version directory path."""
    return int(version[-6:])


def list_complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of all complete versions, oldest first."""
    return [
        f"{path}/{marker.split('/')[-2]}"
        for marker in glob(spark, f"{path}/{VERSION_GLOB}/{COMPLETE_MARKER}")
    ]


def current_version(
    spark: SparkSession, path: str, note: str | None = None
) -> str | None:
    """Return the latest complete version's path, or None if there is none or it does not match the given ``note``."""
    versions = list_complete_versions(spark, path)
    if not versions or (
        note is not None
        and read_text(spark, f"{versions[-1]}/{COMPLETE_MARKER}") != note
    ):
        return None
    return versions[-1]


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version of a published table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"No complete table under {path}.")
    return spark.read.load(version, "parquet", schema)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as Parquet and return a DataFrame backed by the written files."""
    version = publish(
        df.sparkSession, path, df.write.partitionBy(*partition_by).parquet
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(version)
    return written_df.select(*df.columns) if partition_by else written_df


def write_json_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Publish a column of single-line JSON documents as JSON Lines, and read them back as the column ``line``."""
    return lines_df.sparkSession.read.text(
        publish(lines_df.sparkSession, path, lines_df.write.text)
    ).toDF("line")
