"""Readers that load a table by name from files, a catalog or a relational database."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType

TableReader = Callable[[str], DataFrame]


def file_reader(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> TableReader:
    """Return a reader for ``<folder>/<table>.<file_format>`` files or folders in a self-describing format."""
    return lambda name: spark.read.load(f"{folder}/{name}.{file_format}", file_format)


def catalog_reader(spark: SparkSession, database: str) -> TableReader:
    """Return a reader for a catalog database, so jobs benefit from its tables' partitioning and bucketing."""
    return lambda name: spark.table(f"{database}.{name}")


def jdbc_reader(
    spark: SparkSession, url: str, schema: str, connections: int = 16, **options: str
) -> TableReader:
    """Return a reader that splits each table in ``schema`` into ``connections`` partitions on its first integer column.

    ``options`` are passed to Spark's JDBC reader. Jobs may read a table more than once, so copy a live database
    with ``source_load`` first.
    """

    def read(name: str) -> DataFrame:
        table = f"{schema}.{name}"
        load_jdbc = partial(
            spark.read.load, format="jdbc", url=url, preferTimestampNTZ=True, **options
        )
        unpartitioned_df = load_jdbc(dbtable=table)
        partition_column = next(
            (
                field.name
                for field in unpartitioned_df.schema
                if isinstance(field.dataType, IntegerType | LongType)
            ),
            None,
        )
        if partition_column is None:
            return unpartitioned_df
        lower_bound, upper_bound = load_jdbc(
            dbtable=f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
        ).first()
        return load_jdbc(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=connections,
        )

    return read
