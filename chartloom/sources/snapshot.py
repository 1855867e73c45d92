"""Storage-independent access to a snapshot of the health-record database."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from contextlib import suppress
from copy import copy
from datetime import date
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.dates import is_within_dates
from chartloom.functions.text import match_key
from chartloom.operators.joins import KeyFilter, filter_by_keys, to_reusable_keys
from chartloom.session import SKEW_SETTINGS, set_defaults
from chartloom.sources.native import NativeTableAdapter
from chartloom.sources.readers import TableReader, catalog_reader, file_reader
from chartloom.sources.schemas import (
    DATABASE_TABLES,
    TABLE_BY_SOURCE,
    TABLES,
    check_schema,
)
from chartloom.sources.storage import get_checkpoint_root


class Snapshot:
    """Resolves table and source names to DataFrames validated against their declared schemas.

    ``snapshot["enc"]`` is a full table and ``snapshot["allergies"]`` is one source of a stacked table.
    ``origin`` identifies the snapshot, so that an export only resumes against the data it started with.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: TableReader,
        origin: str,
        parquet_folder: str | None = None,
    ):
        # Fail fast if a cluster has no checkpoint directory, even though only large inputs are staged there.
        get_checkpoint_root(spark)
        set_defaults(spark, SKEW_SETTINGS)
        self.spark = spark
        self.origin = origin
        self.parquet_folder = parquet_folder
        self.replaced: frozenset[str] = frozenset()
        self._read = reader
        self._stored: dict[str, DataFrame] = {}
        self._declared: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in TABLES}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Snapshot:
        """Create a snapshot from tables at ``<folder>/<table>.<file_format>``, each a file or a directory.

        JSON Lines files have no schema, so a missing column is read as null and a mistyped value fails the job.
        """

        def read_json(name: str) -> DataFrame:
            return spark.read.json(
                f"{folder}/{name}.json", TABLES[name].schema, mode="FAILFAST"
            )

        reader = (
            read_json
            if file_format == "json"
            else file_reader(spark, folder, file_format)
        )
        return cls(
            spark,
            reader,
            origin=folder,
            parquet_folder=folder if file_format == "parquet" else None,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Snapshot:
        """Create a snapshot from the tables of a catalog database."""
        return cls(spark, catalog_reader(spark, database), database)

    @classmethod
    def from_native(
        cls, spark: SparkSession, reader: TableReader, origin: str
    ) -> Snapshot:
        """Create a snapshot from the source system's native tables, loaded by ``reader``."""
        return cls(spark, NativeTableAdapter(reader), origin)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        dfs: Mapping[str, DataFrame],
        origin: str | None = None,
    ) -> Snapshot:
        """Create a snapshot from existing DataFrames. ``origin`` defaults to a unique ID."""
        return cls(spark, dfs.__getitem__, origin or uuid.uuid4().hex)

    def narrowed(self, **overrides: DataFrame) -> Snapshot:
        """Return a copy with the given tables replaced by the subsets that a job needs."""
        snapshot = copy(self)
        cached = list(self._declared.items())
        snapshot._declared = {
            name: df
            for name, df in cached
            if TABLE_BY_SOURCE.get(name) not in overrides
        } | overrides
        snapshot.replaced = self.replaced.union(overrides)
        return snapshot

    def only(self, keys: KeyFilter, /, **key_columns: str) -> Snapshot:
        """Return a copy with each named table or source filtered to rows whose key column is in ``keys``."""
        keys = to_reusable_keys(keys)
        return self.narrowed(
            **{
                name: filter_by_keys(self[name], column, keys)
                for name, column in key_columns.items()
            }
        )

    def visits_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the encounters from ``start_date`` to ``end_date``, inclusive."""
        return self["enc"].filter(is_within_dates("encdate", start_date, end_date))

    def prescriptions_numbered(self, order_numbers: KeyFilter) -> DataFrame:
        """Return the prescriptions whose order number, normalized by ``match_key``, is in ``order_numbers``."""
        return filter_by_keys(self["oldrxmain"], match_key("rxorderno"), order_numbers)

    def require(self, source: str, column: str) -> None:
        """Raise a ``SchemaError`` if ``source`` comes from a native table that does not provide ``column``."""
        if isinstance(self._read, NativeTableAdapter):
            self._read.require(source, column)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever a database table's file is added, removed or rewritten."""
        paths = set()
        for name in DATABASE_TABLES:
            # Skip missing tables: a snapshot only needs the ones its jobs read.
            with suppress(KeyError, FileNotFoundError, AnalysisException):
                paths.update(self._read(name).inputFiles())
        files_df = self.spark.read.load(sorted(paths), "binaryFile")
        return f"{self.origin} {files_df.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"

    def stored(self, name: str) -> DataFrame:
        """Return a table exactly as stored, validating its schema on first access."""
        with self._opening[name]:
            if name not in self._stored:
                df = self._read(name)
                check_schema(
                    name, df.schema, TABLES[name].required, TABLES[name].optional
                )
                self._stored[name] = df
        return self._stored[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._declared:
            self._declared[name] = (
                self._source(name) if name in TABLE_BY_SOURCE else self._table(name)
            )
        return self._declared[name]

    def _table(self, name: str) -> DataFrame:
        return self.stored(name).to(TABLES[name].schema)

    def _source(self, name: str) -> DataFrame:
        table = TABLE_BY_SOURCE[name]
        return (
            self[table]
            .filter(F.col("src") == name)
            .selectExpr(*TABLES[table].columns_of(name))
        )


SnapshotOrFolder = Snapshot | str | os.PathLike


def open_snapshot(spark: SparkSession, source: SnapshotOrFolder) -> Snapshot:
    """Return ``source`` as a snapshot, treating a path as a directory of Parquet tables."""
    return (
        source
        if isinstance(source, Snapshot)
        else Snapshot.from_folder(spark, os.fspath(source))
    )
