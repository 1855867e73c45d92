"""The common resource definition: a declared extract schema, a JSON document format and shared export logic."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartloom.extracts.shapes import Document, Envelope
from chartloom.operators.joins import KeyFilter, to_reusable_keys
from chartloom.sources.schemas import check_schema
from chartloom.sources.sinks import write_json_lines, write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

# Maps each key column to the ``build`` parameter(s) that filter on it.
_KEY_ARGUMENTS = {
    "patientid": "patient",
    "encounterid": "encounter",
    "doctorid": "doctor",
    "oldrxid": "prescription",
    "reportid": "report",
    "referralid": "referral",
    "transid": "transcription",
    "docid": "document",
    "id": "policy doctor pharmacy",
}


@dataclass(frozen=True)
class Resource:
    """Definition of one API resource.

    ``build`` computes its *table*, which has a column for every API field. The *extract* is the subset of that
    table that every snapshot can populate: the declared ``columns`` of the rows that match ``extract_rows``.
    ``documents`` serializes the table to JSON. ``unsourced`` lists API fields with no source column; they stay null.
    ``repeats_by`` names the columns that distinguish rows with the same key, unless they form a patient's numbered list.
    """

    name: str
    build: Callable[..., DataFrame]
    columns: str
    documents: Document | Envelope
    unsourced: str = ""
    extract_rows: str = "true"
    repeats_by: str = ""

    @property
    def key(self) -> str:
        """The extract's first column, which is the API's lookup key."""
        return self.columns.split()[0]

    @property
    def entry_columns(self) -> list[str]:
        """The columns that, together with ``key``, uniquely identify an extract row; empty if ``key`` is unique."""
        is_numbered_list = self.key == "patientid" and "ordinal" in self.columns.split()
        return ["ordinal"] if is_numbered_list else self.repeats_by.split()

    def accepted(self, **options) -> dict:
        """Return the subset of ``options`` that ``build`` accepts."""
        return {
            name: value
            for name, value in options.items()
            if name in inspect.signature(self.build).parameters
        }

    def choosing(self, column: str, keys: KeyFilter) -> dict:
        """Return the options that push a key filter on ``column`` down to ``build``; empty for a small lookup table."""
        return self.accepted(**dict.fromkeys(_KEY_ARGUMENTS[column].split(), keys))

    def table(self, snapshot: Snapshot, **options) -> DataFrame:
        """Build the table with all API fields. ``options`` are the key filters and dates that ``build`` accepts."""
        null_columns = [
            f"CAST(NULL AS string) AS {name.lower()}" for name in self.unsourced.split()
        ]
        return self._built(snapshot, options).selectExpr("*", *null_columns)

    def check(self, table: DataFrame) -> None:
        """Raise a ``SchemaError`` unless ``table`` has every declared column with its declared type."""
        check_schema(self.name, table.schema, StructType.fromDDL(self.columns))

    def extract(self, snapshot: Snapshot, **options) -> DataFrame:
        """Build, validate and return the extract without writing any output."""
        table = self._built(snapshot, options)
        self.check(table)
        return self._extract_of(table)

    def deliver(
        self,
        spark: SparkSession,
        source: SnapshotOrFolder,
        output: str | None,
        documents: bool = False,
        **options,
    ) -> DataFrame:
        """Write ``<output>/<name>/table`` and, optionally, ``<output>/<name>/documents``; return the stored extract.

        ``options`` are the key filters and dates that ``build`` accepts.
        """
        table = self.table(open_snapshot(spark, source), **options)
        self.check(table)
        output_dir = resolve_output_dir(spark, output, self.name)
        stored_table = write_table(table, f"{output_dir}/table")
        if documents:
            write_json_lines(
                self.documents.lines(stored_table), f"{output_dir}/documents"
            )
        return self._extract_of(stored_table)

    def _built(self, snapshot: Snapshot, options: dict) -> DataFrame:
        key_filters = {
            name: to_reusable_keys(keys)
            for name, keys in options.items()
            if isinstance(keys, DataFrame)
        }
        return self.build(snapshot, **options | key_filters)

    def _extract_of(self, table: DataFrame) -> DataFrame:
        return table.filter(self.extract_rows).to(StructType.fromDDL(self.columns))
