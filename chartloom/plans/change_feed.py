"""Change feed between the extracts of two snapshots, so that consumers need not reload a full export."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.defaults import AS_OF
from chartloom.extracts.registry import prune_snapshot, get_resources
from chartloom.extracts.resource import Resource
from chartloom.functions.columns import ColumnOrName, case_when, alias_columns, project
from chartloom.operators.joins import filter_by_keys
from chartloom.operators.key_sets import KeySet
from chartloom.operators.sizing import is_small
from chartloom.sources.changes import row_digest
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

FEED_RESOURCES = (
    "encounter_extract",
    "office_visit_extract",
    "medication_extract",
    "document_extract",
)


def row_identity(key: str, entry_columns: Sequence[str]) -> dict[str, ColumnOrName]:
    """Return the columns that identify a changed row. The ``entry`` struct makes joins on its fields null-safe."""
    return {"recordid": key} | (
        {"entry": F.struct(*entry_columns)} if entry_columns else {}
    )


def _with_row_identity(
    df: DataFrame, key: str, entry_columns: Sequence[str], row_alias: str
) -> DataFrame:
    """Pack each row into a struct and add ``identity``, a null-safe join key, so slots without a doctor also match."""
    return project(
        df,
        identity=F.struct(*alias_columns(**row_identity(key, entry_columns))),
        **{row_alias: F.struct("*")},
    )


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, entry_columns: Sequence[str] = ()
) -> DataFrame:
    """Diff two tables with the same columns and one row per ``key``, using null-safe equality.

    Returns each changed ``recordid`` with its ``operation`` (insert, update or delete), the sorted
    ``changed_columns`` of an update, and the full new ``row`` unless it was deleted. A key may have several
    rows if ``entry_columns`` uniquely identify them; those columns are returned in an extra ``entry`` struct.
    """
    old = _with_row_identity(old_df, key, entry_columns, "old")
    new = _with_row_identity(new_df, key, entry_columns, "row")
    operation = case_when(
        [(F.isnull("old"), "insert"), (F.isnull("row"), "delete")], "update"
    )
    changed_names = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("row")[name]), name)
        for name in sorted(new_df.columns)
    ]
    return project(
        old.join(new, "identity", "full").filter("NOT old <=> row"),
        "identity.*",
        operation=operation,
        changed_columns=F.when(
            operation == "update", F.array_compact(F.array(*changed_names))
        ).otherwise(F.array()),
        row="row",
    )


def _compute_row_digests(df: DataFrame, key: str, side: str) -> DataFrame:
    return project(
        df,
        key=key,
        low=row_digest(df.schema, 0),
        high=row_digest(df.schema, 1),
        **{side: F.lit(1)},
    )


def drop_unchanged_keys(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Drop from both tables each ``key`` whose rows are identical in both. Rows with a null key are always kept.

    Few records change between snapshots, and a wide row is several times larger in a shuffle than in Parquet.
    Each table is therefore staged once, and only its keys and 128-bit digests are shuffled.
    """
    old, new = run_concurrently(
        new_df.sparkSession, [partial(stage, df) for df in (old_df, new_df)]
    )
    digests = _compute_row_digests(old, key, "was").join(
        _compute_row_digests(new, key, "now"), ["key", "low", "high"], "full"
    )
    changed_keys = KeySet(
        digests.filter("was IS NULL OR now IS NULL").select(F.xxhash64("key")),
        stored=True,
    )
    return filter_by_keys(old, F.xxhash64(key), changed_keys), filter_by_keys(
        new, F.xxhash64(key), changed_keys
    )


def apply_changes(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to an extract whose first column is its key. The operation is idempotent."""
    entry_columns = (
        changes.schema["entry"].dataType.names if "entry" in changes.columns else []
    )
    changed_keys = project(
        changes, identity=F.struct(*row_identity(extract.columns[0], entry_columns))
    )
    keyed_df = _with_row_identity(extract, extract.columns[0], entry_columns, "row")
    unchanged_df = keyed_df.join(changed_keys, "identity", "left_anti").select("row.*")
    return unchanged_df.unionByName(
        changes.filter("operation <> 'delete'").select("row.*")
    )


def change_feed(
    spark: SparkSession,
    source: SnapshotOrFolder,
    earlier: SnapshotOrFolder | None = None,
    output: str | None = None,
    resources: Sequence[str] = FEED_RESOURCES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish each resource's inserts, updates and deletes between an ``earlier`` snapshot and this one.

    Without an earlier snapshot, every row is an insert. Only exported values are compared: a source change that
    affects none of them produces no row. Returns the changes without their new rows. A rerun overwrites the feed.
    Lists are diffed per entry, so a ``recordid`` appears once per changed entry; the stored feed includes ``entry``.
    """
    selected_resources = get_resources(resources)
    snapshot = open_snapshot(spark, source)
    folder = resolve_output_dir(spark, output, "change_feed")
    old_snapshot = None if earlier is None else open_snapshot(spark, earlier)

    def write_changes(resource: Resource) -> DataFrame:
        options = resource.accepted(as_of=as_of)
        new_df = resource.extract(prune_snapshot(resource, snapshot), **options)
        old_df = (
            resource.extract(prune_snapshot(resource, old_snapshot), **options)
            if old_snapshot
            else new_df.limit(0)
        )
        if old_snapshot and not (is_small(old_df) and is_small(new_df)):
            old_df, new_df = drop_unchanged_keys(old_df, new_df, resource.key)
        changes = compute_changes(old_df, new_df, resource.key, resource.entry_columns)
        written_df = write_table(changes, f"{folder}/{resource.name}")
        return written_df.select(
            F.lit(resource.name).alias("resource"),
            "recordid",
            "operation",
            "changed_columns",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(write_changes, resource) for resource in selected_resources]
        ),
    )
