"""Incrementally refresh stored extracts by rebuilding only the records affected by changed source rows."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.concurrency import run_concurrently
from chartloom.defaults import AS_OF
from chartloom.extracts.reach import (
    EXTRACT_DEPENDENCIES,
    find_affected_records,
    get_source_tables,
)
from chartloom.extracts.registry import RESOURCES, prune_snapshot, get_resources
from chartloom.functions.columns import project
from chartloom.functions.json_values import to_json_document
from chartloom.operators.joins import KeyFilter, collect_keys
from chartloom.operators.key_sets import KeySet
from chartloom.operators.sizing import is_small
from chartloom.plans.change_feed import compute_changes, row_identity
from chartloom.sources.changes import ChangeBatch
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.sinks import (
    list_complete_versions,
    current_version,
    publish,
    version_number,
)
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.stacked import filter_to_sources
from chartloom.sources.storage import (
    is_directory,
    resolve_output_dir,
    stage,
    materialize_at,
)

MAINTAINED_RESOURCES = (
    "encounter_extract",
    "office_visit_extract",
    "medication_extract",
)


def _prune_snapshot(name: str, snapshot: Snapshot, keys: KeyFilter) -> Snapshot:
    """Prune a snapshot to the data needed to build the records with these ``keys``.

    A key-filtered extract scans its root source several times to find the IDs it references. Rows that pass the
    key prefilter are therefore staged, unless a record also depends on other rows of that source.
    """
    if keys is None:
        return prune_snapshot(RESOURCES[name], snapshot)
    root = EXTRACT_DEPENDENCIES[name]()
    root_df = snapshot[root.source]
    descendant_sources = root.sources_below()
    if (
        not isinstance(keys, KeySet)
        or not descendant_sources
        or root.source in descendant_sources
        or is_small(root_df)
    ):
        return snapshot
    candidates_df, _ = keys.divide(root_df, [root.key])
    return snapshot.narrowed(**{root.source: stage(candidates_df)})


class MaintainedExtracts:
    """Incrementally maintained extracts under one folder. Supports all ``resources`` except slots and locations.

    Each load or refresh is a numbered run. For each extract it writes the affected keys (``reached``) and their
    ``changes``, then merges the changes into the extract's table. A single marker commits all extracts atomically,
    so a failed run is invisible to readers and its batch can be retried. Only one writer may run at a time.
    The initial load of an extract inserts every row, so it writes only the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = AS_OF,
        resources: Sequence[str] = MAINTAINED_RESOURCES,
    ):
        self.resources = [resource.name for resource in get_resources(resources)]
        if unsupported := [
            name for name in self.resources if name not in EXTRACT_DEPENDENCIES
        ]:
            raise ValueError(
                f"These extracts can only be built whole: {', '.join(unsupported)}."
            )
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self._runs = f"{folder}/runs"
        self._note = " ".join([as_of.isoformat(), *sorted(self.resources)])

    def is_loaded(self) -> bool:
        """Return whether the last run covered exactly these extracts, with ages computed for the same ``as_of``."""
        return current_version(self.spark, self._runs, self._note) is not None

    def read(self, name: str) -> DataFrame:
        """Read an extract as of the last committed run. Later runs do not affect the result."""
        return self._table(name).read()

    def reached(self, name: str) -> DataFrame:
        """Return each ``recordid`` rebuilt by the last run. Only available if that run was a refresh."""
        return self.spark.read.parquet(
            f"{current_version(self.spark, self._runs)}/{name}/reached"
        )

    def changes(self, name: str) -> DataFrame:
        """Return the last run's inserts, updates and deletes as a change feed."""
        run_dir = current_version(self.spark, self._runs)
        table = self._table(name)
        path = f"{run_dir}/{name}/changes"
        if (
            run_dir
            and table.next_batch() > version_number(run_dir)
            and not is_directory(self.spark, path)
        ):
            df, resource = table.read(), RESOURCES[name]
            return compute_changes(
                df.limit(0), df, resource.key, resource.entry_columns
            )
        return self.spark.read.parquet(path)

    def load(self, snapshot: Snapshot) -> None:
        """Build every record. Use this for the initial load or a new ``as_of`` date, which changes ages."""
        self._run(snapshot, lambda _name, _folder: None)

    def refresh(self, snapshot: Snapshot, batch: ChangeBatch) -> None:
        """Rebuild the records affected by ``batch`` from ``snapshot``, which must already include the batch.

        Records are recomputed rather than patched, so applying a batch is idempotent.
        """
        if not self.is_loaded():
            raise ValueError(
                f"{self.folder} does not hold these extracts as of {self.as_of}. Load them first."
            )

        def get_affected_keys(name: str, folder: str) -> KeyFilter:
            return collect_keys(
                materialize_at(
                    find_affected_records(name, snapshot, batch), f"{folder}/reached"
                )
            )

        self._run(snapshot, get_affected_keys)

    def _run(
        self, snapshot: Snapshot, get_keys: Callable[[str, str], KeyFilter]
    ) -> None:
        def rebuild(run_dir: str, name: str) -> None:
            resource = RESOURCES[name]
            table = self._table(name, run_dir)
            keys = get_keys(name, f"{run_dir}/{name}")
            options = resource.choosing(resource.key, keys) | resource.accepted(
                as_of=self.as_of
            )
            new_df = resource.extract(_prune_snapshot(name, snapshot, keys), **options)
            if not table.next_batch():
                table.upsert(new_df, version_number(run_dir))
                return
            old_df = table.read(among=keys)
            changes = materialize_at(
                compute_changes(old_df, new_df, resource.key, resource.entry_columns),
                f"{run_dir}/{name}/changes",
            )
            key_columns = {resource.key: "recordid"} | {
                column: f"entry.{column}" for column in resource.entry_columns
            }
            updates_df = project(
                changes,
                "operation",
                **{column: f"row.{column}" for column in table.columns} | key_columns,
            )
            table.upsert(
                updates_df, version_number(run_dir), delete_where="operation = 'delete'"
            )

        def rebuild_all(run_dir: str) -> None:
            run_concurrently(
                self.spark, [partial(rebuild, run_dir, name) for name in self.resources]
            )

        publish(self.spark, self._runs, rebuild_all, note=self._note)

    def _table(self, name: str, *uncommitted_runs: str) -> KeyedTable:
        resource = RESOURCES[name]
        runs = [*list_complete_versions(self.spark, self._runs), *uncommitted_runs]
        schema = StructType.fromDDL(resource.columns)
        batch_ids = set(map(version_number, runs))
        key_columns = [resource.key, *resource.entry_columns]
        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key_columns,
            only_batches=batch_ids,
        )


def refresh_extracts(
    spark: SparkSession,
    source: SnapshotOrFolder,
    earlier: SnapshotOrFolder | None = None,
    output: str | None = None,
    batch: ChangeBatch | None = None,
    as_of: date = AS_OF,
    resources: Sequence[str] = MAINTAINED_RESOURCES,
) -> DataFrame:
    """Refresh the stored extracts of ``resources`` to match a snapshot, rebuilding only the affected records.

    Changes come from ``batch`` if given, otherwise from a diff against the ``earlier`` snapshot, which also provides
    the initial load if no extracts are stored. With neither, runs a full load. Returns each stored ``record`` as
    JSON, with its ``outcome`` in this run: insert, update or unchanged. List resources have one row per entry.
    """
    snapshot = open_snapshot(spark, source)
    extracts = MaintainedExtracts(
        spark, resolve_output_dir(spark, output, "refresh_extracts"), as_of, resources
    )
    if earlier is not None:
        old_snapshot = open_snapshot(spark, earlier)
        tables = set().union(
            *[EXTRACT_DEPENDENCIES[name]().tables() for name in extracts.resources]
        )
        if batch is None:
            old_snapshot, snapshot = filter_to_sources(
                [old_snapshot, snapshot], get_source_tables(extracts.resources)
            )
        if not extracts.is_loaded():
            extracts.load(old_snapshot)
        batch = batch or ChangeBatch.between(old_snapshot, snapshot, sorted(tables))
    if batch is not None and extracts.is_loaded():
        extracts.refresh(snapshot, batch)
    else:
        extracts.load(snapshot)

    def build_report(name: str) -> DataFrame:
        key_columns = row_identity(RESOURCES[name].key, RESOURCES[name].entry_columns)
        records_df = project(
            extracts.read(name), **key_columns, record=to_json_document(F.struct("*"))
        )
        joined_df = records_df.join(
            extracts.changes(name).select(*key_columns, "operation"),
            list(key_columns),
            "left",
        )
        outcome = F.coalesce("operation", F.lit("unchanged"))
        return project(
            joined_df,
            resource=F.lit(name),
            recordid="recordid",
            record="record",
            outcome=outcome,
        )

    return reduce(DataFrame.union, map(build_report, extracts.resources))
