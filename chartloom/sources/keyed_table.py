"""Upserts on plain Parquet."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from chartloom.operators.joins import KeyFilter, filter_by_keys, to_reusable_keys
from chartloom.operators.key_sets import KeySet
from chartloom.operators.picks import latest_per_key
from chartloom.operators.sizing import is_small
from chartloom.sources.sinks import VERSION_GLOB, COMPLETE_MARKER, write_table
from chartloom.sources.storage import glob


class KeyedTable:
    """A merge-on-read table that is updated by numbered batches of upserts.

    Each batch is written to its own folder and is committed once its marker file exists. An upsert therefore
    writes only its own rows, an interrupted write leaves the previous state readable, and a replayed batch
    is ignored. The table is compacted every ``compact_every`` batches to keep reads fast.
    No files are deleted; ``superseded`` lists the folders that a retention job may remove.

    To commit several tables atomically, the caller passes the batches that should be visible as ``only_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
        only_batches: Collection[int] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        self._compact_every = compact_every
        self._only_batches = only_batches
        self._stored_schema = StructType(
            [
                *schema.toNullable(),
                StructField("_batch", LongType()),
                StructField("_gone", BooleanType()),
            ]
        )

    def read(
        self,
        through_batch: int | None = None,
        since: Column | None = None,
        among: KeyFilter = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of ``through_batch``. Later batches do not affect the result.

        ``since`` filters rows before versions are merged, so once true for a key it must stay true in later versions.
        ``among`` is also applied before the merge and restricts the first key column to the given values.
        """

        def read_folders(*folders: str) -> DataFrame:
            rows = self.spark.read.schema(self._stored_schema).parquet(*folders)
            rows = filter_by_keys(rows, self.keys[0], among)
            return rows if since is None else rows.filter(since)

        folders, among = self._in_use(through_batch), to_reusable_keys(among)
        rows = read_folders(*folders[:1])
        if len(folders) > 1:
            rows = self._merged(rows, read_folders(*folders[1:]))
        return rows.filter("NOT _gone").select(*self.columns)

    def upsert(self, rows: DataFrame, batch: int, delete_where: str = "false") -> None:
        """Upsert ``rows``, which must be unique by key, as ``batch``. Rows matching ``delete_where`` delete their key."""
        if batch < self.next_batch():
            return
        self._commit(rows.withColumn("_gone", F.expr(delete_where)), batch, "changes")
        if len(self._in_use()) > self._compact_every:
            self._commit(self.read().withColumn("_gone", F.lit(False)), batch, "whole")

    def next_batch(self) -> int:
        """Return the number after the latest committed batch, or 0 if there is none."""
        return max((batch + 1 for batch, _ in self._committed()), default=0)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed to read the current rows."""
        active_folders = self._in_use()
        return [
            folder for _, folder in self._committed() if folder not in active_folders
        ]

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the latest version of each row. For large tables, rows with no later changes are not shuffled."""
        value_columns = [
            *(name for name in self.columns if name not in self.keys),
            "_batch",
            "_gone",
        ]
        if is_small(base_df):
            return latest_per_key(
                base_df.union(changes_df), self.keys, ["_batch"], value_columns
            )
        key_hash = F.xxhash64(*self.keys)
        affected_df, unaffected_df = KeySet(changes_df.select(key_hash)).divide(
            base_df, [key_hash]
        )
        return unaffected_df.unionByName(
            latest_per_key(
                affected_df.union(changes_df), self.keys, ["_batch"], value_columns
            )
        )

    def _commit(self, rows: DataFrame, batch: int, commit_type: str) -> None:
        folder = f"{self.folder}/{batch:012d}-{commit_type}"
        write_table(
            rows.withColumn("_batch", F.lit(batch)).to(self._stored_schema), folder
        )

    def _committed(self) -> list[tuple[int, str]]:
        """List committed ``(batch, folder)`` pairs in order; a batch's "whole" folder sorts after its "changes"."""
        markers = glob(self.spark, f"{self.folder}/*/{VERSION_GLOB}/{COMPLETE_MARKER}")
        path_parts = [marker.split("/")[-3:-1] for marker in markers]
        commits = [
            (int(name.split("-")[0]), f"{self.folder}/{name}/{version}")
            for name, version in path_parts
        ]
        return [
            commit
            for commit in commits
            if self._only_batches is None or commit[0] in self._only_batches
        ]

    def _in_use(self, through_batch: int | None = None) -> list[str]:
        folders: list[str] = []
        for batch, folder in self._committed():
            if through_batch is None or batch <= through_batch:
                folders = (
                    [folder]
                    if folder.split("/")[-2].endswith("-whole")
                    else [*folders, folder]
                )
        return folders
