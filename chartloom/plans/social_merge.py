"""Incrementally merge the latest social history answers into a stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.defaults import HISTORY_CUTOFF
from chartloom.extracts.histories import get_social_answers
from chartloom.functions.columns import case_when, is_true, project
from chartloom.functions.dates import is_before_date
from chartloom.operators.joins import lookup, stage_for_reuse
from chartloom.operators.picks import latest_per_key
from chartloom.sources.keyed_table import KeyedTable
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

_ANSWER_SCHEMA = """
    patientid bigint, itemid bigint, encdate timestamp_ntz, encounterid bigint, typed boolean, socialvalue string"""
_MERGE_KEY = ["patientid", "itemid"]

# Sort columns that determine the latest answer. They are stored so that later batches can be compared against them.
_RECENCY_ORDER = ["encdate", "encounterid", "typed", "socialvalue"]


def open_answer_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the stored table of each patient's latest answer per question."""
    return KeyedTable(spark, folder, StructType.fromDDL(_ANSWER_SCHEMA), _MERGE_KEY)


def _get_latest_answers(answers: DataFrame) -> DataFrame:
    return latest_per_key(
        answers.filter("itemid IS NOT NULL"), _MERGE_KEY, _RECENCY_ORDER, _RECENCY_ORDER
    )


def upsert_answers(table: KeyedTable, answers: DataFrame) -> None:
    """Upsert the ``answers`` that are newer than the stored ones, so replayed and out-of-order batches are safe."""
    joined_df = lookup(
        _get_latest_answers(answers),
        table.read(),
        _MERGE_KEY,
        _MERGE_KEY,
        stored=F.struct(*_RECENCY_ORDER),
    )
    table.upsert(
        joined_df.filter(~is_true(F.struct(*_RECENCY_ORDER) <= F.col("stored"))),
        table.next_batch(),
    )


def social_history_merge(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Merge the answers given before ``cutoff`` into the stored table, then the later ones, and return the table.

    Each row is joined to the latest answer from before ``cutoff``. A rerun with the same ``output`` merges
    only answers that are newer than the stored ones.
    """
    answers = get_social_answers(open_snapshot(spark, source))
    table = open_answer_table(
        spark, resolve_output_dir(spark, output, "social_history_merge")
    )
    is_recent = is_true(~is_before_date("encdate", cutoff))
    baseline_df = stage_for_reuse(_get_latest_answers(answers.filter(~is_recent)))
    upsert_answers(table, baseline_df)
    upsert_answers(table, answers.filter(is_recent))
    changes = lookup(
        table.read(), baseline_df, _MERGE_KEY, _MERGE_KEY, previousvalue="socialvalue"
    )
    previous = F.col("previousvalue")
    outcome = case_when(
        [(previous.isNull(), "insert"), (previous != F.col("socialvalue"), "update")],
        "unchanged",
    )
    return project(
        changes,
        "patientid itemid encounterid socialvalue previousvalue",
        outcome=outcome,
    )
