"""Patient cohort exports whose cost scales with the size of the cohort rather than the database."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.problems import get_active_problems
from chartloom.concurrency import run_concurrently
from chartloom.defaults import AS_OF
from chartloom.extracts.chart_lists import allergies, immunizations, medical_history
from chartloom.extracts.labs import LAB_REPORTS
from chartloom.extracts.medications import MEDICATIONS
from chartloom.extracts.office_visits import OFFICE_VISITS
from chartloom.extracts.slots import get_bookings_between
from chartloom.functions.columns import project
from chartloom.functions.records import is_nonzero_id
from chartloom.operators.joins import KeyFilter, lookup, filter_by_keys
from chartloom.operators.key_sets import KeySet, SharedKeySet
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

# Summary section -> (function that builds its list, column that labels an entry).
_SECTIONS = {
    "allergy": (allergies, "drug"),
    "immunization": (immunizations, "name"),
    "history": (medical_history, "problems"),
}

# Resources exported to a registry: count column -> (resource, table that links a record to an encounter).
_REGISTERED_RESOURCES = {
    "visits": (OFFICE_VISITS, "enc"),
    "prescriptions": (MEDICATIONS, "oldrxmain"),
    "lab_reports": (LAB_REPORTS, "labdata"),
}


def export_charts(snapshot: Snapshot, cohort: DataFrame, folder: str) -> DataFrame:
    """Write a ``cohort`` and its patients' allergies, vaccine doses and problems as ``entries``; return the entries.

    The cohort is any table with a ``patientid``. Its other columns are joined to the entries; duplicate patients
    are collapsed by taking the minimum of each column. The lists are filtered to the cohort before they are built.
    """
    attributes = [name for name in cohort.columns if name != "patientid"]
    min_aggs = [F.min(name).alias(name) for name in attributes]
    members = write_table(
        cohort.groupBy("patientid").agg(*min_aggs) if min_aggs else cohort.distinct(),
        f"{folder}/cohort",
    )
    patient_keys = KeySet(members.select("patientid"))
    sections = [
        project(
            build(snapshot, patient_keys),
            "patientid",
            section=F.lit(name),
            ordinal="ordinal",
            label=label,
        )
        for name, (build, label) in _SECTIONS.items()
    ]
    entries = lookup(
        reduce(DataFrame.union, sections),
        members,
        "patientid",
        "patientid",
        *attributes,
    )
    return write_table(entries, f"{folder}/entries")


def cohort_chart_export(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    as_of: date = AS_OF,
    days: int = 7,
) -> DataFrame:
    """Export the charts of the patients booked in the ``days`` after ``as_of``, with the date of their next visit."""
    snapshot = open_snapshot(spark, source)
    upcoming_bookings = get_bookings_between(
        snapshot, as_of + timedelta(days=1), as_of + timedelta(days=days)
    )
    cohort = project(
        upcoming_bookings.filter(is_nonzero_id("patientid")),
        "patientid",
        nextvisit="slotdate",
    )
    return export_charts(
        snapshot, cohort, resolve_output_dir(spark, output, "cohort_chart_export")
    )


def registry_export(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    problem: KeyFilter = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export all visits, prescriptions and lab reports of the patients who have an active coded problem.

    ``problem`` selects the item IDs that a disease registry covers; by default all qualify. The cohort may be far too
    large to broadcast, so its encounters and then their orders are filtered through materialized key sets. Exported
    rows match those of the full extracts. Returns each cohort patient with the number of records written.
    """
    snapshot = open_snapshot(spark, source)
    folder = resolve_output_dir(spark, output, "registry_export")
    patient_ids = (
        filter_by_keys(get_active_problems(snapshot), "itemid", problem)
        .select("patientid")
        .distinct()
    )
    cohort = write_table(patient_ids, f"{folder}/cohort")
    encounter_keys = SharedKeySet(
        filter_by_keys(snapshot["enc"], "patientid", cohort).select("encounterid"),
        stored=True,
    )

    def export_resource(count_column: str) -> DataFrame:
        resource, table = _REGISTERED_RESOURCES[count_column]
        keys = encounter_keys
        if table != "enc":
            keys = SharedKeySet(
                filter_by_keys(snapshot[table], "encounterid", encounter_keys).select(
                    resource.key
                ),
                stored=True,
            )
        options = resource.choosing(resource.key, keys) | resource.accepted(as_of=as_of)
        return project(
            resource.deliver(spark, snapshot, folder, **options),
            "patientid",
            kind=F.lit(count_column),
        )

    exported_dfs = run_concurrently(
        spark, [partial(export_resource, name) for name in _REGISTERED_RESOURCES]
    )
    combined_df = reduce(DataFrame.union, exported_dfs).unionByName(
        cohort, allowMissingColumns=True
    )
    return combined_df.groupBy("patientid").agg(
        *[
            F.count_if(F.col("kind") == name).alias(name)
            for name in _REGISTERED_RESOURCES
        ]
    )
