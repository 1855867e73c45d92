"""Build JSON documents that follow the API's nested schemas."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.extracts import chart_lists, histories
from chartloom.extracts.encounters import ENCOUNTERS
from chartloom.extracts.patients import PATIENTS
from chartloom.extracts.resource import Resource
from chartloom.extracts.shapes import labeled_json_line
from chartloom.functions.columns import project
from chartloom.functions.json_values import json_object, to_json_document
from chartloom.functions.text import as_text
from chartloom.operators.joins import KeyFilter
from chartloom.operators.nesting import ENTRIES_PER_PAGE, concat_pages
from chartloom.sources.sinks import write_json_lines
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

HISTORY_RESOURCES = {
    "medical": chart_lists.MEDICAL_HISTORY,
    "social": histories.SOCIAL_HISTORY,
    "family": histories.FAMILY_HISTORY,
    "surgical": histories.SURGICAL_HISTORY,
    "hospital": histories.HOSPITAL_HISTORY,
    "gyn": histories.GYN_HISTORY,
    "ob": histories.OB_HISTORY,
}


def _leading_id() -> Column:
    """Extract the ID at the start of a stored JSON line."""
    return F.regexp_extract("line", r"-?[0-9]+", 0).cast("bigint")


def history_payloads(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    patient: KeyFilter = None,
    page_size: int | None = None,
) -> DataFrame:
    """Write each patient's seven history lists in the API's envelopes, one folder per resource, and return them.

    Each line contains the patient ID and the envelope. Set ``page_size`` to paginate lists across multiple lines,
    which is required when a patient's list exceeds the size limit for a single value.
    """
    snapshot = histories.filter_to_history_encounters(open_snapshot(spark, source))
    output_dir = resolve_output_dir(spark, output, "history_payloads")

    def export_resource(name: str, resource: Resource) -> DataFrame:
        envelope = resource.documents
        table = resource.table(snapshot, patient=patient)
        # Stage pages rather than full lists, so only the final concatenation holds an entire list.
        pages = stage(envelope.pages(table, page_size or ENTRIES_PER_PAGE))
        entries_df, labels = (
            (pages, "patientId page")
            if page_size
            else (concat_pages(pages, "patientid"), "patientId")
        )
        write_json_lines(
            entries_df.select(labeled_json_line(labels, envelope.filled())),
            f"{output_dir}/{name}",
        )
        return project(
            entries_df.withColumn("resource", F.lit(name)),
            "resource",
            labels.lower(),
            payload=envelope.filled(),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(export_resource, *item) for item in HISTORY_RESOURCES.items()],
        ),
    )


def _call_summary() -> Column:
    return json_object(
        encounterId=as_text("encounterid"),
        patient=json_object("patientId name sex age", patientId=as_text("patientid")),
        encounter=json_object(
            "date time assignedTo ticketId facilityName", date="encdate", time="enctime"
        ),
        contact=json_object("phone"),
        insurance=json_object("primaryInsurance"),
        pharmacy=json_object(name="pharmacyname"),
        responseSummary=json_object(
            "userFullName providerName ticketId caller message notes priority assignedTo"
        ),
    )


def encounter_payloads(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Nest the encounter extract into the API's six sections, write one JSON line per encounter and return the payloads."""
    encounters = ENCOUNTERS.extract(open_snapshot(spark, source), **options)
    lines = encounters.select(to_json_document(_call_summary()))
    written_df = write_json_lines(
        lines, resolve_output_dir(spark, output, "encounter_payloads")
    )
    return project(written_df, encounterid=_leading_id(), payload="line")


def patient_payloads(
    spark: SparkSession, source: SnapshotOrFolder, **options
) -> DataFrame:
    """Return each patient's API document as a JSON string, with policies, preferences and the responsible party.

    There is one row per ``patientid`` and 1-based ``page``. Later pages repeat the document with the next policies.
    """
    table = PATIENTS.table(open_snapshot(spark, source), **options)
    return PATIENTS.documents(table).withColumnRenamed("recordid", "patientid")
