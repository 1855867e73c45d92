"""Patient history extracts. Rows link to a patient only through their encounter, so orphaned rows are dropped.

The source system copies history entries forward from visit to visit. Each extract below has its own rule for
handling these duplicates, always applied per patient.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.extracts.resource import Resource
from chartloom.extracts.shapes import Envelope
from chartloom.functions.columns import project
from chartloom.functions.dates import us_day
from chartloom.functions.json_values import json_object
from chartloom.functions.records import display_order, filter_not_deleted
from chartloom.functions.text import as_text, has_text, match_key, null_to_empty, piece
from chartloom.operators.joins import (
    KeyFilter,
    collect_keys,
    lookup,
    lookup_required,
    filter_to_referenced,
    filter_by_keys,
)
from chartloom.operators.picks import latest_per_key
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder

# Property IDs of social history answers: free text and yes/no flag.
TEXT_ANSWER_TYPE = 83
FLAG_ANSWER_TYPE = 91

HISTORY_SOURCES = (
    "social",
    "familydata",
    "surgicalhistory",
    "hospitalization",
    "gynhistory",
    "obhistory",
)


def with_patient(
    entries: DataFrame, encounters: DataFrame, patient: KeyFilter = None
) -> DataFrame:
    """Add the encounter's ``patientid`` and ``encdate``, dropping entries with no matching patient."""
    patient_encounters = filter_by_keys(
        encounters.filter("patientid IS NOT NULL"), "patientid", patient
    )
    if patient is not None:
        entries = filter_by_keys(
            entries,
            "encounterid",
            collect_keys(patient_encounters.select("encounterid")),
        )
    return lookup_required(
        entries, patient_encounters, "encounterid", "encounterid", "patientid encdate"
    )


def filter_to_history_encounters(snapshot: Snapshot) -> Snapshot:
    """Filter encounters to those with history entries, so that several extracts can share one large join."""
    history_encounter_ids = (
        snapshot["chart_entries"]
        .filter(F.col("src").isin(*HISTORY_SOURCES))
        .select("encounterid")
    )
    encounters = snapshot["enc"].select(
        "encounterid", "patientid", "encdate", "deleteflag"
    )
    return snapshot.narrowed(
        enc=filter_to_referenced(encounters, "encounterid", history_encounter_ids)
    )


def get_social_answers(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return non-blank answers from non-deleted encounters, with trimmed ``socialvalue`` and a ``typed`` flag."""
    answers = snapshot["social"].filter(
        F.col("propid").isin(TEXT_ANSWER_TYPE, FLAG_ANSWER_TYPE) & has_text("notes")
    )
    values = project(
        answers,
        "encounterid itemid displayindex",
        typed=F.col("propid") == TEXT_ANSWER_TYPE,
        socialvalue=F.trim("notes"),
    )
    return with_patient(values, filter_not_deleted(snapshot["enc"]), patient)


def social_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's latest answer per question.

    Ties within a visit are broken by display order, then by preferring free text over a flag.
    """
    display_priority = [F.isnull("displayindex"), F.bitwise_not("displayindex")]
    latest = latest_per_key(
        get_social_answers(snapshot, patient),
        ["patientid", "itemid"],
        ["encdate", "encounterid", *display_priority, "typed", "socialvalue"],
        ["displayindex", "socialvalue"],
    )
    return (
        with_ordinal(latest, ["patientid"], [display_order(), "itemid"])
        .transform(
            lookup,
            filter_not_deleted(snapshot["items"]),
            "itemid",
            "id",
            socialname="name",
        )
        .fillna({"socialname": ""})
        .drop("displayindex")
    )


def family_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's distinct lines, formatted as ``relative[: status][ age yrs][, condition]``.

    Both sides are deduplicated before the join so that duplicates do not cause fan-out.
    """
    relative = F.concat(
        null_to_empty("name"), piece(": ", "status"), piece(" ", "age", " yrs")
    )
    relatives = project(
        snapshot["familydata"], "encounterid", who=match_key("name"), relative=relative
    )
    family_items = lookup(
        snapshot["family"],
        filter_not_deleted(snapshot["items"]),
        "itemid",
        "id",
        item="name",
    )
    conditions = project(
        family_items,
        "encounterid",
        who=match_key("name"),
        condition=piece(", ", "item"),
    )
    join_keys = ["encounterid", "who"]
    relatives = with_patient(relatives, snapshot["enc"], patient)
    if patient is not None:
        conditions = filter_by_keys(
            conditions, "encounterid", collect_keys(relatives.select("encounterid"))
        )
    lines = (
        relatives.drop("encdate")
        .distinct()
        .transform(lookup, conditions.distinct(), join_keys, join_keys, "condition")
        .transform(
            project,
            "patientid",
            itemvalue=F.concat("relative", null_to_empty("condition")),
        )
    )
    return with_ordinal(lines.distinct(), ["patientid"], ["itemvalue"])


def surgical_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's distinct surgeries, sorted by date string to match the API."""
    entries = with_patient(snapshot["surgicalhistory"], snapshot["enc"], patient)
    surgeries = project(
        entries,
        "patientid",
        surgicalreason=null_to_empty("name"),
        surgicaldate=null_to_empty("datetext"),
    )
    return with_ordinal(
        surgeries.distinct(), ["patientid"], ["surgicaldate", "surgicalreason"]
    )


def hospital_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's hospital stays in display order. Unlike the other histories, duplicates are kept."""
    entries = with_patient(snapshot["hospitalization"], snapshot["enc"], patient)
    stays = project(
        entries,
        "patientid displayindex",
        reason=null_to_empty("name"),
        hospdate=null_to_empty("datetext"),
    )
    return with_ordinal(
        stays, ["patientid"], [display_order(), "hospdate", "reason"]
    ).drop("displayindex")


def _order_by_visit_date(
    findings: DataFrame, snapshot: Snapshot, patient: KeyFilter
) -> DataFrame:
    """Number each patient's distinct findings by visit date string, descending, then by the remaining columns."""
    columns = [name for name in findings.columns if name != "encounterid"]
    dated_findings = project(
        with_patient(findings, snapshot["enc"], patient),
        "patientid",
        *columns,
        visitdate=us_day("encdate")
    )
    return with_ordinal(
        dated_findings.distinct(), ["patientid"], [F.desc("visitdate"), *columns]
    )


def gyn_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's distinct gynaecological findings."""
    findings = project(
        lookup(
            snapshot["gynhistory"],
            filter_not_deleted(snapshot["items"]),
            "itemid",
            "id",
            item="name",
        ),
        "encounterid",
        symptom=null_to_empty("item"),
        notes=null_to_empty("notes"),
        hxflag=as_text("hxflag"),
        denyflag=as_text("denyflag"),
    )
    return _order_by_visit_date(findings, snapshot, patient)


def ob_history(snapshot: Snapshot, patient: KeyFilter = None) -> DataFrame:
    """Return each patient's distinct obstetric findings.

    If a question's item is missing or deleted, its label falls back to the ``obhistoryids`` lookup table.
    """
    labelled_entries = (
        snapshot["obhistory"]
        .transform(
            lookup, filter_not_deleted(snapshot["items"]), "itemid", "id", item="name"
        )
        .transform(lookup, snapshot["obhistoryids"], "itemid", "id", label="name")
    )
    findings = project(
        labelled_entries,
        "encounterid",
        symptom=F.coalesce("item", "label", F.lit("")),
        notes=null_to_empty("notes"),
    )
    return _order_by_visit_date(findings, snapshot, patient)


SOCIAL_HISTORY = Resource(
    name="social_history_extract",
    build=social_history,
    columns="patientid bigint, ordinal int, itemid bigint, socialname string, socialvalue string",
    documents=Envelope(
        '[{"socials":[ENTRIES]}]', lambda: json_object("socialName socialValue")
    ),
)

FAMILY_HISTORY = Resource(
    name="family_history_extract",
    build=family_history,
    columns="patientid bigint, ordinal int, itemvalue string",
    documents=Envelope(
        '{"familyHistories":[ENTRIES]}', lambda: json_object("itemValue")
    ),
)

SURGICAL_HISTORY = Resource(
    name="surgical_history_extract",
    build=surgical_history,
    columns="patientid bigint, ordinal int, surgicalreason string, surgicaldate string",
    documents=Envelope("[ENTRIES]", lambda: json_object("surgicalReason surgicalDate")),
)

HOSPITAL_HISTORY = Resource(
    name="hospital_history_extract",
    build=hospital_history,
    columns="patientid bigint, ordinal int, reason string, hospdate string",
    documents=Envelope(
        '{"hospitalizations":[ENTRIES]}', lambda: json_object("reason hospDate")
    ),
)

GYN_HISTORY = Resource(
    name="gyn_history_extract",
    build=gyn_history,
    columns="""
        patientid bigint, ordinal int, visitdate string, symptom string, notes string, hxflag string,
        denyflag string""",
    documents=Envelope(
        '[{"patientId":"PATIENT","gynHistory":[ENTRIES]}]',
        lambda: json_object("date symptom notes hxFlag denyFlag", date="visitdate"),
    ),
)

OB_HISTORY = Resource(
    name="ob_history_extract",
    build=ob_history,
    columns="patientid bigint, ordinal int, visitdate string, symptom string, notes string",
    documents=Envelope(
        '[{"patientId":"PATIENT","obHistory":[ENTRIES]}]',
        lambda: json_object("date symptom notes", date="visitdate"),
    ),
)


def social_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's latest non-blank answer to every social history question."""
    return SOCIAL_HISTORY.deliver(spark, source, output, **options)


def family_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's distinct family history lines, one per relative and condition."""
    return FAMILY_HISTORY.deliver(spark, source, output, **options)


def surgical_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's distinct past surgeries."""
    return SURGICAL_HISTORY.deliver(spark, source, output, **options)


def hospital_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's recorded hospital stays, including duplicates."""
    return HOSPITAL_HISTORY.deliver(spark, source, output, **options)


def gyn_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's distinct gynaecological history entries by visit date."""
    return GYN_HISTORY.deliver(spark, source, output, **options)


def ob_history_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export each patient's distinct obstetric history entries by visit date."""
    return OB_HISTORY.deliver(spark, source, output, **options)
