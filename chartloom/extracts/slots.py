"""Provider schedule extracts: expand weekly rules into dated slots and join them to bookings."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.defaults import SCHEDULE_END, SCHEDULE_START
from chartloom.extracts.people import birth_date, staff, filter_to_referenced_users
from chartloom.extracts.resource import Resource
from chartloom.extracts.shapes import Document, ListEntry, labeled_json_line
from chartloom.functions.columns import (
    ColumnOrName,
    col,
    case_when,
    alias_columns,
    project,
)
from chartloom.functions.dates import (
    format_second_of_day,
    iso_day,
    second_of_day,
    is_within_dates,
)
from chartloom.functions.json_values import json_object
from chartloom.functions.names import schedule_name
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import (
    CANCELLED_PREFIX,
    first_nonzero_id,
    is_booking,
    filter_not_deleted_strict,
)
from chartloom.functions.text import (
    as_text,
    fill_null_strings,
    null_to_empty,
    stringify_ids_and_flags,
)
from chartloom.operators.intervals import expand_weekly_rules
from chartloom.operators.joins import KeyFilter, lookup, filter_by_keys
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.sinks import write_json_lines
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

# JSON field names used by the API.
_ENCOUNTER_FIELDS = """
    encounterId id patId patName doctorId doctorName facilityId facilityName start end visitId visitTypeId reason
    status pStatus resources POS totalVisit dob email cellphoneNo upPhone generalNotes encType newPt deptId"""
_WORK_HOUR_FIELDS = "resourceId facilityId facilityName start end POS free nWeekDay size background userId"

# Join keys for matching bookings to slots.
_SLOT_JOIN_KEYS = ["doctorid", "slotdate", "startsecond", "typekey"]


def generate_offered_slots(rules_df: DataFrame, start: date, end: date) -> DataFrame:
    """Expand rules with ``deleteflag = 0`` into distinct slots from ``start`` to ``end``.

    Columns: ``doctorid``, ``slotdate``, ``visittype``, ``startsecond``, ``endsecond`` (both since midnight),
    ``totalvisits`` and ``rulefacilityid``. Rules that differ in any of these produce separate slots.
    """
    slot_columns = {
        "doctorid": "userid",
        "visittype": F.trim(null_to_empty("visittypeid")),
        "startsecond": second_of_day("starttime"),
        "endsecond": second_of_day("endtime"),
        "totalvisits": "totalvisits",
        "rulefacilityid": null_to_zero("facilityid"),
    }
    weekly_rules_df = project(
        filter_not_deleted_strict(rules_df), "weekday startdate enddate", **slot_columns
    )
    return expand_weekly_rules(
        weekly_rules_df, list(slot_columns), start, end
    ).withColumnRenamed("day", "slotdate")


def bookings(
    encounters_df: DataFrame,
    start: date,
    end: date,
    cancelled_prefix: str = CANCELLED_PREFIX,
) -> DataFrame:
    """Filter encounters to active bookings from ``start`` to ``end``, adding ``slotdate`` and ``startsecond``."""
    return encounters_df.filter(
        is_booking(cancelled_prefix) & is_within_dates("encdate", start, end)
    ).withColumns(
        {"slotdate": F.to_date("encdate"), "startsecond": second_of_day("starttime")}
    )


def get_bookings_between(
    snapshot: Snapshot, start: date, end: date, cancelled_prefix: str = CANCELLED_PREFIX
) -> DataFrame:
    """Return a snapshot's ``bookings`` in the date range, pruning partitions if it is partitioned by month."""
    return bookings(snapshot.visits_between(start, end), start, end, cancelled_prefix)


def visit_type_key() -> Column:
    """Normalize the visit type for use as a join key between bookings and slots."""
    return F.lower(F.trim(null_to_empty("visittype")))


def occupancy_status(booked_count: ColumnOrName, capacity: ColumnOrName) -> Column:
    """Return FREE if there are no bookings, PARTIAL if below capacity, otherwise BOOKED."""
    return case_when(
        [
            (col(booked_count) == 0, "FREE"),
            (col(booked_count) < col(capacity), "PARTIAL"),
        ],
        "BOOKED",
    )


def _aggregate_bookings_by_slot(
    bookings_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Aggregate bookings to one row per slot key, with the count, the first ``booking`` and its ``patient``."""
    booking_columns = "encounterid patientid facilityid resourceid deptid enctype pos newpt status reason generalnotes"
    first_booking = F.min_by(F.struct(*booking_columns.split()), "encounterid")
    aggregated_df = (
        bookings_df.withColumn("typekey", visit_type_key())
        .groupBy(*_SLOT_JOIN_KEYS)
        .agg(*alias_columns(booked=F.count("*"), booking=first_booking))
    )
    patient = json_object(
        "upphone",
        patname=schedule_name(),
        dob=birth_date(),
        email="uemail",
        cellphoneno="umobileno",
    )
    return lookup(aggregated_df, users_df, "booking.patientid", "uid", patient=patient)


def slots(
    snapshot: Snapshot,
    doctor: KeyFilter = None,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
    cancelled_prefix: str = CANCELLED_PREFIX,
) -> DataFrame:
    """Return every offered slot with its occupancy and first booking.

    A booking counts toward a slot only if the doctor, date, start time and visit type all match.
    """
    rules_df = filter_by_keys(snapshot["schedule_rules"], "userid", doctor)
    bookings_df = filter_by_keys(
        get_bookings_between(snapshot, start, end, cancelled_prefix), "doctorid", doctor
    )
    snapshot = filter_to_referenced_users(
        snapshot, doctor, rules_df.select("userid"), bookings_df.select("patientid")
    )
    slot_bookings_df = _aggregate_bookings_by_slot(bookings_df, snapshot["users"])
    enriched_df = (
        generate_offered_slots(rules_df, start, end)
        .withColumn("typekey", visit_type_key())
        .transform(
            lookup,
            slot_bookings_df,
            _SLOT_JOIN_KEYS,
            _SLOT_JOIN_KEYS,
            "booked booking patient",
        )
        .withColumns(
            {
                "booked": null_to_zero("booked"),
                "facilityid": first_nonzero_id("booking.facilityid", "rulefacilityid"),
            }
        )
        .transform(
            lookup,
            staff(snapshot, rules_df.select("userid")),
            "doctorid",
            "uid",
            doctorname="printname",
        )
        .transform(
            lookup,
            filter_not_deleted_strict(snapshot["edi_facilities"]),
            "facilityid",
            "id",
            facilityname="name",
        )
    )
    booked_count = F.col("booked")
    slots_df = project(
        enriched_df,
        "doctorid doctorname slotdate visittype totalvisits rulefacilityid facilityid facilityname patient.*",
        "booking.encounterid booking.patientid booking.reason booking.status booking.generalnotes",
        "booking.pos booking.deptid",
        starttime=format_second_of_day("startsecond"),
        endtime=format_second_of_day("endsecond"),
        size=F.expr("cast(endsecond div 60 - startsecond div 60 AS int)"),
        nweekday=F.dayofweek("slotdate") - 1,
        bookedcount=booked_count,
        remaining=F.col("totalvisits") - booked_count,
        free=(booked_count == 0).cast("int"),
        slotstatus=occupancy_status(booked_count, "totalvisits"),
        resources=as_text(F.coalesce("booking.resourceid", "doctorid")),
        enctype=as_text("booking.enctype"),
        newpt=case_when([(F.col("booking.newpt") == 1, "Y"), (booked_count > 0, "N")]),
    )
    return fill_null_strings(
        stringify_ids_and_flags(slots_df, "pos deptid"),
        keep=("starttime", "endtime", "resources"),
    )


def calendars(
    snapshot: Snapshot,
    doctor: KeyFilter = None,
    offset: int = 0,
    limit: int | None = None,
    **options,
) -> DataFrame:
    """Return ``slots`` with an ``ordinal`` in scheduling screen order, applying offset and limit per provider."""
    slots_df = slots(snapshot, doctor, **options).filter("doctorid IS NOT NULL")
    sort_columns = [
        "slotdate",
        "starttime",
        "visittype",
        "endtime",
        "totalvisits",
        "rulefacilityid",
    ]
    ranked_df = with_ordinal(slots_df, ["doctorid"], sort_columns).filter(
        F.col("ordinal") > offset
    )
    return (
        ranked_df
        if limit is None
        else ranked_df.filter(F.col("ordinal") <= offset + limit)
    )


def _slot_fields() -> dict[str, Column]:
    return {
        "facilityId": as_text("facilityid"),
        "start": F.concat(iso_day("slotdate"), F.lit(" "), "starttime"),
        "end": F.concat(iso_day("slotdate"), F.lit(" "), "endtime"),
    }


def _booking_fields() -> dict[str, ColumnOrName]:
    return {
        **_slot_fields(),
        "encounterId": null_to_empty(F.concat(F.lit("ENC-"), as_text("encounterid"))),
        "id": as_text("encounterid", ""),
        "patId": as_text("patientid", ""),
        "doctorId": as_text("doctorid"),
        "visitId": "visittype",
        "visitTypeId": "visittype",
        "pStatus": "status",
        "totalVisit": "remaining",
    }


def _slot_document() -> Column:
    work_hour = json_object(
        _WORK_HOUR_FIELDS,
        **_slot_fields(),
        resourceId=as_text("doctorid"),
        userId="doctorid",
        POS=F.col("pos").cast("int"),
        free=F.col("free").cast("boolean"),
    )
    encounter = json_object(_ENCOUNTER_FIELDS, **_booking_fields())
    return json_object(
        "TotalVisits bookedCount slotStatus", Encounter=encounter, WorkHour=work_hour
    )


def _page_entry() -> Column:
    """Build a flat struct combining a slot's ``Encounter`` and ``WorkHour`` sections."""
    field_names = f"{_ENCOUNTER_FIELDS} resourceId free nWeekDay size userId TotalVisits bookedCount slotStatus"
    return json_object(
        field_names,
        **_booking_fields(),
        resourceId=as_text("doctorid"),
        userId="doctorid",
    )


SLOTS = Resource(
    name="slot_extract",
    build=slots,
    repeats_by="slotdate starttime endtime visittype totalvisits rulefacilityid",
    columns="""
        doctorid bigint, slotdate date, visittype string, starttime string, endtime string, totalvisits int,
        rulefacilityid bigint, bookedcount bigint, remaining bigint, slotstatus string, encounterid bigint,
        patientid bigint, patname string, doctorname string, facilityid bigint, facilityname string, nweekday int,
        size int""",
    documents=Document("doctorid", _slot_document),
    unsourced="background",
)

# Slots in the API response format: one ordered list per provider.
CALENDARS = replace(
    SLOTS,
    name="slot_payloads",
    build=calendars,
    documents=ListEntry("doctorid", _page_entry),
)


def slot_extract(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None, **options
) -> DataFrame:
    """Export all providers' dated slots with their bookings, remaining capacity and status."""
    return SLOTS.deliver(spark, source, output, **options)


def slot_payloads(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    page: int | None = None,
    page_size: int = 100,
    **options,
) -> DataFrame:
    """Write each provider's calendar as paginated API payloads, one JSON line per page, and return the pages.

    The result has one row per ``doctorid`` and ``page`` (1-based). ``options`` (``doctor``, ``start`` and ``end``)
    are passed to ``slots``.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("The page and the page size must be positive.")
    pagination = (
        {} if page is None else {"offset": (page - 1) * page_size, "limit": page_size}
    )
    calendars_df = calendars(open_snapshot(spark, source), **pagination, **options)
    pages_df = stage(
        CALENDARS.documents(calendars_df, page_size).withColumnRenamed(
            "recordid", "doctorid"
        )
    )
    write_json_lines(
        pages_df.select(labeled_json_line("doctorId page", "payload")),
        resolve_output_dir(spark, output, CALENDARS.name),
    )
    return pages_df
