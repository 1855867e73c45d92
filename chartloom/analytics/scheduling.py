"""Provider schedule availability, utilization and overbooking.

Window functions run over days in the horizon or minutes in a day, never over all of a doctor's rows. This avoids
partition skew even when an on-call doctor holds a third of all bookings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.defaults import AS_OF, SCHEDULE_END, SCHEDULE_START
from chartloom.extracts.slots import (
    get_bookings_between,
    bookings,
    generate_offered_slots,
    visit_type_key,
)
from chartloom.functions.columns import case_when, alias_columns, project
from chartloom.functions.dates import (
    format_second_of_day,
    date_literal,
    is_valid_date,
    minute_of_day,
)
from chartloom.functions.json_values import json_object
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import (
    is_booking,
    is_telephone_encounter,
    is_nonzero_id,
)
from chartloom.functions.text import normalize_code
from chartloom.operators.joins import lookup, lookup_required, lookup_summary
from chartloom.operators.sequencing import with_ordinal
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot

# Composite key of an opening. Slots with the same doctor, date, start time and visit type merge into one opening.
OPENING_KEY_COLUMNS = ["doctorid", "slotdate", "startsecond", "visittype"]


def openings(rules: DataFrame, start: date, end: date) -> DataFrame:
    """Return the openings from ``start`` to ``end``, each with the maximum ``capacity`` across its rules."""
    return (
        generate_offered_slots(
            rules.filter("userid IS NOT NULL AND starttime IS NOT NULL"), start, end
        )
        .withColumn("visittype", normalize_code("visittype"))
        .groupBy(*OPENING_KEY_COLUMNS)
        .agg(F.greatest(F.max("totalvisits"), F.lit(0)).alias("capacity"))
    )


def get_bookings_with_opening_keys(
    encounters: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each booking's ``encounterid`` and opening key columns. Also supports streaming DataFrames."""
    return project(
        bookings(encounters, start, end),
        "encounterid doctorid slotdate startsecond",
        visittype=normalize_code("visittype"),
    )


def _openings_with_booking_counts(
    snapshot: Snapshot, start: date, end: date
) -> DataFrame:
    booking_counts = (
        get_bookings_with_opening_keys(snapshot.visits_between(start, end), start, end)
        .groupBy(*OPENING_KEY_COLUMNS)
        .count()
    )
    offered_openings = openings(snapshot["schedule_rules"], start, end)
    return lookup(
        offered_openings,
        booking_counts,
        OPENING_KEY_COLUMNS,
        OPENING_KEY_COLUMNS,
        load="count",
    ).fillna({"load": 0})


def slot_page(
    spark: SparkSession,
    source: SnapshotOrFolder,
    offset: int = 0,
    page_size: int = 100,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Return one page of slots per provider in the scheduling screen's order, with the provider's total slot count.

    Cumulative daily counts identify the days that overlap the page, so only those days' slots are sorted.
    """
    if offset < 0 or page_size < 1:
        raise ValueError(
            "The offset must not be negative and the page size must be positive."
        )
    slots = generate_offered_slots(
        open_snapshot(spark, source)["schedule_rules"].filter("userid IS NOT NULL"),
        start,
        end,
    )
    day_keys = ["doctorid", "slotdate"]
    doctor_window = Window.partitionBy("doctorid")
    day_offset = F.col("earlier")
    page_end = offset + page_size
    page_days = (
        slots.groupBy(*day_keys)
        .count()
        .withColumn(
            "earlier",
            F.sum("count").over(doctor_window.orderBy("slotdate")) - F.col("count"),
        )
        .withColumn("total_slots", F.sum("count").over(doctor_window))
        .filter((day_offset < page_end) & (day_offset + F.col("count") > offset))
    )
    sort_keys = [
        "startsecond",
        "visittype",
        "endsecond",
        "totalvisits",
        "rulefacilityid",
    ]
    numbered_slots = with_ordinal(
        lookup_required(slots, page_days, day_keys, day_keys, "earlier total_slots"),
        day_keys,
        sort_keys,
    )
    return project(
        numbered_slots,
        "doctorid",
        ordinal=(day_offset + F.col("ordinal")).cast("int"),
        slotdate="slotdate",
        starttime=format_second_of_day("startsecond"),
        visittype="visittype",
        endtime=format_second_of_day("endsecond"),
        totalvisits="totalvisits",
        facilityid="rulefacilityid",
        total_slots="total_slots",
    ).filter(F.col("ordinal").between(offset + 1, page_end))


def slot_utilization(
    spark: SparkSession,
    source: SnapshotOrFolder,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Compute each provider's weekly capacity, bookings, free and overbooked openings, and utilization rate."""
    load, capacity = F.col("load"), F.col("capacity")
    return (
        _openings_with_booking_counts(open_snapshot(spark, source), start, end)
        .groupBy("doctorid", F.trunc("slotdate", "week").alias("weekstart"))
        .agg(
            *alias_columns(
                openings=F.count("*"),
                capacity=F.sum(capacity),
                booked=F.sum(load),
                free_openings=F.count_if(load == 0),
                overbooked_openings=F.count_if(load > capacity),
                utilization=F.try_divide(
                    F.sum(F.least(load, capacity)), F.sum(capacity)
                ),
            )
        )
    )


def next_open_slots(
    spark: SparkSession,
    source: SnapshotOrFolder,
    as_of: date = AS_OF,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Find each provider's next and third-next available opening per visit type.

    The wait for the third is the standard access metric, since the first two often come from chance cancellations.
    """

    def take_earliest_three(start_times: Column) -> Column:
        return F.slice(F.sort_array(start_times), 1, 3).alias("starts")

    start_time = F.timestamp_add(
        "SECOND", "startsecond", F.col("slotdate").cast("timestamp_ntz")
    )
    available_start_time = F.when(F.col("load") < F.col("capacity"), start_time)
    earliest_openings = (
        _openings_with_booking_counts(open_snapshot(spark, source), as_of, end)
        .groupBy("doctorid", "visittype", "slotdate")
        .agg(
            F.count(available_start_time).alias("available"),
            take_earliest_three(F.collect_list(available_start_time)),
        )
        .groupBy("doctorid", "visittype")
        .agg(
            F.sum("available").alias("available"),
            take_earliest_three(F.flatten(F.collect_list("starts"))),
        )
    )
    return project(
        earliest_openings,
        "doctorid visittype available",
        next_start=F.get("starts", 0),
        third_start=F.get("starts", 2),
        wait_days=F.datediff(F.to_date(F.get("starts", 2)), date_literal(as_of)),
    )


def bookings_without_slot(
    spark: SparkSession,
    source: SnapshotOrFolder,
    start: date = SCHEDULE_START,
    end: date = SCHEDULE_END,
) -> DataFrame:
    """Find non-telephone bookings that match no offered slot and so do not reduce the displayed availability.

    ``cause`` is 'no_hours' (the doctor has no slots that day), 'no_time', 'off_time' or 'other_type'.
    """
    snapshot = open_snapshot(spark, source)
    day_keys = ["doctorid", "slotdate"]
    time_keys = ["doctorid", "slotdate", "startsecond"]
    offered_slots = project(
        generate_offered_slots(snapshot["schedule_rules"], start, end),
        *time_keys,
        typekey=visit_type_key()
    )
    visits = get_bookings_between(snapshot, start, end).filter(
        is_nonzero_id("doctorid") & ~is_telephone_encounter()
    )
    flagged_visits = project(
        visits, "encounterid", *time_keys, typekey=visit_type_key()
    )
    for flag_col, join_keys in (
        ("fits", [*time_keys, "typekey"]),
        ("on_time", time_keys),
        ("in_hours", day_keys),
    ):
        flagged_visits = lookup_summary(
            flagged_visits,
            offered_slots.select(*join_keys).distinct(),
            join_keys,
            join_keys,
            **{flag_col: F.lit(True)}
        )
    cause = case_when(
        [
            (F.isnull("in_hours"), "no_hours"),
            (F.isnull("startsecond"), "no_time"),
            (F.isnull("on_time"), "off_time"),
        ],
        "other_type",
    )
    return project(
        flagged_visits.filter("fits IS NULL"),
        "encounterid doctorid",
        visitdate="slotdate",
        cause=cause,
    )


def provider_peak_load(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Compute peak concurrent bookings, peak start time, and busy and double-booked minutes per provider and day.

    Uses a sweep line over booking start and end minutes to avoid a self-join on bookings.
    """
    booked_visits = open_snapshot(spark, source)["enc"].filter(
        is_booking() & is_nonzero_id("doctorid") & is_valid_date("encdate")
    )
    intervals = project(
        booked_visits,
        "doctorid",
        visitdate=F.to_date("encdate"),
        begins=minute_of_day("starttime"),
        ends=minute_of_day("endtime"),
    ).filter("begins < ends")
    day_keys = ["doctorid", "visitdate"]
    boundary_events = F.array(
        json_object(minute="begins", change=F.lit(1)),
        json_object(minute="ends", change=F.lit(-1)),
    )
    day_window = Window.partitionBy(*day_keys).orderBy("minute")
    load, minute = F.col("load"), F.col("minute")
    return (
        intervals.select(*day_keys, F.inline(boundary_events))
        .groupBy(*day_keys, "minute")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starting"),
        )
        .withColumns(
            {
                "load": F.sum("change").over(day_window),
                "lasts": F.lead(minute).over(day_window) - minute,
            }
        )
        .groupBy(*day_keys)
        .agg(
            *alias_columns(
                bookings=F.sum("starting"),
                peak=F.max(load),
                peak_start=F.substring(
                    format_second_of_day(F.max_by(minute, load * 1440 - minute) * 60),
                    1,
                    5,
                ),
                busy_minutes=null_to_zero(F.sum(F.when(load >= 1, F.col("lasts")))),
                overlap_minutes=null_to_zero(F.sum(F.when(load >= 2, F.col("lasts")))),
            )
        )
    )
