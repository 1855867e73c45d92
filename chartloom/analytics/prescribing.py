"""Treatment episodes and prescribing safety."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.population import in_live_encounter
from chartloom.defaults import AS_OF
from chartloom.functions.columns import is_true, project
from chartloom.functions.dates import date_literal, first_valid_date
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import first_nonzero_id, is_nonzero_id
from chartloom.functions.text import matches, null_to_empty, present
from chartloom.operators.intervals import merge_intervals
from chartloom.operators.joins import lookup, lookup_summary
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot


def medication_episodes(
    spark: SparkSession,
    source: SnapshotOrFolder,
    as_of: date = AS_OF,
    grace_days: int = 30,
) -> DataFrame:
    """Merge prescriptions into episodes per patient and drug, allowing gaps of up to ``grace_days``.

    A prescription without a valid stop date is open-ended, and so is its episode.
    """
    snapshot = open_snapshot(spark, source)
    prescriptions = in_live_encounter(
        snapshot["oldrxmain"].filter(is_nonzero_id("itemid")), snapshot
    ).filter(is_nonzero_id("patientid"))
    episodes = merge_intervals(
        prescriptions,
        ["patientid", "itemid"],
        first_valid_date("startdate", "encdate"),
        first_valid_date("stopdate"),
        reach_days=grace_days,
    )
    as_of_date = date_literal(as_of)
    return project(
        episodes,
        "patientid itemid ordinal",
        episode_start="first_day",
        episode_end="last_day",
        prescriptions="intervals",
        ongoing=(F.col("first_day") <= as_of_date)
        & ~is_true(F.col("last_day") < as_of_date),
    )


def allergy_conflicts(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Find prescriptions that match one of the patient's active allergies by item id or drug name.

    Conflicts are counted by inclusion-exclusion: matches by item, plus matches by name, minus matches by both.
    Pre-aggregating the allergies avoids a many-to-many join with the patient's prescriptions.
    """
    snapshot = open_snapshot(spark, source)
    active_allergies = snapshot["allergies"].filter(
        ~matches(F.trim(null_to_empty("status")), "Inactive")
    )
    allergies = project(
        active_allergies,
        "patientid",
        itemid=first_nonzero_id("itemid"),
        namekey=F.lower(F.trim(present("name"))),
    )
    item_and_name_keys = ["patientid", "itemid", "namekey"]
    allergy_counts = allergies.groupBy(*item_and_name_keys).count()
    prescriptions = (
        in_live_encounter(snapshot["oldrxmain"], snapshot)
        .filter(is_nonzero_id("patientid"))
        .transform(lookup, snapshot["items"], "itemid", "id", "name")
        .withColumn(
            "drugname", F.trim(F.coalesce(present("medicinename"), "name", F.lit("")))
        )
        .withColumn("namekey", F.lower("drugname"))
    )

    def with_allergy_count(
        df: DataFrame, count_col: str, join_keys: list[str]
    ) -> DataFrame:
        return lookup_summary(
            df,
            allergy_counts.groupBy(*join_keys).agg(F.sum("count").alias(count_col)),
            join_keys,
            join_keys,
            count_col,
        )

    conflicts = (
        prescriptions.transform(with_allergy_count, "by_item", ["patientid", "itemid"])
        .transform(with_allergy_count, "by_name", ["patientid", "namekey"])
        .filter("by_item IS NOT NULL OR by_name IS NOT NULL")
        .transform(with_allergy_count, "by_both", item_and_name_keys)
    )
    return project(
        conflicts,
        "oldrxid patientid drugname",
        conflicts=null_to_zero("by_item")
        + null_to_zero("by_name")
        - null_to_zero("by_both"),
        basis=F.when(F.isnotnull("by_item"), "item").otherwise("name"),
    )
