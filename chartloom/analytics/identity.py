"""Entity resolution for duplicate patient records and billing households."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.population import live_patients
from chartloom.functions.columns import ColumnOrName, alias_columns, project
from chartloom.functions.dates import text_date
from chartloom.functions.records import (
    is_patient,
    is_nonzero_id,
    filter_not_deleted_strict,
)
from chartloom.functions.text import present
from chartloom.operators.graphs import (
    connected_components,
    connected_components_with_sizes,
)
from chartloom.operators.joins import lookup, lookup_unique, stage_for_reuse
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import stage


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if it is blank."""
    return F.lower(F.trim(present(name)))


def normalize_phone(phone: ColumnOrName) -> Column:
    """Strip non-digits from a phone number, returning null if the result is not ten digits or is all zeros."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.rlike(r"\A(?!0{10})[0-9]{10}\z"), digits)


def duplicate_patient_groups(
    spark: SparkSession, source: SnapshotOrFolder
) -> DataFrame:
    """Group non-deleted patient records that match on birth date, first name, and either last name or mobile number.

    Records that share a match key are linked to the lowest id among them, which gives the same connected components
    as pairwise links with only one edge per record and key. ``groupid`` is the group's lowest id. Records without
    a duplicate are excluded.
    """
    match_tokens = F.array(
        F.concat(F.lit("name "), normalize_name("ulname")),
        F.concat(F.lit("phone "), normalize_phone("umobileno")),
    )
    candidates = project(
        live_patients(open_snapshot(spark, source)),
        "uid",
        born=text_date(present("dob")),
        first=normalize_name("ufname"),
        clue=F.explode(match_tokens),
    ).dropna()
    candidates = stage_for_reuse(candidates)
    match_keys = ["born", "first", "clue"]
    duplicate_keys = (
        candidates.groupBy(*match_keys)
        .agg(F.min("uid").alias("hub"), F.count("*").alias("records"))
        .filter("records > 1")
    )
    edges = project(
        lookup_unique(candidates, duplicate_keys, match_keys, match_keys, "hub"),
        a="uid",
        b="hub",
    )
    return connected_components_with_sizes(edges).toDF(
        "patientid", "groupid", "members"
    )


def guarantor_households(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Assign each patient to a billing household, a connected component of patient and policy guarantor links.

    ``householdid`` is the household's lowest user id; ``members`` counts its users and ``patients`` its patients.
    """
    snapshot = open_snapshot(spark, source)
    users = snapshot["users"]
    edges = (
        project(users.filter(is_patient()), a="uid", b="grid")
        .union(
            project(
                filter_not_deleted_strict(snapshot["insurancedetail"]),
                a="pid",
                b="grid",
            )
        )
        .filter(is_nonzero_id("a") & is_nonzero_id("b") & (F.col("a") != F.col("b")))
        .transform(lookup_unique, users, "a", "uid", known_a=F.lit(True))
        .transform(lookup_unique, users, "b", "uid", known_b=F.lit(True))
        .filter("known_a AND known_b")
    )
    members = stage(
        project(
            lookup(users, connected_components(edges), "uid", "node", "component"),
            patientid="uid",
            householdid=F.coalesce("component", "uid"),
            ispatient=is_patient(),
        )
    )
    household_sizes = members.groupBy("householdid").agg(
        *alias_columns(members=F.count("*"), patients=F.count_if("ispatient"))
    )
    return lookup_unique(
        members.filter("ispatient").drop("ispatient"),
        household_sizes,
        "householdid",
        "householdid",
        "members patients",
    )
