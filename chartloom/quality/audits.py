"""Audits of table relationships: orphaned rows, join fan-out and entries duplicated across encounters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.extracts.histories import with_patient
from chartloom.functions.columns import ColumnOrName, case_when, is_true, project
from chartloom.functions.dates import first_valid_date
from chartloom.functions.records import is_not_deleted, is_nonzero_id
from chartloom.functions.text import as_text, match_key, null_to_empty
from chartloom.operators.joins import lookup
from chartloom.operators.pivot import count_outcomes
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

# Chart sources linked to a patient through an encounter, split by whether they also reference an item.
_SOURCES_WITH_ITEM = ("social", "family", "gynhistory", "obhistory", "diagnosis")
_SOURCES_WITHOUT_ITEM = ("familydata", "surgicalhistory", "hospitalization")


def with_broken_link(
    children: DataFrame, reference: str, parents: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the column ``name``, flagging a 'missing' or 'deleted' parent; null if ``reference`` is unset or valid."""
    joined_df = lookup(children, parents, reference, key, **{name: is_not_deleted()})
    reason = case_when([(F.isnull(name), "missing"), (~F.col(name), "deleted")])
    return joined_df.withColumn(name, F.when(is_nonzero_id(reference), reason))


def _union_child_tables(snapshot: Snapshot) -> DataFrame:
    """Union all audited child tables so that each parent table is joined only once."""
    entries = snapshot["chart_entries"].filter(
        F.col("src").isin(*_SOURCES_WITH_ITEM, *_SOURCES_WITHOUT_ITEM)
    )
    foreign_keys = "encounterid itemid"
    return (
        project(
            entries,
            foreign_keys,
            child="src",
            childid="id",
            text=F.coalesce("name", "notes"),
        )
        .union(
            project(
                snapshot["labdata"],
                foreign_keys,
                child=F.lit("labdata"),
                childid="reportid",
                text="reason",
            )
        )
        .union(
            project(
                snapshot["oldrxmain"],
                foreign_keys,
                child=F.lit("oldrxmain"),
                childid="oldrxid",
                text="medicinename",
            )
        )
    )


def orphan_audit(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Count, per child table and parent, the rows whose encounter or item is unset, missing, deleted or valid.

    Every row whose parent is missing or deleted is written to ``orphans`` with its ID (if any), foreign keys,
    text and the reason. The counts come from that table and from a scan of the child tables that needs no join.
    """
    snapshot = open_snapshot(spark, source)
    children = _union_child_tables(snapshot)
    group_keys = ["child", "parent"]
    is_audited = (F.col("parent") == "enc") | ~F.col("child").isin(
        *_SOURCES_WITHOUT_ITEM
    )
    orphans = write_table(
        children.transform(
            with_broken_link, "encounterid", snapshot["enc"], "encounterid", "enc"
        )
        .transform(with_broken_link, "itemid", snapshot["items"], "id", "items")
        .unpivot(children.columns, ["enc", "items"], "parent", "reason")
        .filter(is_audited & F.isnotnull("reason")),
        f"{resolve_output_dir(spark, output, 'orphan_audit')}/orphans",
    )
    orphan_counts = count_outcomes(
        orphans,
        group_keys,
        "reason",
        {"missing": "missing_rows", "deleted": "deleted_rows"},
    )
    return (
        project(children, "child", enc="encounterid", items="itemid")
        .unpivot("child", ["enc", "items"], "parent", "reference")
        .filter(is_audited)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~is_true(is_nonzero_id("reference"))).alias("unset_rows"),
        )
        .join(orphan_counts, group_keys, "left")
        .fillna(0)
        .withColumn(
            "linked_rows",
            F.expr("total_rows - unset_rows - missing_rows - deleted_rows"),
        )
    )


def build_link_side(
    df: DataFrame, link: str, key: Sequence[ColumnOrName], is_left: bool
) -> DataFrame:
    """Build one side of a join for ``find_join_fanout``. Keys with a null component never match and are dropped."""
    key_parts = [part for column in key for part in (F.lit("|"), as_text(column))][1:]
    keyed_df = project(
        df, link=F.lit(link), keytext=F.concat(*key_parts), isleft=F.lit(is_left)
    )
    return keyed_df.filter("keytext IS NOT NULL")


def find_join_fanout(sides: Sequence[DataFrame]) -> DataFrame:
    """Find the join keys that would duplicate left rows, by counting both sides instead of running the join."""
    return (
        reduce(DataFrame.union, sides)
        .groupBy("link", "keytext")
        .agg(
            F.count_if("isleft").alias("left_rows"),
            F.count_if(~F.col("isleft")).alias("right_rows"),
        )
        .filter("left_rows > 0 AND right_rows > 1")
        .withColumn("result_rows", F.col("left_rows") * F.col("right_rows"))
    )


def join_fanout_audit(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Report the join keys that cause fan-out in the extracts, for five lookups whose keys may not be unique."""
    snapshot = open_snapshot(spark, source)
    name_key = match_key("name")
    links = {
        "provider_updid": (("users", ["attendingdoctorid"]), ("users", ["updid"])),
        "referral_status": (
            ("referral", [match_key("status")]),
            ("referralstatus", [name_key]),
        ),
        "diagnosis_name": (("items", [name_key]), ("mcmp_dxcode", [name_key])),
        "family_member": (
            ("familydata", ["encounterid", name_key]),
            ("family", ["encounterid", name_key]),
        ),
        "lab_range": (
            ("labdatadetail", ["reportid", "propid"]),
            ("labdatadetailrefrange", ["reportid", "propid"]),
        ),
    }
    return find_join_fanout(
        [
            build_link_side(snapshot[table], link, key, is_left)
            for link, sides in links.items()
            for (table, key), is_left in zip(sides, (True, False), strict=True)
        ]
    )


def copied_history_audit(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Report surgical and hospitalization entries copied across a patient's encounters, with their date range."""
    snapshot = open_snapshot(spark, source)
    entries = snapshot["chart_entries"].filter(
        "src IN ('surgicalhistory', 'hospitalization')"
    )
    normalized_df = project(
        entries,
        "src encounterid",
        reason=null_to_empty("name"),
        datetext=null_to_empty("datetext"),
    )
    return (
        with_patient(
            normalized_df.groupBy(*normalized_df.columns).count(), snapshot["enc"]
        )
        .groupBy("src", "patientid", "reason", "datetext")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("encounters"),
            F.min(first_valid_date("encdate")).alias("first_seen"),
            F.max(first_valid_date("encdate")).alias("last_seen"),
        )
        .filter("encounters > 1")
    )
