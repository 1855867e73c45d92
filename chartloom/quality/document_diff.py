"""Reconcile exported documents with captured payloads across all JSON paths, for any resource."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.extracts.paperwork import REFERRALS
from chartloom.extracts.registry import RESOURCES
from chartloom.extracts.resource import Resource
from chartloom.extracts.slots import CALENDARS
from chartloom.functions.columns import alias_columns, project
from chartloom.functions.json_values import json_object
from chartloom.functions.text import as_text, match_key, null_to_empty
from chartloom.operators.alignment import align_lists
from chartloom.operators.joins import KeyFilter, filter_by_keys
from chartloom.operators.json_tree import json_leaves
from chartloom.operators.nesting import ENTRIES_PER_PAGE
from chartloom.operators.picks import first_per_key
from chartloom.operators.sequencing import with_ordinal
from chartloom.payloads.captures import get_current_payloads
from chartloom.quality.comparison import compute_match_rates, with_outcome
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage


def _deduplicate_referrals(snapshot: Snapshot, referral: KeyFilter = None) -> DataFrame:
    """Return one row per referral, as the API does, by keeping the lowest id among statuses with the same name."""
    statuses = snapshot["referralstatus"].withColumn("name", match_key("name"))
    unique_statuses = first_per_key(statuses, ["name"], ["id"], ["id"])
    return REFERRALS.build(snapshot.narrowed(referralstatus=unique_statuses), referral)


# Maps each capture type, such as "lab_report" or "surgical", to the resource that exports it.
CAPTURED_RESOURCES: Mapping[str, Resource] = {
    **{
        name.removesuffix("_extract").removesuffix("_history"): resource
        for name, resource in RESOURCES.items()
    },
    "slot": CALENDARS,
    "referral": replace(REFERRALS, build=_deduplicate_referrals),
}

# Fields that identify a list element, since the API does not guarantee element order.
_IDENTIFYING_FIELDS = "ptInsId surgicalDate surgicalReason drug socialName itemValue AsmtId parentIdItemId".split()

_LEAF_KEY = ["resource", "recordid", "jsonpath"]
_LIST_KEY = ["resource", "recordid", "list"]
_SIDES = ("our", "their")

# Splits a JSON path into the innermost list's path, the element index and the remaining suffix.
_LIST_PATH_PATTERN = r"(?s)\A(.*)\[([0-9]{1,10})\](.*)\z"


def _extract_leaves(documents: DataFrame, side: str) -> DataFrame:
    """Flatten one side's documents into non-null leaves. Pages after the first contribute only their list elements.

    A leaf inside a list also has the ``list`` path, its element's index across all pages (``place``), and its path
    within that element (``name``).
    """
    if "skipped" not in documents.columns:
        documents = documents.withColumns({"listpath": F.lit("$"), "skipped": F.lit(0)})
    all_leaves = json_leaves(
        documents, ["resource", "recordid", "listpath", "skipped"], "payload"
    )
    leaves = all_leaves.filter(
        "jsontype <> 'null' AND (skipped = 0 OR startswith(jsonpath, listpath || '['))"
    )
    index_start = F.length("listpath") + 2
    local_index = F.substring_index(F.substr("jsonpath", index_start), "]", 1)
    offset_path = F.overlay(
        "jsonpath",
        as_text(local_index.try_cast("long") + F.col("skipped")),
        index_start,
        F.length(local_index),
    )
    reindexed = leaves.withColumn(
        "jsonpath",
        F.when(F.col("skipped") > 0, offset_path).otherwise(F.col("jsonpath")),
    )
    list_path, index, suffix = (
        F.regexp_extract("jsonpath", _LIST_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    list_columns = {"list": list_path, "place": index.try_cast("long"), "name": suffix}
    return project(
        reindexed, *_LEAF_KEY, "jsontype leafvalue", side=F.lit(side), **list_columns
    )


def _with_aligned_paths(leaves: DataFrame) -> DataFrame:
    """Replace the list index in each path with a label shared by the matching elements on both sides."""
    members = F.sort_array(
        F.collect_list(json_object("name", value=F.trim(null_to_empty("leafvalue"))))
    )
    is_identifying = F.col("name").isin([f".{name}" for name in _IDENTIFYING_FIELDS])
    identity_hash = F.bit_xor(F.when(is_identifying, F.xxhash64("name", "leafvalue")))
    element_key = [*_LIST_KEY, "side", "place"]
    grouped = leaves.filter("place IS NOT NULL").groupBy(*element_key)
    elements = stage(
        grouped.agg(members.alias("members"), identity_hash.alias("identity"))
    )

    captured, exported = (
        elements.filter(F.isnull("identity") & (F.col("side") == side))
        for side in ("their", "our")
    )
    pairs = align_lists(captured, exported, _LIST_KEY).filter(
        "element IS NOT NULL AND row IS NOT NULL"
    )
    indexes = F.explode(
        F.create_map(F.lit("their"), "element.place", F.lit("our"), "row.place")
    ).alias("side", "place")
    content_labels = pairs.select(
        *_LIST_KEY,
        indexes,
        F.concat(F.lit("C"), as_text("element.place")).alias("label"),
    )
    identity_labels = elements.filter("identity IS NOT NULL").select(
        *element_key, F.concat(F.lit("D"), F.hex("identity"))
    )
    labelled = leaves.join(content_labels.union(identity_labels), element_key, "left")
    aligned_path = F.concat("list", F.lit("["), "label", F.lit("]"), "name")
    return labelled.withColumn("jsonpath", F.coalesce(aligned_path, "jsonpath"))


def reconcile(exported: DataFrame, captured: DataFrame) -> DataFrame:
    """Compare two sets of ``(resource, recordid, payload)`` documents leaf by leaf.

    Returns one row per pair of leaves and per unmatched leaf, with its ``jsonpath`` (``[]`` for any list element),
    both types and values, and the ``outcome``. Elements of innermost lists are matched by their identifying fields
    if they have any, otherwise by content (see ``align_lists``), falling back to position. An inserted element
    therefore does not affect the other matches. For duplicate paths, equal leaves are matched first, and each leaf
    is counted only once.

    A paginated document also has ``listpath`` and ``skipped``, the number of entries on earlier pages of that list.
    """
    side_counts = alias_columns(
        **{side: F.count_if(F.col("side") == side).cast("int") for side in _SIDES}
    )
    leaves = _with_aligned_paths(
        stage(
            _extract_leaves(exported, "our").union(_extract_leaves(captured, "their"))
        )
    )
    value_counts = stage(
        leaves.groupBy(*_LEAF_KEY, "jsontype", "leafvalue").agg(*side_counts)
    )

    def replicate_rows(count: Column, *sides: str) -> DataFrame:
        side_columns = {f"{side}_type": "jsontype" for side in sides} | {
            f"{side}_value": "leafvalue" for side in sides
        }
        return project(
            value_counts.withColumn("copy", F.explode(F.array_repeat(F.lit(0), count))),
            *_LEAF_KEY,
            **side_columns,
        )

    match_count = F.least(*_SIDES)
    exported_only, captured_only = (
        with_ordinal(
            replicate_rows(F.col(side) - match_count, side),
            _LEAF_KEY,
            [f"{side}_type", f"{side}_value"],
        )
        for side in _SIDES
    )
    pairs = replicate_rows(match_count, *_SIDES).unionByName(
        exported_only.join(captured_only, [*_LEAF_KEY, "ordinal"], "full").drop(
            "ordinal"
        )
    )
    return with_outcome(
        pairs.withColumn(
            "jsonpath", F.regexp_replace("jsonpath", r"\[[0-9A-F]+\]", "[]")
        )
    )


def reconcile_all_resources(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    resources: Mapping[str, Resource] = CAPTURED_RESOURCES,
    page_size: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Export the document of every captured record, compare it with the capture and return match rates per path.

    Writes ``leaves`` (each comparison, with both values), ``records`` (outcomes per record) and ``paths``. Long
    lists are exported in pages of ``page_size``, which does not affect the result.
    """
    snapshot = open_snapshot(spark, source)
    captured = stage(
        get_current_payloads(snapshot, *resources).select(
            "resource", "recordid", "payload"
        )
    )

    def export_resource(name: str) -> DataFrame:
        resource = resources[name]
        record_ids = captured.filter(F.col("resource") == name).select("recordid")
        document_spec = resource.documents
        options = resource.choosing(
            document_spec.record, record_ids
        ) | resource.accepted(page_size=page_size)
        pages = filter_by_keys(
            document_spec(resource.table(snapshot, **options), page_size),
            "recordid",
            record_ids,
        )
        pagination_columns = {
            "listpath": F.lit(document_spec.list_path),
            "skipped": (F.col("page") - 1) * page_size,
        }
        return stage(
            project(
                pages, "recordid payload", resource=F.lit(name), **pagination_columns
            )
        )

    resource_names = [
        name for (name,) in captured.select("resource").distinct().collect()
    ]
    exports = run_concurrently(
        spark, [partial(export_resource, name) for name in resource_names]
    )
    exported = reduce(DataFrame.union, exports) if exports else captured
    output_dir = resolve_output_dir(spark, output, "reconcile_all_resources")
    leaves = write_table(reconcile(exported, captured), f"{output_dir}/leaves")
    _, path_match_rates = run_concurrently(
        spark,
        [
            lambda: write_table(
                compute_match_rates(leaves, "resource", "recordid"),
                f"{output_dir}/records",
            ),
            lambda: write_table(
                compute_match_rates(leaves, "resource", "jsonpath"),
                f"{output_dir}/paths",
            ),
        ],
    )
    return path_match_rates
