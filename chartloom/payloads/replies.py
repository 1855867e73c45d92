"""Build responses for a batch of single-key requests directly from the source tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.concurrency import run_concurrently
from chartloom.defaults import AS_OF
from chartloom.extracts.registry import RESOURCES, get_resources
from chartloom.extracts.resource import Resource
from chartloom.extracts.shapes import labeled_json_line
from chartloom.functions.columns import case_when, project
from chartloom.functions.numbers import null_to_zero
from chartloom.operators.joins import collect_keys, lookup, lookup_required
from chartloom.operators.nesting import concat_pages, json_array, build_json_pages
from chartloom.payloads.captures import record_id
from chartloom.sources.sinks import write_json_lines
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

# The extracts a client fetches for each captured resource type, using the same key.
_EXTRACTS_BY_RESOURCE = {
    "patient": ["patient_extract"],
    "coverage": ["coverage_extract"],
    "surgical": ["surgical_history_extract"],
    "appointment": ["appointment_extract", "encounter_extract"],
}

# For an appointment, the client also fetches every row of these tables that belongs to the encounter.
_PER_ORDER_EXTRACT_SOURCES = {
    "medication_extract": "oldrxmain",
    "lab_report_extract": "labdata",
}


def count_captured_requests(snapshot: Snapshot) -> DataFrame:
    """Count the ``requests`` per resource and record implied by the snapshot's captures."""
    captures = (
        project(snapshot["api_payloads"], "captureid resource", recordid=record_id())
        .dropna()
        .distinct()
    )
    call_counts = stage(
        captures.groupBy("resource", "recordid").agg(F.count("*").alias("requests"))
    )
    extract_names = case_when(
        [
            (F.col("resource") == resource, F.lit(names))
            for resource, names in _EXTRACTS_BY_RESOURCE.items()
        ]
    )
    request_dfs = [call_counts.withColumn("resource", F.explode(extract_names))]
    for extract_name, table_name in _PER_ORDER_EXTRACT_SOURCES.items():
        appointment_calls = call_counts.filter("resource = 'appointment'")
        orders = lookup_required(
            snapshot[table_name],
            appointment_calls,
            "encounterid",
            "recordid",
            "requests",
        )
        request_dfs.append(
            project(
                orders,
                "requests",
                resource=F.lit(extract_name),
                recordid=RESOURCES[extract_name].key,
            )
        )
    return reduce(DataFrame.unionByName, request_dfs)


def _build_responses(
    resource: Resource, snapshot: Snapshot, asked: DataFrame, as_of: date
) -> DataFrame:
    """Add the ``size`` and serialised ``entries`` of each response. The extract is built only for the requested keys."""
    asked = asked.filter(F.col("resource") == resource.name)
    options = resource.choosing(
        resource.key, collect_keys(asked.select("recordid"))
    ) | resource.accepted(as_of=as_of)
    extract_df = resource.extract(snapshot, **options)
    numbered_df = (
        extract_df
        if "ordinal" in extract_df.columns
        else extract_df.withColumn("ordinal", F.lit(1))
    )
    entries_df = concat_pages(
        build_json_pages(numbered_df, resource.key, F.struct(*extract_df.columns)),
        resource.key,
    )
    return stage(lookup(asked, entries_df, "recordid", resource.key, "size entries"))


def request_replies(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    requests: DataFrame | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build responses for a table of requests, each for one key of one resource, and write them as JSON Lines.

    ``requests`` has the columns ``resource`` (such as "patient_extract") and ``recordid``, and may contain duplicates
    or a ``requests`` count column. By default the captured traffic is replayed. Each distinct request gets a
    ``row_count`` and a ``reply``, a JSON array of the extract's rows that is empty for an unknown key.
    """
    snapshot = open_snapshot(spark, source)
    requests = count_captured_requests(snapshot) if requests is None else requests
    request_count = (
        F.sum("requests") if "requests" in requests.columns else F.count("*")
    )
    distinct_requests = stage(
        requests.groupBy("resource", F.col("recordid").cast("bigint")).agg(
            request_count.alias("requests")
        )
    )
    resources = get_resources(
        name
        for (name,) in distinct_requests.select("resource")
        .distinct()
        .take(len(RESOURCES) + 1)
    )
    response_dfs = run_concurrently(
        spark,
        [
            partial(_build_responses, resource, snapshot, distinct_requests, as_of)
            for resource in resources
        ],
    )
    empty_df = distinct_requests.limit(0).selectExpr("*", "0L AS size", "'' AS entries")
    responses = project(
        reduce(DataFrame.union, response_dfs, empty_df),
        *distinct_requests.columns,
        row_count=null_to_zero("size"),
        reply=json_array("entries")
    )
    lines = responses.select(labeled_json_line("resource recordId", "reply"))
    write_json_lines(lines, resolve_output_dir(spark, output, "request_replies"))
    return responses
