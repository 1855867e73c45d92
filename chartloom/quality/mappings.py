"""Evaluate uncertain field mappings by scoring the candidates against captured API responses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.extracts.patients import (
    ETHNICITY_LABELS,
    insurances,
    service_location,
    street_address,
    with_providers,
)
from chartloom.functions.columns import (
    ColumnOrName,
    case_when,
    is_true,
    alias_columns,
    project,
)
from chartloom.functions.json_values import (
    get_array_elements,
    json_object,
    get_json_field,
    value_text_if_type,
)
from chartloom.functions.names import credentialed_name, format_name_with_suffix
from chartloom.functions.numbers import null_to_zero
from chartloom.functions.records import is_patient
from chartloom.functions.text import as_text, decode, null_to_empty
from chartloom.operators.joins import lookup, lookup_required, stage_for_reuse
from chartloom.operators.picks import first_per_key
from chartloom.operators.pivot import count_outcomes, total_rows
from chartloom.payloads.captures import get_current_captures
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

_TRIAL_OUTCOMES = ("both", "fixed", "broken", "neither", "unverified")


@dataclass(frozen=True)
class MappingTrial:
    """A top-level field with its JSON type, its current mapping expression and named candidate replacements."""

    field: str
    jsontype: str
    current: ColumnOrName
    proposals: Mapping[str, ColumnOrName]


def compare_mappings(records: DataFrame, trials: Sequence[MappingTrial]) -> DataFrame:
    """Score all candidate mappings in a single pass over records that include the API's ``document``.

    Only records whose field has the expected type are compared. ``fixes`` counts those where the candidate matches
    and the current mapping does not, and ``breaks`` counts the reverse.
    """
    api_columns = {
        f"_api{index}": value_text_if_type(
            get_json_field("document", f"$.{trial.field}"), trial.jsontype
        )
        for index, trial in enumerate(trials)
    }
    aggregate_rows = []
    for api_column, trial in zip(api_columns, trials, strict=True):
        current_matches = is_true(as_text(trial.current) == F.col(api_column))
        for name, candidate in {"current": trial.current, **trial.proposals}.items():
            candidate_matches = is_true(as_text(candidate) == F.col(api_column))
            aggregate_rows.append(
                alias_columns(
                    field=F.lit(trial.field),
                    candidate=F.lit(name),
                    compared=F.count(api_column),
                    matches=F.count_if(candidate_matches),
                    fixes=F.count_if(candidate_matches & ~current_matches),
                    breaks=F.count_if(current_matches & ~candidate_matches),
                )
            )
    return total_rows(records.withColumns(api_columns), aggregate_rows)


def mapping_comparison(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Score the candidate mappings for a patient's ethnicity, street address and service location."""
    snapshot = open_snapshot(spark, source)
    source_columns = (
        "ethnicity straddress upaddress pmcid deffeeschid primaryservicelocation"
    )
    patients = snapshot["users"].filter(is_patient())
    trials = [
        MappingTrial(
            "ethnicity",
            "string",
            "ethnicity",
            {"decoded": decode("ethnicity", ETHNICITY_LABELS)},
        ),
        MappingTrial(
            "address1", "string", "straddress", {"user_first": street_address()}
        ),
        MappingTrial(
            "primaryServiceLocation",
            "integer",
            null_to_zero("pmcid"),
            {
                "fee_schedule": "deffeeschid",
                "user_location": "primaryservicelocation",
                "fallback": service_location(),
            },
        ),
    ]
    captured = lookup_required(
        get_current_captures(snapshot, "patient"),
        patients,
        "recordid",
        "uid",
        source_columns,
    )
    return compare_mappings(captured, trials)


def _build_mapping_comparison(
    field: str,
    jsontype: str,
    current: ColumnOrName,
    proposed: ColumnOrName,
    api_column: str,
) -> Column:
    """Build a struct of a field's current and proposed values and its value in the API object ``api_column``."""
    return json_object(
        field=F.lit(field),
        currentvalue=as_text(current),
        proposedvalue=as_text(proposed),
        apivalue=value_text_if_type(get_json_field(api_column, f"$.{field}"), jsontype),
    )


def _compare_patient_mappings(snapshot: Snapshot, captured: DataFrame) -> DataFrame:
    patients = with_providers(
        snapshot["users"].filter(is_patient()),
        snapshot,
        json_object(current="printname", proposed="printname"),
        json_object(current=format_name_with_suffix(), proposed=credentialed_name()),
    )
    trials = [
        ("ethnicity", "string", "ethnicity", decode("ethnicity", ETHNICITY_LABELS)),
        (
            "primaryServiceLocation",
            "integer",
            null_to_zero("pmcid"),
            "primaryservicelocation",
        ),
        ("needsTranslator", "integer", null_to_zero("btranslator"), "btranslator"),
        (
            "primaryCareProvider",
            "string",
            as_text("primarycareprovider.current", ", "),
            "primarycareprovider.proposed",
        ),
        *[
            (
                role,
                "string",
                as_text(f"{role}.current", ", "),
                null_to_empty(f"{role}.proposed"),
            )
            for role in ("referringProvider", "renderingProvider")
        ],
    ]
    comparisons = F.inline(
        F.array(*[_build_mapping_comparison(*trial, "document") for trial in trials])
    )
    return lookup(patients, captured, "uid", "recordid", "document").select(
        F.col("uid").alias("recordid"), comparisons
    )


def _compare_policy_mappings(snapshot: Snapshot, captured: DataFrame) -> DataFrame:
    entries = get_array_elements(get_json_field("document", "$.insurances"))
    api_policies = captured.select(
        "recordid", F.posexplode(entries).alias("at", "entry")
    )
    api_policies = api_policies.withColumn(
        "policyid",
        value_text_if_type(get_json_field("entry", "$.ptInsId"), "integer").try_cast(
            "bigint"
        ),
    )
    policy_key = ["recordid", "policyid"]
    primary_policies = lookup(
        insurances(snapshot).filter("seqno = 1"),
        first_per_key(api_policies, policy_key, ["at"], ["entry"]),
        ["patientid", "ptinsid"],
        policy_key,
        "entry",
    )
    comparison = _build_mapping_comparison(
        "feeScheduleName", "string", "feeschedulename", "name", "entry"
    )
    return project(primary_policies, recordid="ptinsid", compared=comparison).select(
        "recordid", "compared.*"
    )


def patient_mapping_trial(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Compare the current and proposed mappings of seven disputed fields with the API values for every patient.

    Returns one row per ``field`` and patient (per primary policy for the fee schedule name). ``outcome`` indicates
    which value matches the API: "both", "neither", only the proposed one ("fixed") or only the current one ("broken").
    It is "unverified" if no value of the expected type was captured. Writes the ``trials`` and a ``report`` of counts.
    """
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "patient_mapping_trial")
    captured = stage_for_reuse(
        get_current_captures(snapshot, "patient").select("recordid", "document")
    )
    current_matches, proposed_matches = (
        is_true(F.col(column) == F.col("apivalue"))
        for column in ("currentvalue", "proposedvalue")
    )
    conditions = (
        current_matches & proposed_matches,
        proposed_matches,
        current_matches,
        F.isnotnull("apivalue"),
        F.lit(True),
    )
    trials = project(
        _compare_patient_mappings(snapshot, captured).union(
            _compare_policy_mappings(snapshot, captured)
        ),
        "field recordid currentvalue proposedvalue apivalue",
        outcome=case_when(zip(conditions, _TRIAL_OUTCOMES, strict=True)),
    )
    trials = write_table(trials, f"{output_dir}/trials")
    report = count_outcomes(
        trials, ["field"], "outcome", {outcome: outcome for outcome in _TRIAL_OUTCOMES}
    )
    write_table(report, f"{output_dir}/report")
    return trials
