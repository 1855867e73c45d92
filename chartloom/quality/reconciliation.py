"""Field-level reconciliation of source tables against API responses for the most important fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.extracts.coverage import coverage
from chartloom.extracts.histories import with_patient
from chartloom.extracts.patients import street_address
from chartloom.functions.columns import ColumnOrName, project
from chartloom.functions.json_values import (
    get_array_elements,
    json_object,
    get_json_field,
    members,
    value_text_if_type,
)
from chartloom.functions.numbers import null_to_zero, text_number
from chartloom.functions.records import is_patient, filter_not_deleted_strict
from chartloom.functions.text import as_text, null_to_empty
from chartloom.operators.joins import lookup, lookup_required
from chartloom.operators.picks import first_per_key
from chartloom.payloads.captures import get_current_captures
from chartloom.quality.comparison import (
    as_json_value,
    with_types_and_values,
    compute_match_rates,
    with_outcome,
)
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

# Coverage fields that billing depends on.
_COVERAGE_FIELDS = """
    id patientId insuranceId seqNo groupNo coPay copayType assignBenefits encEligibilityStatus startDate endDate"""


def coverage_reconciliation(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Compare every captured policy with the coverage extract by field name, JSON type and value.

    Captures are joined to policies before their fields are exploded, so the shuffle is per record, not per field.
    Mismatches are written to ``differences`` with both values.
    """
    snapshot = open_snapshot(spark, source)
    empty_map = members(F.parse_json(F.lit("{}")))
    source_map = F.create_map(
        *[
            part
            for name in _COVERAGE_FIELDS.split()
            for part in (F.lit(name), as_json_value(name))
        ]
    )
    api_map = members(get_json_field("document", "$.InsuranceDetail"))
    field_pairs = F.map_zip_with(
        source_map,
        F.coalesce(api_map, empty_map),
        lambda _, a, b: json_object(ours=a, theirs=b),
    )
    fields_df = (
        lookup(
            get_current_captures(snapshot, "coverage"),
            coverage(snapshot),
            "recordid",
            "id",
            _COVERAGE_FIELDS,
        )
        .select(
            F.col("recordid").alias("policyid"),
            F.explode(field_pairs).alias("field", "pair"),
        )
        .select("policyid", "field", "pair.*")
    )
    output_dir = resolve_output_dir(spark, output, "coverage_reconciliation")
    outcomes_df = write_table(
        with_outcome(with_types_and_values(fields_df)), f"{output_dir}/outcomes"
    ).filter("outcome IS NOT NULL")
    write_table(outcomes_df.filter("outcome <> 'match'"), f"{output_dir}/differences")
    return outcomes_df.select("policyid", "field", "outcome")


def _pairs(df: DataFrame, fields: dict[str, tuple[ColumnOrName, Column]]) -> DataFrame:
    """Unpivot to one ``(field, ours, theirs)`` row per input row and field, pairing the source and API values."""
    entries = [
        json_object(field=F.lit(name), ours=as_json_value(source_col), theirs=api_col)
        for name, (source_col, api_col) in fields.items()
    ]
    return df.select(F.inline(F.array(*entries)))


def patient_match_rates(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Compute match rates between the source tables and the API for ten patient fields, including nested ones.

    Policies are joined by ID rather than by array position.
    """
    snapshot = open_snapshot(spark, source)
    source_fields = {
        "firstName": null_to_empty("ufname"),
        "lastName": null_to_empty("ulname"),
        "gender": null_to_empty("sex"),
        "city": "city",
        "address1": street_address(),
        "zip": text_number("zip", blank=0),
        "needsTranslator": null_to_zero("btranslator"),
        "responsibleParty.guarantorId": "grid",
    }
    patients_df = snapshot["users"].filter(is_patient())
    source_columns = "ufname ulname sex city upaddress straddress zip btranslator grid"
    captures_df = stage(
        lookup_required(
            get_current_captures(snapshot, "patient"),
            patients_df,
            "recordid",
            "uid",
            source_columns,
        ).drop("payload")
    )

    policy_keys = ["recordid", "policyid"]
    source_policies_df = project(
        lookup_required(
            filter_not_deleted_strict(snapshot["insurancedetail"]),
            captures_df,
            "pid",
            "recordid",
        ),
        "seqno",
        recordid="pid",
        policyid=as_text("id"),
        enddate=null_to_empty("enddate"),
    )
    api_policies_df = (
        captures_df.select(
            "recordid",
            F.posexplode(
                get_array_elements(get_json_field("document", "$.insurances"))
            ).alias("position", "entry"),
        )
        .withColumn(
            "policyid",
            value_text_if_type(get_json_field("entry", "$.ptInsId"), "integer"),
        )
        .filter("policyid IS NOT NULL")
    )
    policies_df = source_policies_df.join(
        first_per_key(api_policies_df, policy_keys, ["position"], ["entry"]),
        policy_keys,
        "full",
    )

    patient_fields = {
        name: (source_col, get_json_field("document", f"$.{name}"))
        for name, source_col in source_fields.items()
    }
    policy_fields = {
        f"insurances[].{name}": (name, get_json_field("entry", f"$.{name}"))
        for name in ("seqNo", "endDate")
    }
    comparison_df = with_types_and_values(
        _pairs(captures_df, patient_fields).union(_pairs(policies_df, policy_fields))
    )
    all_fields_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*patient_fields, *policy_fields])).alias("field")
    )
    return compute_match_rates(
        with_outcome(comparison_df).unionByName(
            all_fields_df, allowMissingColumns=True
        ),
        "field",
    )


def surgical_entry_recovery(spark: SparkSession, source: SnapshotOrFolder) -> DataFrame:
    """Count, per captured patient, the API's surgical history entries that are recoverable from the source tables.

    An entry is lost when its encounter is missing, because that is its only link to a patient. Both sides are
    treated as sets of trimmed (reason, date) pairs and compared by aggregating over their union.
    """
    snapshot = open_snapshot(spark, source)

    def extract_api_text(name: str) -> Column:
        return F.when(
            members("entry").isNotNull(),
            F.trim(
                null_to_empty(
                    value_text_if_type(get_json_field("entry", f"$.{name}"), "string")
                )
            ),
        )

    # A capture with no entries yields one row with a null reason, which keeps its patient in the result.
    api_df = project(
        get_current_captures(snapshot, "surgical").select(
            "recordid", F.explode_outer(get_array_elements("document")).alias("entry")
        ),
        patientid="recordid",
        reason=extract_api_text("surgicalReason"),
        datetext=extract_api_text("surgicalDate"),
        captured=F.lit(True),
    )
    source_df = project(
        with_patient(snapshot["surgicalhistory"], snapshot["enc"]),
        "patientid",
        reason=F.trim(null_to_empty("name")),
        datetext=F.trim(null_to_empty("datetext")),
        captured=F.lit(False),
    )
    in_api = F.col("captured") & F.isnotnull("reason")
    in_source = F.col("stored")
    return (
        api_df.unionByName(source_df)
        .groupBy("patientid", "reason", "datetext")
        .agg(F.max("captured").alias("captured"), (~F.min("captured")).alias("stored"))
        .groupBy("patientid")
        .agg(
            F.max("captured").alias("captured"),
            F.count_if(in_api).alias("api_entries"),
            F.count_if(in_api & in_source).alias("recovered"),
            F.count_if(in_api & ~in_source).alias("lost"),
            F.count_if(in_source & ~in_api).alias("surplus"),
        )
        .filter("captured")
        .drop("captured")
    )
