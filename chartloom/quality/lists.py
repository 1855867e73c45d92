"""Align lists in captured API responses with extracted lists, so that an inserted entry counts as one difference."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from chartloom.defaults import AS_OF
from chartloom.extracts.chart_lists import ALLERGIES, IMMUNIZATIONS, PROBLEMS
from chartloom.extracts.histories import SURGICAL_HISTORY
from chartloom.extracts.patients import INSURANCES
from chartloom.extracts.resource import Resource
from chartloom.functions.columns import prevent_inlining, case_when, project
from chartloom.functions.json_values import (
    get_array_elements,
    json_object,
    json_type,
    get_json_field,
    parse_for_lookup,
    value_text,
)
from chartloom.functions.text import as_text, null_to_empty
from chartloom.operators.alignment import align_lists
from chartloom.payloads.captures import get_current_payloads
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import Snapshot, SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage


@dataclass(frozen=True)
class PatientListSpec:
    """Maps the array at ``path`` in captures of type ``kind`` to the ``extract`` that lists the same entries.

    Each space-separated field in ``members`` is compared with the extract column of the same name.
    """

    kind: str
    path: str
    extract: Resource
    members: str

    def captured(self, payloads: DataFrame) -> DataFrame:
        """Return one row per array element in the current ``payloads``. Non-array values produce no rows."""
        resource_payloads = payloads.filter(F.col("resource") == self.kind)
        parsed = project(
            resource_payloads,
            patientid="recordid",
            document=prevent_inlining(parse_for_lookup("payload")),
        )
        elements = parsed.select(
            "patientid",
            F.posexplode(get_array_elements(get_json_field("document", self.path))),
        )
        api_values = {
            name: get_json_field("col", f"$['{name}']") for name in self.members.split()
        }
        text_columns = {
            name: F.when(json_type(v).isin("string", "integer"), value_text(v))
            for name, v in api_values.items()
        }
        return self._items(elements, F.col("pos") + 1, text_columns)

    def extracted(
        self, payloads: DataFrame, snapshot: Snapshot, as_of: date
    ) -> DataFrame:
        """Return the extract's rows for patients who have a capture of this type."""
        patient_ids = payloads.filter(F.col("resource") == self.kind).select("recordid")
        extract_df = self.extract.table(
            snapshot, patient=patient_ids, **self.extract.accepted(as_of=as_of)
        )
        data_types = [
            field.dataType for field in extract_df.select(*self.members.split()).schema
        ]
        text_columns = {
            name: as_text(
                name
                if isinstance(data_type, StringType | IntegralType)
                else F.lit(None)
            )
            for name, data_type in zip(self.members.split(), data_types, strict=True)
        }
        return self._items(extract_df, F.col("ordinal"), text_columns)

    def _items(
        self, df: DataFrame, position: Column, text_columns: dict[str, Column]
    ) -> DataFrame:
        members = [
            json_object(name=F.lit(name), value=F.trim(null_to_empty(text)))
            for name, text in text_columns.items()
        ]
        return project(
            df,
            "patientid",
            resource=F.lit(self.kind),
            place=position,
            members=F.array(*members),
        )


SURGERY_LIST = PatientListSpec(
    "surgical", "$", SURGICAL_HISTORY, "surgicalReason surgicalDate"
)
POLICY_LIST = PatientListSpec(
    "patient",
    "$.insurances",
    INSURANCES,
    "ptInsId seqNo copays endDate eligibilityStatus",
)
IMMUNIZATION_LIST = PatientListSpec(
    "immunization",
    "$",
    IMMUNIZATIONS,
    "ImmunizationId Name givenDate ImmStatus givenById DoseNumber",
)
PROBLEM_LIST = PatientListSpec(
    "problem",
    "$",
    PROBLEMS,
    "itemid itemname encounterid onsetdate wustatus problemtype notes",
)
ALLERGY_LIST = PatientListSpec(
    "allergy", "$", ALLERGIES, "rxId drug allergyDesc onsetdate status criticality"
)


def list_alignment(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    lists: Sequence[PatientListSpec] = (SURGERY_LIST, POLICY_LIST),
    as_of: date = AS_OF,
) -> DataFrame:
    """Match captured list entries to extracted entries by content and report the differences.

    Strings and integers are compared as trimmed text, and other types are treated as empty; see ``align_lists`` for
    the matching rules. A pair is 'equal' or 'changed', with the changed field names in ``differing``. An entry found
    only in the API is 'missing' and has no ``ordinal``; one found only in the extract is 'extra' and has no
    ``apiposition``. All rows except equal pairs are written to ``differences``, with the values from both sides.
    """
    resource_names = [spec.kind for spec in lists]
    if not resource_names or len(set(resource_names)) < len(resource_names):
        raise ValueError(
            f"Give one or more lists, at most one per kind of capture, not {resource_names}."
        )
    snapshot = open_snapshot(spark, source)
    payloads = stage(get_current_payloads(snapshot, *resource_names))
    captured = reduce(DataFrame.union, [spec.captured(payloads) for spec in lists])
    extracted = reduce(
        DataFrame.union, [spec.extracted(payloads, snapshot, as_of) for spec in lists]
    )
    changed_fields = F.coalesce(
        F.array_except("element.members", "row.members")["name"], F.array()
    )
    outcome_cases = [
        (F.isnull("row"), "missing"),
        (F.isnull("element"), "extra"),
        (F.size(changed_fields) > 0, "changed"),
    ]
    aligned = project(
        align_lists(captured, extracted, ["resource", "patientid"]),
        "resource patientid",
        apiposition=F.col("element.place").cast("int"),
        ordinal=F.col("row.place").cast("int"),
        outcome=case_when(outcome_cases, "equal"),
        differing=changed_fields,
        api_values=F.map_from_entries("element.members"),
        our_values=F.map_from_entries("row.members"),
    )
    output_dir = resolve_output_dir(spark, output, "list_alignment")
    entries = write_table(aligned, f"{output_dir}/entries")
    write_table(entries.filter("outcome <> 'equal'"), f"{output_dir}/differences")
    return entries.drop("api_values", "our_values")
