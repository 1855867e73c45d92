"""Find the extract records that a batch of source changes may affect.

Each record's dependencies are declared as a tree: an encounter depends on its tickets, and a ticket on its pharmacy.
Changes propagate up the tree through semi-joins, starting from both the old and the new values of each row.

Only the post-batch snapshot is needed. Among the changed rows that a record depended on or now depends on, consider
the one closest to the root: the rows between it and the root are unchanged, so that join path still exists.

A patient's list is treated as one record, because a new entry renumbers the others and may supersede an older
duplicate.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartloom.extracts.labs import LAB_SETTINGS
from chartloom.extracts.patients import PROVIDER_ROLES
from chartloom.extracts.people import STAFF_COLUMNS
from chartloom.functions.columns import col
from chartloom.functions.numbers import null_to_zero, text_number
from chartloom.functions.records import first_nonzero_id
from chartloom.functions.text import match_key, matches
from chartloom.operators.joins import (
    JoinKey,
    get_key_columns,
    collect_keys,
    filter_by_keys,
    filter_by_any_key,
)
from chartloom.operators.key_sets import KeySet
from chartloom.sources.changes import CHANGE_COLUMN, ChangeBatch, compute_net_change
from chartloom.sources.schemas import TABLE_BY_SOURCE
from chartloom.sources.snapshot import Snapshot


@dataclass(frozen=True)
class Reads:
    """A dependency on the rows of ``source`` whose ``key`` matches any of the parent's foreign keys in ``by``.

    ``then`` lists the child dependencies. If ``columns`` is set, changes to other columns are ignored.
    """

    source: str
    key: JoinKey
    by: Sequence[JoinKey] = ()
    then: Sequence["Reads"] = ()
    columns: Sequence[str] = ()

    def sources_below(self) -> set[str]:
        """Return the sources read by this node's descendants."""
        return set().union(
            *[{child.source, *child.sources_below()} for child in self.then]
        )

    def tables(self) -> set[str]:
        """Return the tables read by this node and its descendants."""
        return {
            TABLE_BY_SOURCE.get(source, source)
            for source in (self.source, *self.sources_below())
        }

    def reached(self, snapshot: Snapshot, batch: ChangeBatch) -> DataFrame | None:
        """Return the keys that ``batch`` may affect, including duplicates, or None if there are none."""
        key_dfs = list(self._reached(snapshot, batch))
        return reduce(DataFrame.union, key_dfs) if key_dfs else None

    def _reached(self, snapshot: Snapshot, batch: ChangeBatch) -> Iterator[DataFrame]:
        if (changed_rows := batch.rows_of(self.source)) is not None:
            yield self._own_keys(snapshot, changed_rows)
        id_filters = []
        for child in self.then:
            if (keys := child.reached(snapshot, batch)) is None:
                continue
            if len(keys.columns) == 1 and isinstance(
                keys.schema[0].dataType, IntegralType
            ):
                id_filters += [(foreign_key, keys) for foreign_key in child.by]
            else:
                keys = collect_keys(keys) if len(keys.columns) == 1 else KeySet(keys)
                yield from (
                    self._keys_of(
                        filter_by_keys(snapshot[self.source], foreign_key, keys)
                    )
                    for foreign_key in child.by
                )
        if id_filters:
            yield self._keys_of(filter_by_any_key(snapshot[self.source], id_filters))

    def _own_keys(self, snapshot: Snapshot, changed_rows: DataFrame) -> DataFrame:
        return self._keys_of(
            compute_net_change(changed_rows, *self.columns)
            if self.columns
            else changed_rows
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                col(column).alias(f"key{index}")
                for index, column in enumerate(get_key_columns(self.key))
            ]
        )


class SiblingDependency(Reads):
    """A dependency between prescriptions with the same order number, which only expose whether the number is shared.

    An order number therefore counts as affected only if it has, or had, at most one prescription. Otherwise the
    blank number, a hot key shared by many prescriptions, would pull all of them into nearly every refresh.
    """

    def _own_keys(self, snapshot: Snapshot, changed_rows: DataFrame) -> DataFrame:
        order_number = col(self.key).alias("number")
        net_changes = compute_net_change(changed_rows, order_number)
        counts = (
            snapshot.prescriptions_numbered(collect_keys(net_changes.select("number")))
            .groupBy(order_number)
            .count()
        )
        min_count = F.least(
            null_to_zero("count"), null_to_zero("count") - F.col(CHANGE_COLUMN)
        )
        return (
            net_changes.join(counts, "number", "left")
            .filter(min_count <= 1)
            .select("number")
        )


def _encounter_keyed_reads(source: str, *children: Reads) -> Reads:
    return Reads(source, "encounterid", ["encounterid"], children)


def _user_lookup(*foreign_keys: str) -> Reads:
    return Reads("users", "uid", foreign_keys)


def _staff_lookup(*foreign_keys: str) -> Reads:
    return Reads("users", "uid", foreign_keys, columns=STAFF_COLUMNS)


def _entry(lookup_table: str, *foreign_keys: JoinKey) -> Reads:
    return Reads(lookup_table, "id", foreign_keys)


def _encounter_lookup(columns: str, *children: Reads) -> Reads:
    return Reads(
        "enc",
        "encounterid",
        ["encounterid"],
        children,
        ["encounterid", *columns.split()],
    )


_ITEM_LOOKUP = _entry("items", "itemid")


def _encounter_reads() -> Reads:
    return _encounter_keyed_reads(
        "enc",
        _user_lookup("patientid"),
        Reads("insurancedetail", "pid", ["patientid"], [_entry("insurance", "insid")]),
        _staff_lookup("doctorid"),
        _entry("edi_facilities", "facilityid"),
        _encounter_keyed_reads(
            "telenc", _staff_lookup("userid"), _entry("pharmacy", "pmcid")
        ),
    )


def _office_visit_reads() -> Reads:
    return _encounter_keyed_reads(
        "enc",
        _user_lookup("patientid"),
        _staff_lookup("doctorid"),
        _entry("insurance", "claiminsid"),
        _entry("edi_facilities", "facilityid"),
        _entry("visitcodes", "enctype"),
        _encounter_keyed_reads("encstatushistory"),
    )


def _medication_reads() -> Reads:
    encounter_item_key = ["encounterid", "itemid"]
    name_key = match_key("name")
    order_number_key = match_key("rxorderno")
    diagnosis = _encounter_keyed_reads(
        "diagnosis",
        Reads("edi_dfr_cptdiagnosismap", encounter_item_key, [encounter_item_key]),
        Reads("items", "id", ["itemid"], [Reads("mcmp_dxcode", name_key, [name_key])]),
        _entry("mcmp_dxcode", "itemid"),
    )
    dependencies = [
        SiblingDependency("oldrxmain", order_number_key, [order_number_key]),
        Reads(
            "assessment_rx_history", "oldrxid", ["oldrxid"], [_staff_lookup("doctorid")]
        ),
        Reads(
            "oldrxdetail",
            "oldrxid",
            ["oldrxid"],
            [_entry("definition", "propid", text_number("propvalue"))],
        ),
        _encounter_lookup(
            "patientid doctorid encdate starttime timetext", _staff_lookup("doctorid")
        ),
        Reads("rxhub_scriptlog", encounter_item_key, [encounter_item_key]),
        _staff_lookup("documenteduserid", "preparedbyid"),
        _entry("pharmacy", "pharmacyid"),
        _ITEM_LOOKUP,
        diagnosis,
    ]
    return Reads("oldrxmain", "oldrxid", then=dependencies)


def _lab_reads(*results: str) -> Reads:
    order_key = ["reportid", "encounterid"]
    dependencies = [
        _encounter_lookup(
            "patientid encdate enctype enclock deleteflag", _user_lookup("patientid")
        ),
        _staff_lookup("assignedtoid"),
        _ITEM_LOOKUP,
        Reads("items", "parentid", ["itemid"]),
        _entry("edi_facilities", "tolabid"),
        Reads("bodysites", match_key("code"), [match_key("bodysitecode")]),
        Reads(
            "assessment_lab_history",
            order_key,
            [order_key],
            [_entry("items", "propid")],
        ),
        # Every order includes the lab settings, so they share a constant join key. Other settings get a null key.
        Reads("config", F.when(matches("name", *LAB_SETTINGS), 1), [F.lit(1)]),
        *[Reads(source, "reportid", ["reportid"]) for source in results],
    ]
    return Reads("labdata", "reportid", then=dependencies)


def _patient_reads() -> Reads:
    provider_columns = list(PROVIDER_ROLES.values())
    carrier = Reads(
        "insurance", "id", ["insid"], [_entry("slidingscalesetup", "feeschedid")]
    )
    dependencies = [
        _user_lookup("grid", *provider_columns),
        Reads("users", first_nonzero_id("updid"), provider_columns),
        Reads("insurancedetail", "pid", ["uid"], [carrier, _user_lookup("grid")]),
    ]
    return Reads("users", "uid", then=dependencies)


def _referral_reads() -> Reads:
    dependencies = [
        _user_lookup("patientid"),
        _staff_lookup("reffrom", "refto"),
        _entry("edi_facilities", "fromfacility", "tofacility"),
        _entry("edi_speciality", "speciality"),
        _entry("insurance", "insid"),
        Reads("referralstatus", match_key("name"), [match_key("status")]),
    ]
    return Reads("referral", "id", then=dependencies)


def _transcription_reads() -> Reads:
    encounter = _encounter_lookup(
        "patientid doctorid encdate starttime deleteflag",
        _user_lookup("patientid"),
        _staff_lookup("doctorid"),
    )
    return Reads(
        "transcriptions", "id", then=[encounter, _staff_lookup("userid", "reviewerid")]
    )


def _document_reads() -> Reads:
    """Build the document dependency tree. A patient's other documents affect only a document's ordinal."""
    siblings = Reads(
        "document",
        "patientid",
        ["patientid"],
        columns=["patientid", "id", "logdate", "deleteflag"],
    )
    return Reads(
        "document",
        "id",
        then=[
            siblings,
            _user_lookup("patientid"),
            _entry("documentfolders", "doc_type"),
        ],
    )


def _patient_keyed_reads(source: str, *children: Reads) -> Reads:
    return Reads(source, "patientid", then=children)


def _history(*children: Reads) -> Reads:
    """Build a history dependency tree rooted at the encounters, so a reassigned encounter affects both patients."""
    return Reads(
        "enc",
        "patientid",
        then=children,
        columns=["encounterid", "patientid", "encdate", "deleteflag"],
    )


# Dependency tree factory for each extract that supports incremental refresh.
EXTRACT_DEPENDENCIES: Mapping[str, Callable[[], Reads]] = {
    "encounter_extract": _encounter_reads,
    "office_visit_extract": _office_visit_reads,
    "appointment_extract": lambda: _encounter_keyed_reads(
        "enc", _user_lookup("patientid"), _entry("edi_facilities", "facilityid")
    ),
    "medication_extract": _medication_reads,
    "lab_order_extract": _lab_reads,
    "lab_report_extract": lambda: _lab_reads("labdatadetail", "labdatadetailrefrange"),
    "patient_extract": _patient_reads,
    "referral_extract": _referral_reads,
    "transcription_extract": _transcription_reads,
    "document_extract": _document_reads,
    "coverage_extract": lambda: Reads("insurancedetail", "id"),
    "practitioner_extract": lambda: Reads("users", "uid"),
    "pharmacy_extract": lambda: Reads("pharmacy", "id"),
    "allergy_extract": lambda: _patient_keyed_reads(
        "allergies",
        _entry("allergytypes", "allergytype"),
        _entry("allergycriticality", "criticality"),
    ),
    "immunization_extract": lambda: _patient_keyed_reads("immunizations", _ITEM_LOOKUP),
    "problem_extract": lambda: _patient_keyed_reads(
        "problemlist", _ITEM_LOOKUP, _staff_lookup("userid")
    ),
    "medical_history_extract": lambda: _patient_keyed_reads(
        "problemlist", _ITEM_LOOKUP
    ),
    "social_history_extract": lambda: _history(
        _encounter_keyed_reads("social", _ITEM_LOOKUP)
    ),
    "family_history_extract": lambda: _history(
        _encounter_keyed_reads("familydata"),
        _encounter_keyed_reads("family", _ITEM_LOOKUP),
    ),
    "surgical_history_extract": lambda: _history(
        _encounter_keyed_reads("surgicalhistory")
    ),
    "hospital_history_extract": lambda: _history(
        _encounter_keyed_reads("hospitalization")
    ),
    "gyn_history_extract": lambda: _history(
        _encounter_keyed_reads("gynhistory", _ITEM_LOOKUP)
    ),
    "ob_history_extract": lambda: _history(
        _encounter_keyed_reads(
            "obhistory", _ITEM_LOOKUP, _entry("obhistoryids", "itemid")
        )
    ),
}


def get_source_tables(extracts: Iterable[str]) -> set[str]:
    """Return the tables and sources read by any of the given extracts."""
    roots = [EXTRACT_DEPENDENCIES[name]() for name in extracts]
    return set().union(*[{root.source, *root.sources_below()} for root in roots])


def find_affected_records(
    extract: str, snapshot: Snapshot, batch: ChangeBatch
) -> DataFrame:
    """Return each ``recordid`` of an extract that may have been inserted, updated or deleted.

    ``snapshot`` must be the post-batch snapshot.
    """
    keys = EXTRACT_DEPENDENCIES[extract]().reached(snapshot, batch)
    return (
        (snapshot.spark.range(0) if keys is None else keys)
        .toDF("recordid")
        .dropna()
        .distinct()
    )
