"""Test resource extracts, key filters and JSON documents with hand-computed cases. All patient data is synthetic."""

import json
import re
from datetime import date

import pytest

from chartloom import Snapshot, read_table
from chartloom.extracts.registry import RESOURCES
from chartloom.jobs import JOBS
from tests.awkward_data import generate_edge_case_rows
from tests.support import assert_same_records, at, read_json_lines, records, values

VISIT = {"encounterid": 1, "patientid": 7, "encdate": at("2026-06-01"), "deleteflag": 0}
PATIENT = {
    "uid": 7,
    "usertype": "patient",
    "ulname": "Example",
    "ufname": "Pat",
    "dob": "7/2/1990",
    "sex": "Female",
}


@pytest.fixture
def extract(spark, snapshot_of):
    """Return a function that computes a resource's extract from the given rows."""
    return lambda name, rows, **options: RESOURCES[name].extract(
        Snapshot.from_folder(spark, snapshot_of(**rows)), **options
    )


@pytest.fixture
def documents(spark, snapshot_of, tmp_path):
    """Return a function that runs a resource's job on the given rows and reads back the JSON documents."""

    def run_job(name: str, rows: dict, **options) -> list:
        JOBS[name](spark, snapshot_of(**rows), str(tmp_path), documents=True, **options)
        return read_json_lines(tmp_path / name / "documents")

    return run_job


def rule(**overrides) -> dict:
    times = {"starttime": at("1900-01-01 09:00"), "endtime": at("1900-01-01 09:30")}
    defaults = {
        "setid": 1,
        "userid": 5,
        "weekday": 7,
        "startdate": date(2026, 1, 1),
        "totalvisits": 2,
        "deleteflag": 0,
    }
    return defaults | times | overrides


def booking(
    encounter_id: int,
    day: int,
    status: str | None = "PEN",
    time: str = "09:00",
    **overrides,
) -> dict:
    times = {"encdate": at(f"2026-05-{day:02}"), "starttime": at(f"1900-01-01 {time}")}
    return {
        "encounterid": encounter_id,
        "doctorid": 5,
        "status": status,
        "deleteflag": 0,
        **times,
        **overrides,
    }


MAY_DATE_RANGE = {"start": date(2026, 5, 1), "end": date(2026, 5, 24)}


def test_slot_availability_from_free_to_overbooked(extract):
    bookings = [
        booking(encounter_id, day)
        for encounter_id, day in enumerate([10, 17, 17, 24, 24, 24], start=1)
    ]
    slots_df = extract(
        "slot_extract",
        {"schedule_rules": [rule(), rule()], "enc": bookings},
        **MAY_DATE_RANGE,
    )
    assert values(
        slots_df, "bookedcount remaining slotstatus encounterid nweekday size"
    ) == [
        (0, 2, "FREE", None, 0, 30),
        (1, 1, "PARTIAL", 1, 0, 30),
        (2, 0, "BOOKED", 2, 0, 30),
        (3, -1, "BOOKED", 4, 0, 30),
    ]


def test_slots_count_only_uncancelled_bookings_at_exact_start_time(extract):
    bookings = [
        booking(1, 3, "CANC"),
        booking(2, 3, "cancsms"),
        booking(3, 3, None),
        booking(4, 3, "CAN", visittype=" "),
    ]
    rows = {"schedule_rules": [rule()], "enc": [*bookings, booking(5, 3, time="09:10")]}
    assert values(
        extract("slot_extract", rows, **MAY_DATE_RANGE).filter("bookedcount > 0"),
        "bookedcount encounterid",
    ) == [(1, 4)]
    assert (
        extract("slot_extract", rows, cancelled_prefix="CAN", **MAY_DATE_RANGE)
        .filter("bookedcount > 0")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="lies after the end"):
        extract(
            "slot_extract",
            rows,
            start=MAY_DATE_RANGE["end"],
            end=MAY_DATE_RANGE["start"],
        )


def test_policy_is_inactive_when_end_date_is_past_or_blank(spark, snapshot_of):
    end_dates = [None, "2026-07-01", "2026-06-30", "", "soon"]
    policies = [
        {"id": n, "pid": 7, "insid": 1, "deleteflag": 0, "enddate": end_date}
        for n, end_date in enumerate(end_dates)
    ]
    snapshot_dir = snapshot_of(
        users=[PATIENT], insurance=[{"id": 1}], insurancedetail=policies
    )
    assert values(
        JOBS["patient_insurances"](spark, snapshot_dir), "ordinal active"
    ) == list(enumerate("AAIIA", start=1))


def test_social_history_keeps_latest_non_blank_answer_per_patient(extract):
    visits = [
        VISIT,
        {**VISIT, "encounterid": 2, "encdate": at("2026-06-20")},
        {**VISIT, "encounterid": 3, "patientid": 8},
    ]
    responses = [(1, 91, "Yes"), (1, 83, " Daily "), (2, 83, "  "), (3, 91, "No")]
    answers = [
        {"encounterid": encounter_id, "itemid": 4, "propid": prop_id, "notes": notes}
        for encounter_id, prop_id, notes in responses
    ]
    latest_df = extract("social_history_extract", {"enc": visits, "social": answers})
    assert values(latest_df, "patientid socialvalue") == [(7, "Daily"), (8, "No")]


def test_deduplicates_surgeries_but_not_hospitalizations_and_drops_orphan_rows(extract):
    duplicates = [
        {"encounterid": encounter_id, "name": "Example repair", "datetext": "4/2012"}
        for encounter_id in (1, 2, 404)
    ]
    rows = {
        "enc": [VISIT, {**VISIT, "encounterid": 2}],
        "surgicalhistory": duplicates,
        "hospitalization": duplicates,
    }
    assert values(extract("surgical_history_extract", rows), "ordinal") == [(1,)]
    assert values(extract("hospital_history_extract", rows), "ordinal") == [(1,), (2,)]


def test_patient_document_omits_missing_fields(documents):
    voice_configs = [{"id": 1, "appointments": 0}, None, {"id": 2, "appointments": 1}]
    (record,) = documents(
        "patient_extract",
        {"users": [{**PATIENT, "zip": "01234", "voiceconfig": voice_configs}]},
    )
    document = record.pop("payload")
    assert record == {"patientId": 7, "page": 1}
    assert (document["patientId"], document["birthDate"], document["zip"]) == (
        7,
        "07/02/1990",
        1234,
    )
    assert "insurances" not in document
    preferences = document["preferences"]
    assert list(preferences) == ["contacttypeoptions", "patient", "user", "voiceconfig"]
    assert preferences["contacttypeoptions"] == []
    assert (preferences["voiceconfig"]["id"], preferences["voiceconfig"]["uid"]) == (
        "2",
        "7",
    )


def test_policies_are_paginated_across_patient_documents(spark, snapshot_of):
    policies = [
        {"id": n, "pid": 7, "insid": 1, "seqno": -n, "deleteflag": 0}
        for n in range(1, 6)
    ]
    snapshot_dir = snapshot_of(
        users=[PATIENT], insurance=[{"id": 1}], insurancedetail=policies
    )
    pages = {
        row.page: json.loads(row.payload)
        for row in JOBS["patient_payloads"](spark, snapshot_dir, page_size=2).collect()
    }
    policy_ids_by_page = {
        page: [policy["ptInsId"] for policy in document.pop("insurances")]
        for page, document in pages.items()
    }
    assert policy_ids_by_page == {1: [5, 4], 2: [3, 2], 3: [1]}
    assert pages[1] == pages[2] == pages[3]
    assert values(
        JOBS["patient_extract"](spark, snapshot_dir, page_size=2), "patientid"
    ) == [(7,)]


def test_patient_document_policies_match_patient_insurances(spark, snapshot_of):
    snapshot_dir = snapshot_of(**generate_edge_case_rows(5))
    fields = "ptInsId name active copays guarantorName subscriberNumber"
    document_policies = [
        (patient_id, ordinal, *[policy.get(field) for field in fields.split()])
        for patient_id, payload in values(
            JOBS["patient_payloads"](spark, snapshot_dir), "patientid payload"
        )
        for ordinal, policy in enumerate(
            json.loads(payload).get("insurances", []), start=1
        )
    ]
    assert document_policies and document_policies == values(
        JOBS["patient_insurances"](spark, snapshot_dir), f"patientid ordinal {fields}"
    )


LAB_TABLES = {
    "enc": [VISIT],
    "users": [PATIENT],
    "labdata": [
        {
            "reportid": 9,
            "encounterid": 1,
            "itemid": 10,
            "colldate": at("1999-12-31"),
            "labresult": "Seen",
        }
    ],
    "items": [
        {"id": 10, "name": "Panel"},
        {
            "id": 11,
            "parentid": 10,
            "name": "Resulted",
            "displayindex": 2,
            "xmlpath": "/panel/a",
        },
        {"id": 12, "parentid": 10, "name": "Awaited", "displayindex": 1},
        {"id": 13, "parentid": 10, "name": "Deleted", "deleteflag": 1},
    ],
    "labdatadetail": [{"reportid": 9, "propid": 11, "propvalue": "12", "flag": "H"}],
    "labdatadetailrefrange": [{"reportid": 9, "propid": 11, "propvalue": "4-11"}],
    "assessment_lab_history": [
        {"reportid": 9, "encounterid": 1, "propid": 30, "propvalue": "X00"}
    ],
    "config": [
        {"id": 1, "name": "EnableWebPortal", "descr": "yes"},
        {"id": 2, "name": "Other"},
    ],
}


@pytest.fixture(scope="module")
def given(spark, data_dir) -> Snapshot:
    return Snapshot.from_folder(spark, str(data_dir / "sf0.001"))


PATIENT_LISTS = """
    patient document allergy immunization problem medical_history social_history family_history surgical_history
    hospital_history gyn_history ob_history"""


@pytest.mark.parametrize(
    ("name", "argument", "column"),
    [
        *[(name, "patient", "patientid") for name in PATIENT_LISTS.split()],
        *[
            (name, "encounter", "encounterid")
            for name in ("appointment", "encounter", "office_visit", "transcription")
        ],
        ("coverage", "policy", "id"),
        ("practitioner", "doctor", "id"),
        ("pharmacy", "pharmacy", "id"),
        ("slot", "doctor", "doctorid"),
        ("referral", "referral", "referralid"),
        ("document", "document", "docid"),
        ("medication", "prescription", "oldrxid"),
        ("lab_order", "encounter", "encounterid"),
        ("lab_report", "panel", "itemid"),
    ],
)
def test_key_lookup_matches_filtering_full_table(given, name, argument, column):
    resource = RESOURCES[f"{name}_extract"]
    all_rows = records(resource.table(given))
    keys = [row[column] for row in all_rows if row[column] is not None]
    most_common_key = max(sorted(keys), key=keys.count)
    expected = [row for row in all_rows if row[column] == most_common_key]
    assert_same_records(
        records(resource.table(given, **{argument: most_common_key})), expected
    )


def test_single_slot_page_matches_same_page_in_full_output(
    spark, snapshot_of, tmp_path
):
    snapshot_dir = snapshot_of(
        schedule_rules=[rule(), rule(userid=6), rule(userid=None)], enc=[booking(8, 24)]
    )
    pages = values(
        JOBS["slot_payloads"](spark, snapshot_dir, page_size=3, **MAY_DATE_RANGE),
        "doctorid page payload",
    )
    assert [(*page[:2], len(json.loads(page[2]))) for page in pages] == [
        (5, 1, 3),
        (5, 2, 1),
        (6, 1, 3),
        (6, 2, 1),
    ]
    JOBS["slot_payloads"](
        spark,
        snapshot_dir,
        str(tmp_path),
        page=2,
        page_size=3,
        doctor=5,
        **MAY_DATE_RANGE,
    )
    (slot,) = json.loads(pages[1][2])
    assert read_json_lines(tmp_path / "slot_payloads") == [
        {"doctorId": 5, "page": 2, "payload": [slot]}
    ]
    field_values = [
        slot[field]
        for field in "start encounterId totalVisit free newPt patId slotStatus".split()
    ]
    assert (
        field_values == ["2026-05-24 09:00:00", "ENC-8", 1, 0, "N", "", "PARTIAL"]
        and "facilityId" not in slot
    )
