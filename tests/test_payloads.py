"""Tests for payload ingestion, export and validation. All payloads are synthetic; some are deliberately malformed."""

import json
import os

import pytest

from chartloom import Snapshot, read_table
from chartloom.extracts.registry import RESOURCES
from chartloom.payloads.captures import payload_file_ingest, payload_ingest
from chartloom.payloads.documents import encounter_payloads, history_payloads
from chartloom.payloads.replies import request_replies
from chartloom.payloads.structure import payload_flatten
from chartloom.quality.audits import orphan_audit
from chartloom.quality.document_diff import (
    CAPTURED_RESOURCES,
    reconcile,
    reconcile_all_resources,
)
from chartloom.quality.field_checks import catalog_check_all_fields, catalog_violations
from chartloom.quality.field_rules import ALL_RULES, rules_from_json
from chartloom.quality.reconciliation import coverage_reconciliation
from tests.awkward_data import generate_edge_case_rows
from tests.support import make_payload_row, read_json_lines, create_df, values


def test_invalid_captures_are_quarantined_once_and_never_overwrite_valid_capture(
    spark, snapshot_of, tmp_path
):
    payloads = ['{"a": 1}', " ", '{"a": 1', "[]", '{"error": "made up"}']
    captures = [
        *(
            make_payload_row(capture_id, payload)
            for capture_id, payload in enumerate(payloads)
        ),
        make_payload_row(5, "{}", record=None),
    ]
    input_dir = snapshot_of(api_payloads=captures * 2)
    for _ in range(2):
        summary_df = payload_ingest(spark, input_dir, str(tmp_path))
    assert values(summary_df, "recordid captures rejected captureid payload") == [
        (7, 5, 4, 0, '{"a": 1}')
    ]
    assert values(
        read_table(spark, f"{tmp_path}/payload_ingest/current"), "captureid"
    ) == [(0,)]
    quarantined_rows = values(
        read_table(spark, f"{tmp_path}/payload_ingest/quarantine"), "captureid reason"
    )
    assert quarantined_rows == [
        (1, "empty"),
        (2, "not_json"),
        (3, "wrong_shape"),
        (4, "error_reply"),
        (5, "no_record"),
    ]


def test_file_ingest_behaves_like_table_ingest(spark, tmp_path):
    files = {
        "patient/7-a.json": '{\n  "v": 1\n}',
        "patient/7-b.json": '{\n  "v": 2\n}\n',
        "coverage/4.json": "<html>",
    }
    files["medication/5 copy.json"] = ""
    for mtime_offset, (name, text) in enumerate(files.items()):
        path = tmp_path / "saved" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (1_780_000_000 + mtime_offset,) * 2)
    summary_df = payload_file_ingest(
        spark, str(tmp_path / "saved"), str(tmp_path / "out")
    )
    assert values(summary_df, "resource recordid captures rejected payload") == [
        ("coverage", 4, 1, 1, None),
        ("medication", 5, 1, 1, None),
        ("patient", 7, 2, 0, files["patient/7-b.json"]),
    ]


def test_json_lines_output_round_trips_special_characters(spark, snapshot_of, tmp_path):
    text = 'Line one\r\nsaid "payload": {é 😀}   \\'
    visit = {"encounterid": -1, "patientid": 7, "generalnotes": text}
    input_dir = snapshot_of(
        enc=[visit],
        surgicalhistory=[{"encounterid": -1, "name": name} for name in (text, "Z")],
    )
    surgeries = [{"surgicalReason": name, "surgicalDate": ""} for name in (text, "Z")]
    ((resource, patient_id, payload),) = history_payloads(
        spark, input_dir, str(tmp_path)
    ).collect()
    assert (resource, patient_id, json.loads(payload)) == ("surgical", 7, surgeries)
    assert read_json_lines(tmp_path / "history_payloads" / "surgical") == [
        {"patientId": 7, "payload": surgeries}
    ]
    pages = values(history_payloads(spark, input_dir, page_size=1), "page payload")
    assert [(page, json.loads(payload)) for page, payload in pages] == [
        (1, surgeries[:1]),
        (2, surgeries[1:]),
    ]
    assert values(
        encounter_payloads(spark, input_dir, str(tmp_path)), "encounterid"
    ) == [(-1,)]
    assert (
        read_json_lines(tmp_path / "encounter_payloads")[0]["responseSummary"]["notes"]
        == text
    )


def test_differences_are_written_with_both_values(spark, snapshot_of, tmp_path):
    captured_payload = {
        "InsuranceDetail": {
            "id": 4,
            "coPay": 20.75,
            "copayType": "%",
            "seqNo": None,
            "cardScanned": True,
        }
    }
    policy = {"id": 4, "copays": "20.75", "copaytype": "$", "seqno": 1}
    input_dir = snapshot_of(
        insurancedetail=[policy],
        api_payloads=[make_payload_row(1, captured_payload, "coverage", 4)],
    )
    coverage_reconciliation(spark, input_dir, str(tmp_path))
    differences_df = read_table(
        spark, f"{tmp_path}/coverage_reconciliation/differences"
    )
    assert values(differences_df, "field outcome our_value their_value") == [
        ("cardScanned", "missing", None, "true"),
        ("coPay", "type_mismatch", "20", "20.75"),
        ("copayType", "value_mismatch", "$", "%"),
        ("seqNo", "extra", "1", None),
    ]


def test_reconcile_matches_array_elements_by_key(spark):
    def make_document_df(body: dict):
        return create_df(
            spark,
            "resource string, recordid bigint, payload string",
            [("patient", 7, json.dumps(body))],
        )

    generated = {
        "zip": 1234,
        "city": "A",
        "insurances": [{"ptInsId": 1, "seqNo": 1}, {"ptInsId": 2, "seqNo": 2}],
    }
    captured = {
        "zip": "01234",
        "city": None,
        "new": {"x": 1},
        "insurances": [{"ptInsId": 2, "seqNo": 3}],
    }
    assert values(
        reconcile(make_document_df(generated), make_document_df(captured)),
        "jsonpath outcome",
    ) == [
        ("$.city", "extra"),
        ("$.insurances[].ptInsId", "extra"),
        ("$.insurances[].ptInsId", "match"),
        ("$.insurances[].seqNo", "extra"),
        ("$.insurances[].seqNo", "value_mismatch"),
        ("$.new.x", "missing"),
        ("$.zip", "type_mismatch"),
    ]


def test_reconcile_matches_duplicate_elements_one_to_one(spark):
    def make_surgical_df(*sides: str):
        entries = [{"surgicalReason": "Example repair", "side": side} for side in sides]
        return create_df(
            spark,
            "resource string, recordid bigint, payload string",
            [("surgical", 7, json.dumps(entries))],
        )

    comparison_df = reconcile(
        make_surgical_df("right", "upper"), make_surgical_df("left", "right", "right")
    )
    assert values(comparison_df, "jsonpath outcome") == [
        ("$[].side", "match"),
        ("$[].side", "missing"),
        ("$[].side", "value_mismatch"),
        ("$[].surgicalReason", "match"),
        ("$[].surgicalReason", "match"),
        ("$[].surgicalReason", "missing"),
    ]


def test_reconciles_paginated_patients_and_other_resources(spark, snapshot_of):
    captures = [
        make_payload_row(
            1,
            {
                "firstName": "Pat",
                "insurances": [{"ptInsId": 3}, {"ptInsId": 1}, {"ptInsId": 9}],
            },
        ),
        make_payload_row(2, {"encounterId": "1"}, "encounter", 1),
        make_payload_row(3, {"medName": "Otherol"}, "medication", 20),
        make_payload_row(4, {"LabDataJSON": {"encounterId": 1}}, "lab_report", 30),
        make_payload_row(5, [{"drug": "B"}, {"drug": "A"}], "allergy"),
    ]
    input_dir = snapshot_of(
        users=[{"uid": 7, "usertype": "patient", "ufname": "Pat"}],
        insurance=[{"id": 1}],
        insurancedetail=[
            {"id": policy_id, "pid": 7, "insid": 1, "deleteflag": 0}
            for policy_id in (1, 2, 3)
        ],
        enc=[{"encounterid": 1, "patientid": 7}],
        oldrxmain=[{"oldrxid": 20, "medicinename": "Examplol"}],
        labdata=[{"reportid": 30, "encounterid": 1}],
        allergies=[{"patientid": 7, "name": name} for name in "AB"],
        api_payloads=captures,
    )
    match_rates_df = reconcile_all_resources(spark, input_dir, page_size=1)
    captured_paths_df = match_rates_df.filter(
        "matches + value_mismatches + type_mismatches + missing > 0 OR jsonpath = '$.page'"
    )
    assert values(
        captured_paths_df,
        "resource jsonpath matches value_mismatches type_mismatches missing extra",
    ) == [
        ("allergy", "$[].drug", 2, 0, 0, 0, 0),
        ("encounter", "$.encounterId", 1, 0, 0, 0, 0),
        ("lab_report", "$.LabDataJSON.encounterId", 0, 0, 1, 0, 0),
        ("medication", "$.medName", 0, 1, 0, 0, 0),
        ("patient", "$.firstName", 1, 0, 0, 0, 0),
        ("patient", "$.insurances[].ptInsId", 2, 0, 0, 1, 1),
    ]


def test_flatten_preserves_numeric_type_and_precision(spark, snapshot_of):
    expected = {
        "1e400": ("number", "1" + "0" * 400),
        "1e-400": ("number", "0." + "0" * 399 + "1"),
        "9007199254740993e0": ("number", "9007199254740993"),
        "-" + "1234567890" * 4: ("integer", "-" + "1234567890" * 4),
        "12345678901234567890123.0": ("number", "12345678901234567890123"),
        "-0.0250E+2": ("number", "-2.5"),
        '"a \\" 1e5"': ("string", 'a " 1e5'),
        "20": ("integer", "20"),
    }
    leaves_df = payload_flatten(
        spark,
        snapshot_of(
            api_payloads=[make_payload_row(1, f"[{', '.join(expected)}]", "surgical")]
        ),
    )
    assert [
        leaf[1:] for leaf in values(leaves_df, "jsonpath jsontype leafvalue")
    ] == list(expected.values())


def test_catalog_check_flags_non_integer_chart_numbers_and_missing_required_fields(
    spark, snapshot_of
):
    users = [
        {"uid": uid, "usertype": "patient", "controlno": chart_number}
        for uid, chart_number in enumerate(["12", "012", "A7", None])
    ]
    input_dir = snapshot_of(
        users=users, enc=[{"encounterid": uid, "patientid": uid} for uid in range(4)]
    )
    rules = [
        rule
        for rule in ALL_RULES
        if rule.path in ("$.encdata.ControlNo", "$.encdata.date", "$.encdata.Dx")
    ]
    assert values(
        catalog_check_all_fields(spark, input_dir, rules),
        "path absent wrong_type valid passes",
    ) == [
        ("$.encdata.ControlNo", 1, 2, 1, False),
        ("$.encdata.Dx", 4, 0, 0, True),
        ("$.encdata.date", 4, 0, 0, False),
    ]


def test_round_tripped_documents_reconcile_and_get_same_validation_results(
    spark, snapshot_of, tmp_path
):
    rows = generate_edge_case_rows(3)
    snapshot = Snapshot.from_folder(spark, snapshot_of(**rows))
    exported_documents = [
        (payload, name, record_id)
        for name, resource in CAPTURED_RESOURCES.items()
        for record_id, _, payload in resource.documents(
            resource.table(snapshot)
        ).collect()
    ]
    input_dir = snapshot_of(
        **rows
        | {
            "api_payloads": [
                make_payload_row(capture_id, *document)
                for capture_id, document in enumerate(exported_documents)
            ]
        }
    )
    match_rates_df = reconcile_all_resources(
        spark, input_dir, str(tmp_path), page_size=3
    )
    assert values(
        match_rates_df.select("resource", "match_rate").distinct(),
        "resource match_rate",
    ) == [(name, 1.0) for name in sorted(CAPTURED_RESOURCES)]
    assert read_table(
        spark, f"{tmp_path}/reconcile_all_resources/records"
    ).count() == len(exported_documents)

    rules = [rule for rule in ALL_RULES if rule.resource in ("appointment", "coverage")]
    report_columns = "resource absent wrong_type blank bad_value sentinel valid"
    capture_report_df = catalog_violations(spark, input_dir, rules=rules)
    assert values(
        catalog_check_all_fields(spark, input_dir, rules), report_columns
    ) == values(capture_report_df, report_columns)


def test_every_catalog_field_exists_in_document_schema(spark, snapshot_of):
    snapshot = Snapshot.from_folder(spark, snapshot_of())
    for name in {rule.resource for rule in ALL_RULES}:
        resource = RESOURCES[f"{name}_extract"]
        paths = [
            rule.path.replace("$", "document").replace("[]", "")
            for rule in ALL_RULES
            if rule.resource == name
        ]
        documents_df = resource.table(snapshot).select(
            resource.documents.body().alias("document")
        )
        assert len(documents_df.select(*paths).columns) == len(paths)


def test_fields_in_arrays_are_validated_once_per_element(spark, snapshot_of):
    start_dates = ["2026-01-31", "1900-01-01", "1/31/2026", "2026-02-30", None]
    policies = [
        {"id": i, "pid": 7, "insid": 1, "deleteflag": 0, "startdate": start_date}
        for i, start_date in enumerate(start_dates)
    ]
    users = [{"uid": patient_id, "usertype": "patient"} for patient_id in (7, 8)]
    input_dir = snapshot_of(
        users=users, insurance=[{"id": 1}], insurancedetail=policies
    )
    rules = [rule for rule in ALL_RULES if rule.field in ("stDate", "insurances")]
    report_df = catalog_check_all_fields(spark, input_dir, rules)
    assert values(report_df, "path absent blank bad_value sentinel valid passes") == [
        ("$.insurances", 1, 0, 0, 0, 1, True),
        ("$.insurances[].stDate", 0, 1, 2, 1, 1, False),
    ]


def test_rules_load_from_json_and_violations_are_written_with_capture_id(
    spark, snapshot_of, tmp_path
):
    rules = rules_from_json(
        json.dumps(
            [
                {
                    "resource": "patient",
                    "parent": "$.a",
                    "field": "b",
                    "codes": ["it's \\"],
                }
            ]
        )
    )
    captures = [
        make_payload_row(i, {"a": {"b": value}}, record=i)
        for i, value in enumerate(["it's \\", "x", 5])
    ]
    report_df = catalog_violations(
        spark, snapshot_of(api_payloads=captures), str(tmp_path), rules
    )
    assert values(report_df, "field wrong_type bad_value valid") == [("b", 1, 1, 1)]
    violations_df = read_table(spark, f"{tmp_path}/catalog_violations/violations")
    assert values(violations_df, "captureid value verdict") == [
        (1, "x", "bad_value"),
        (2, "5", "wrong_type"),
    ]
    with pytest.raises(ValueError, match="Unknown format"):
        rules_from_json(
            '[{"resource": "patient", "parent": "$", "field": "a", "format": "roman"}]'
        )


def test_orphan_records_are_written_with_reason(spark, snapshot_of, tmp_path):
    orders = [
        {"reportid": report_id, "encounterid": encounter_id}
        for report_id, encounter_id in enumerate([0, 1, 2, 404])
    ]
    input_dir = snapshot_of(
        labdata=orders, enc=[{"encounterid": 1}, {"encounterid": 2, "deleteflag": 1}]
    )
    orphan_audit(spark, input_dir, str(tmp_path))
    orphans_df = read_table(spark, f"{tmp_path}/orphan_audit/orphans")
    assert values(orphans_df, "childid parent reason") == [
        (2, "enc", "deleted"),
        (3, "enc", "missing"),
    ]
