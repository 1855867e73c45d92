"""Test JSON that exceeds Spark's parser limits, using Python's parser as the reference.

All inputs are synthetic, and the malformed ones are intentional.
"""

import json
import random
from collections import Counter
from functools import partial

import pytest

from chartloom import read_table
from chartloom.concurrency import run_concurrently
from chartloom.functions.json_tokens import truncate_json, top_level_keys
from chartloom.jobs import JOBS
from chartloom.operators.json_tree import (
    by_position,
    json_leaves,
    json_paths,
    no_position,
)
from chartloom.payloads.captures import payload_ingest
from chartloom.payloads.structure import payload_field_catalog, payload_flatten
from chartloom.quality.reconciliation import patient_match_rates
from chartloom.streaming.boards import stream_capture_health
from tests.support import make_payload_row, create_df, values, write_snapshot

FIELD_NAMES = ["a", "b", "", "error", "x:", "é", "🙂", 'q"\\', "[1]", "two\nlines"]
SCALARS = [
    *FIELD_NAMES,
    0,
    -7,
    2.5,
    1e21,
    10**30,
    True,
    False,
    None,
    "{",
    ",",
    " ",
    " ",
]

ERROR_PAGE = "<html><style>p{}</style>502 " + "-" * 1000 + "</html>"
DEPTH = 20_000
LONG_TEXT = "x\n🙂" * 100_000 + "y" * 20_000_000
LONG_NAME = "n" * 60_000
LONG_NUMBER = "7" * 1500
OVER_PARSER_LIMITS = [
    '"a":' + '[{"b":' * (DEPTH // 2) + "1" + "}]" * (DEPTH // 2),
    f'"a": {json.dumps(LONG_TEXT)}',
    f'"{LONG_NAME}" : [[], {{"error": null}}]',
    f'"a": {LONG_NUMBER}',
]


def made_up(rng: random.Random, depth: int = 4) -> object:
    kind = rng.choice(["scalar", "array", "object"] if depth else ["scalar"])
    size = rng.randrange(4)
    if kind == "array":
        return [made_up(rng, depth - 1) for _ in range(size)]
    if kind == "object":
        return {name: made_up(rng, depth - 1) for name in rng.sample(FIELD_NAMES, size)}
    return rng.choice(SCALARS)


def generate_valid_json(count: int) -> list[str]:
    rng = random.Random(0)
    dump_options = [
        {},
        {"indent": "\t"},
        {"ensure_ascii": False, "separators": (",", " :\r")},
    ]
    return [json.dumps(made_up(rng), **rng.choice(dump_options)) for _ in range(count)]


def corrupt_json(text: str, rng: random.Random) -> str:
    offset = rng.randrange(len(text) + 1)
    fragment = rng.choice([*'[]{},:"\\01.e- \t\x0c', "", '"a":1,', "][", "null"])
    return text[:offset] + fragment + text[offset + rng.randrange(3) :]


def reference_field_names(text: str) -> list[str] | None:
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    try:
        value = json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return (
        [name.encode(errors="replace").decode() for name in value]
        if isinstance(value, dict)
        else []
    )


def test_tokenizer_matches_strict_reference_parser(spark):
    rng, texts = random.Random(1), generate_valid_json(400)
    texts += [corrupt_json(text, rng) for text in texts * 15]
    texts += [
        "",
        " ",
        "][",
        "]][[",
        "[}",
        "{]",
        "[] []",
        "[][]",
        "1 2",
        "01",
        "NaN",
        "[1,]",
        '{"a"}',
        '["a":1]',
    ]
    texts += [
        '{"a":1,"\\u0061":2}',
        '[{"a":1},{"a":1}]',
        '{"a":{"a":1},"b":{"a":1,"a":2}}',
        ERROR_PAGE,
        "﻿{}",
    ]
    actual_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", top_level_keys("text")
    )
    expected = {text: reference_field_names(text) for text in texts}
    assert dict(actual_df.collect()) == expected
    assert (
        500 < sum(names is not None for names in expected.values()) < len(expected) / 2
    )


def test_parser_and_tokenizer_flatten_identically(spark, monkeypatch):
    rows = [
        (index // 2 or None, text)
        for index, text in enumerate(generate_valid_json(200))
    ]
    df = create_df(spark, "id int, text string", rows * 2)

    def collect_flattened() -> list[Counter]:
        leaf_dfs = [
            json_leaves(df, ["id"], "text", label)
            for label in (by_position, no_position)
        ]
        return [
            Counter(result_df.collect())
            for result_df in (*leaf_dfs, json_paths(df, ["id"], "text"))
        ]

    parser_results = collect_flattened()
    monkeypatch.setattr("chartloom.operators.json_tree._EXPLODED_LEVELS", -1)
    assert collect_flattened() == parser_results


def test_truncate_json_preserves_values_within_parser_limits(spark):
    df = create_df(spark, "text string", [(text,) for text in generate_valid_json(200)])
    for text, truncated in df.select("text", truncate_json("text")).collect():
        assert json.loads(truncated) == json.loads(text)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a snapshot in which patients 0 to 3 each have a valid capture that exceeds a parser limit.

    Patient 0 also has newer, invalid captures.
    """
    valid_payloads = [
        f'{{{member}, "firstName": "Pat"}}' for member in OVER_PARSER_LIMITS
    ]
    nested = valid_payloads[0]
    invalid_payloads = [
        ERROR_PAGE,
        nested[:-1],
        nested + "}",
        nested.replace("1}", "1]"),
        nested.replace("1}", '1,"b":2}'),
    ]
    invalid_payloads += [nested.replace("firstName", "\\u0065rror"), f"[{nested}]"]
    captures = [
        make_payload_row(record_id, text, record=record_id)
        for record_id, text in enumerate(valid_payloads)
    ]
    captures += [
        make_payload_row(capture_id, text, record=0)
        for capture_id, text in enumerate(invalid_payloads, 10)
    ]
    users = [{"uid": uid, "usertype": "patient", "ufname": "Pat"} for uid in range(4)]
    return write_snapshot(
        tmp_path_factory.mktemp("snapshot"), {"api_payloads": captures, "users": users}
    )


def test_ingest_accepts_oversized_json_and_quarantines_invalid_payloads(
    spark, folder, tmp_path
):
    summary_df = payload_ingest(spark, folder, str(tmp_path))
    assert values(summary_df, "recordid rejected captureid") == [
        (0, 7, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
    ]
    quarantine_df = read_table(spark, f"{tmp_path}/payload_ingest/quarantine")
    assert values(quarantine_df, "captureid reason") == [
        *enumerate(["not_json"] * 5 + ["error_reply", "wrong_shape"], 10)
    ]


def test_stream_counts_oversized_captures_once_across_restarts(spark, folder, tmp_path):
    for _ in range(2):
        assert values(
            stream_capture_health(spark, folder, str(tmp_path)), "captures sound broken"
        ) == [(11, 4, 7)]


def test_flatten_preserves_leaves_of_oversized_captures(spark, folder):
    leaves_df = payload_flatten(spark, folder).filter("jsonpath <> '$.firstName'")
    assert sorted(tuple(leaf[1:]) for leaf in leaves_df.collect()) == [
        (0, "$.a" + "[0].b" * (DEPTH // 2), "integer", "1"),
        (1, "$.a", "string", LONG_TEXT),
        (2, f"$.{LONG_NAME}[0]", "array", None),
        (2, f"$.{LONG_NAME}[1].error", "null", None),
        (3, "$.a", "integer", LONG_NUMBER),
    ]


def test_match_rates_compare_other_fields_of_oversized_captures(spark, folder):
    assert values(
        patient_match_rates(spark, folder).filter("field = 'firstName'"),
        "matches match_rate",
    ) == [(4, 1.0)]


def test_field_catalog_includes_every_level_of_deeply_nested_capture(
    spark, snapshot_of
):
    captures = [
        make_payload_row(1, "[" * 1100 + "]" * 1100, "surgical", 1),
        make_payload_row(2, "[7]", "surgical", 2),
    ]
    catalog_df = payload_field_catalog(spark, snapshot_of(api_payloads=captures))
    expected_arrays = [("array", "$" + "[]" * depth, 0.5) for depth in range(1, 1100)]
    assert values(catalog_df, "jsontype jsonpath share") == [
        *expected_arrays,
        ("integer", "$[]", 0.5),
    ]


def test_jobs_succeed_when_extracted_field_exceeds_parser_limits(spark, snapshot_of):
    oversized_values = [
        "[" * 1100 + "]" * 1100,
        LONG_NUMBER,
        f"-{LONG_NUMBER}.5e7",
        f'{{"{LONG_NAME}": 1}}',
    ]
    templates = {
        "patient": '{"zip": ODD, "ethnicity": ODD, "needsTranslator": ODD, "insurances": [{"ptInsId": ODD}]}',
        "coverage": '{"InsuranceDetail": {"coPay": ODD, "seqNo": ODD, "startDate": ODD}}',
        "appointment": '{"encdata": {"date": ODD, "ClaimReq": ODD}}',
        "surgical": '[{"surgicalReason": ODD}, ODD]',
    }
    payloads = [
        (text, resource, record_id)
        for resource, template in templates.items()
        for record_id, value in enumerate(oversized_values)
        for text in (template.replace("ODD", value), ERROR_PAGE)
    ]
    snapshot_dir = snapshot_of(
        api_payloads=[
            make_payload_row(capture_id, *payload)
            for capture_id, payload in enumerate(payloads)
        ],
        users=[{"uid": record_id, "usertype": "patient"} for record_id in range(4)],
        insurancedetail=[{"id": record_id} for record_id in range(4)],
        enc=[{"encounterid": record_id} for record_id in range(4)],
    )
    job_names = """reconcile_all_resources list_alignment field_source_discovery capture_drift coverage_reconciliation
        surgical_entry_recovery mapping_comparison patient_mapping_trial catalog_violations"""

    def has_rows(name: str) -> bool:
        return (
            bool(JOBS[name](spark, snapshot_dir).collect()) or name == "capture_drift"
        )

    assert all(
        run_concurrently(
            spark, [partial(has_rows, name) for name in job_names.split()], 4
        )
    )
