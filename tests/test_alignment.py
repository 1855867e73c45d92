"""Test content-based list alignment against a brute-force reference. All lists are synthetic."""

import json
import random
import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from chartloom import read_table
from chartloom.operators import alignment
from chartloom.operators.alignment import align_lists
from chartloom.operators.greedy_pairs import pair_greedily
from chartloom.operators.sizing import HOT_GROUP_ROWS, SMALL_INPUT_BYTES
from chartloom.quality.document_diff import reconcile
from chartloom.quality.lists import (
    ALLERGY_LIST,
    IMMUNIZATION_LIST,
    PROBLEM_LIST,
    list_alignment,
)
from tests.support import at, make_payload_row, records, settings, create_df, values

ITEMS_SCHEMA = (
    "owner int, place int, members array<struct<name: string, value: string>>"
)


def reference_alignment(
    elements: list[tuple], rows: list[tuple], always_match_equal: bool = True
) -> set[tuple]:
    def get_matching_values(pair):
        return [
            a for a, b in zip(elements[pair[0]], rows[pair[1]], strict=True) if a == b
        ]

    pairs = set()
    for a, b in sorted(
        product(range(len(elements)), range(len(rows))),
        key=lambda pair: -len(get_matching_values(pair)),
    ):
        matching_values = get_matching_values((a, b))
        both_unmatched = all(a != pair[0] and b != pair[1] for pair in pairs)
        is_exact_match = always_match_equal and elements[a] == rows[b]
        if both_unmatched and (
            is_exact_match
            or (2 * len(matching_values) >= len(rows[b]) and any(matching_values))
        ):
            pairs.add((a, b))
    return pairs


def items(spark, lists_by_owner: dict):
    rows = [
        (owner, position, item)
        for owner, entries in lists_by_owner.items()
        for position, item in enumerate(entries)
    ]
    return create_df(
        spark,
        ITEMS_SCHEMA,
        [
            (*row[:2], [(f"m{n}", value) for n, value in enumerate(row[2])])
            for row in rows
        ],
    )


@search_settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 6).flatmap(
        lambda n: st.tuples(
            *[st.lists(st.tuples(*[st.integers(0, 2)] * n), max_size=9)] * 2
        )
    )
)
def test_greedy_pairing_matches_brute_force(list_pair):
    def encode_fields(item):
        return frozenset(
            10 * field_index + value if value else -1 - field_index
            for field_index, value in enumerate(item)
        )

    elements, rows = list_pair
    encoded_elements = {
        position: (encode_fields(item), -(-len(item) // 2))
        for position, item in enumerate(elements)
    }
    assert set(
        pair_greedily(encoded_elements, dict(enumerate(map(encode_fields, rows))))
    ) == reference_alignment(elements, rows, False)


def test_greedy_pairing_is_not_quadratic_when_all_entries_changed():
    elements = {
        position: (frozenset([1, 2, 10 + position // 2]), 3)
        for position in range(100_000)
    }
    rows = {
        position: encoded_fields for position, (encoded_fields, _) in elements.items()
    }
    start_time = time.process_time()
    assert all(a == b for a, b in pair_greedily(elements, rows))
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "plan",
    [{}, {SMALL_INPUT_BYTES: 0, HOT_GROUP_ROWS: 8}],
    ids=["small", "as if large"],
)
def test_alignment_matches_brute_force(spark, plan):
    rng = random.Random(0)

    def generate_entries(num_fields, length_bound):
        return [
            tuple(rng.choices(["", "", "a", "b", "A"], k=num_fields))
            for _ in range(rng.randrange(length_bound))
        ]

    shapes = {owner: (rng.choice([1, 2, 3, 5, 24]), 8) for owner in [None, *range(150)]}
    shapes |= {1: (2, 150), 2: (5, 90)}
    api_lists, snapshot_lists = (
        {owner: generate_entries(*shape) for owner, shape in shapes.items()}
        for _ in range(2)
    )
    expected = set()
    for owner in shapes:
        pairs = reference_alignment(api_lists[owner], snapshot_lists[owner])
        unmatched = [
            (a, None)
            for a in range(len(api_lists[owner]))
            if a not in {pair[0] for pair in pairs}
        ]
        unmatched += [
            (None, b)
            for b in range(len(snapshot_lists[owner]))
            if b not in {pair[1] for pair in pairs}
        ]
        expected |= {(owner, *pair) for pair in [*pairs, *unmatched]}
    with settings(spark, plan):
        actual = values(
            align_lists(
                items(spark, api_lists), items(spark, snapshot_lists), ["owner"]
            ),
            "owner element row",
        )
    assert len(actual) == len(expected)
    assert {
        (owner, element and element.place, row and row.place)
        for owner, element, row in actual
    } == expected


def test_long_lists_are_pruned_before_greedy_pairing(spark, monkeypatch):
    candidate_dfs = []
    original_contenders = alignment._contenders
    monkeypatch.setattr(
        alignment,
        "_contenders",
        lambda unmatched_df: candidate_dfs.append(original_contenders(unmatched_df))
        or candidate_dfs[0],
    )
    api_lists = {1: [("knee", "?"), ("knee", "??")]}
    snapshot_lists = {1: [("knee", str(day)) for day in range(5000)]}
    pairs_df = align_lists(
        items(spark, api_lists), items(spark, snapshot_lists), ["owner"]
    ).dropna()
    assert [
        (element.place, row.place) for element, row in values(pairs_df, "element row")
    ] == [(0, 0), (1, 1)]
    assert candidate_dfs[0].count() == 4


def test_aligns_surgical_history_and_insurance_policies(spark, snapshot_of, tmp_path):
    snapshot_entries = [
        ("Hip", "1/2020"),
        ("Knee", "2/2021"),
        ("Tonsils", ""),
        ("Wrist", "3/2022"),
    ]
    api_entries = [
        ("Appendix", ""),
        (" Wrist ", "3/2022"),
        ("Knee", "5/2021"),
        ("knee", "2/2021"),
        ("Hip", "1/2020"),
    ]
    surgeries = [
        {"surgicalReason": reason, "surgicalDate": date_text}
        for reason, date_text in api_entries
    ]
    policy = {"ptInsId": "4", "seqNo": 1, "copays": 20.0, "endDate": None}
    snapshot_dir = snapshot_of(
        enc=[{"encounterid": 1, "patientid": 7}],
        surgicalhistory=[
            {"encounterid": 1, "name": reason, "datetext": date_text}
            for reason, date_text in snapshot_entries
        ],
        users=[{"uid": uid, "usertype": "patient"} for uid in (7, 8, 9)],
        insurance=[{"id": 1}],
        insurancedetail=[
            {
                "id": policy_id,
                "pid": policy_id + 3,
                "insid": 1,
                "deleteflag": 0,
                "seqno": 1,
                "copays": "20",
            }
            for policy_id in (4, 5, 6)
        ],
        api_payloads=[
            make_payload_row(1, surgeries, "surgical"),
            make_payload_row(2, {"insurances": [7, policy]}),
            make_payload_row(3, {"insurances": policy}, record=8),
        ],
    )
    aligned_df = list_alignment(spark, snapshot_dir, str(tmp_path))
    assert values(
        aligned_df, "resource patientid apiposition ordinal outcome differing"
    ) == [
        ("patient", 7, 1, None, "missing", []),
        ("patient", 7, 2, 1, "changed", ["copays"]),
        ("patient", 8, None, 1, "extra", []),
        ("surgical", 7, None, 1, "extra", []),
        ("surgical", 7, 1, None, "missing", []),
        ("surgical", 7, 2, 4, "equal", []),
        ("surgical", 7, 3, 3, "changed", ["surgicalDate"]),
        ("surgical", 7, 4, None, "missing", []),
        ("surgical", 7, 5, 2, "equal", []),
    ]
    differences_df = read_table(spark, f"{tmp_path}/list_alignment/differences")
    (knee_diff,) = records(differences_df.filter("ordinal = 3"))
    assert (
        knee_diff["api_values"]["surgicalDate"],
        knee_diff["our_values"]["surgicalDate"],
    ) == ("5/2021", "2/2021")
    assert differences_df.count() == 7


def test_aligns_requested_lists_on_configured_fields(spark, snapshot_of):
    def make_dose(dose_number, name):
        fields = {
            "givenDate": f"01/0{dose_number}/2026",
            "ImmStatus": "Given",
            "givenById": "0",
            "DoseNumber": str(dose_number),
        }
        return {"ImmunizationId": str(dose_number), "Name": name, **fields}

    snapshot_dir = snapshot_of(
        immunizations=[
            {
                "patientid": 7,
                "id": n,
                "name": name,
                "code": str(n),
                "status": "Given",
                "givendate": at(f"2026-01-0{n}"),
            }
            for n, name in ((1, "Flu"), (2, "Tetanus"))
        ],
        problemlist=[{"patientid": 7, "itemid": 5, "notes": "mild"}],
        allergies=[{"patientid": 7, "name": "Nuts"}],
        api_payloads=[
            make_payload_row(
                1,
                [
                    make_dose(3, "Mumps"),
                    make_dose(2, "Tetanus"),
                    make_dose(1, "Influenza"),
                ],
                "immunization",
            ),
            make_payload_row(2, [{"itemid": "5", "notes": "severe"}], "problem"),
            make_payload_row(3, [], "allergy"),
        ],
    )
    aligned_df = list_alignment(
        spark, snapshot_dir, lists=[IMMUNIZATION_LIST, PROBLEM_LIST, ALLERGY_LIST]
    )
    assert values(aligned_df, "resource apiposition ordinal outcome differing") == [
        ("allergy", None, 1, "extra", []),
        ("immunization", 1, None, "missing", []),
        ("immunization", 2, 1, "equal", []),
        ("immunization", 3, 2, "changed", ["Name"]),
        ("problem", 1, 1, "changed", ["notes"]),
    ]
    with pytest.raises(ValueError, match="one per kind"):
        list_alignment(
            spark, snapshot_dir, lists=[IMMUNIZATION_LIST, IMMUNIZATION_LIST]
        )


def test_inserted_dose_does_not_misalign_other_doses_in_document_diff(spark):
    def make_documents_df(*doses):
        payload = json.dumps(
            [
                {
                    "doses": [
                        {"Name": name, "givenDate": given_date}
                        for name, given_date in doses
                    ]
                }
            ]
        )
        return create_df(
            spark,
            "resource string, recordid long, payload string",
            [("immunization", 7, payload)],
        )

    extract_df = make_documents_df(("Flu", "1"), ("Polio", "2"), ("Tetanus", "3"))
    api_df = make_documents_df(
        ("Mumps", "0"), ("Flu", "1"), ("Tetanus", "4"), ("Polio", "2")
    )
    assert values(
        reconcile(extract_df, api_df).filter("outcome <> 'match'"),
        "outcome jsonpath our_value their_value",
    ) == [
        ("missing", "$[].doses[].Name", None, "Mumps"),
        ("missing", "$[].doses[].givenDate", None, "0"),
        ("value_mismatch", "$[].doses[].givenDate", "3", "4"),
    ]
