"""Test models on held-out data. The patients and problems in the hand-built rows are synthetic."""

from datetime import date
import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartloom import Snapshot, read_table
from chartloom.analytics.identity import duplicate_patient_groups
from chartloom.models import linkage
from chartloom.models.linkage import patient_record_linkage
from chartloom.models.problem_coding import problem_coding_model
from chartloom.models.segments import patient_segments
from chartloom.models.visit_outcomes import no_show_model, visit_length_model
from chartloom.sources.storage import stage
from tests.support import at, create_df, values


def test_no_show_model_ranks_holdout_without_label_leakage(spark, data_dir, tmp_path):
    snapshot = Snapshot.from_folder(spark, str(data_dir / "sf0.01"))
    _, labels, scores = np.array(
        values(no_show_model(spark, snapshot, str(tmp_path)), "encounterid label score")
    ).T
    roc_auc = (
        np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1
    ) / 2
    assert len(scores) >= 1000 and roc_auc >= 0.7
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert read_table(
        spark, f"{tmp_path}/no_show_model/quality"
    ).first().roc_auc == pytest.approx(roc_auc, abs=0.005)

    relabeled_status = F.expr(
        "if(encdate >= '2026-01-01' AND lower(rtrim(status)) = 'chk', 'N/S', status)"
    )
    relabeled_tables = {
        "enc": snapshot["enc"].withColumn("status", relabeled_status),
        "users": snapshot["users"],
    }
    rescored = values(
        no_show_model(spark, Snapshot.from_frames(spark, relabeled_tables)),
        "encounterid score",
    )
    assert [score for _, score in rescored] == pytest.approx(list(scores))


def test_visit_length_model_beats_median_baseline(spark, data_dir, tmp_path):
    predictions_df = visit_length_model(spark, data_dir / "sf0.01", str(tmp_path))
    actual, predicted = np.array(
        values(predictions_df, "actual_minutes predicted_minutes")
    ).T
    metrics = read_table(spark, f"{tmp_path}/visit_length_model/quality").first()
    assert metrics.cases == len(actual) >= 500
    assert metrics.mean_absolute_error == pytest.approx(
        np.abs(actual - predicted).mean()
    )
    assert metrics.mean_absolute_error <= 0.7 * metrics.median_baseline_error


def test_models_predict_with_null_features_and_no_history(spark, snapshot_of):
    times = {
        "encdate": at("2026-02-01"),
        "timein": at("2026-02-01 09:00"),
        "timeout": at("2026-02-01 09:20:30"),
    }
    snapshot_dir = snapshot_of(enc=[{"encounterid": 1, "status": "n/s ", **times}])
    assert values(no_show_model(spark, snapshot_dir), "label score") == [
        (1, pytest.approx(0.5))
    ]
    ((actual, predicted),) = values(
        visit_length_model(spark, snapshot_dir), "actual_minutes predicted_minutes"
    )
    assert actual == 20.5 and 15 <= predicted <= 30
    assert visit_length_model(spark, snapshot_dir, cutoff=date(2026, 3, 1)).isEmpty()


def test_problem_coding_is_accurate_on_holdout(spark, data_dir, tmp_path):
    predictions = problem_coding_model(
        spark, data_dir / "sf0.1", str(tmp_path)
    ).collect()
    is_correct = [
        row.itemid == row.predicted_itemid
        for row in predictions
        if row.itemid is not None
    ]
    assert len(is_correct) >= 1000 and np.mean(is_correct) >= 0.9
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert read_table(
        spark, f"{tmp_path}/problem_coding_model/quality"
    ).first().accuracy == np.mean(is_correct)


def test_problem_coding_tolerates_typos_and_falls_back_to_most_frequent_item(
    spark, snapshot_of
):
    labeled_names = [
        ("Chronic examplitis", 1),
        ("chronic examplitis", 1),
        ("Chronic testalgia", 2),
    ]
    unlabeled_names = [
        "h/o chronic testlgia, left",
        " CHRONIC EXAMPLITIS ",
        "x" * 5000 + " testalgia",
        "?",
    ]
    rows = [
        {"id": 1, "name": name, "itemid": item_id} for name, item_id in labeled_names
    ]
    rows += [
        {"id": problem_id, "name": name, "itemid": 0}
        for problem_id, name in enumerate(unlabeled_names, start=11)
    ]
    predictions_df = problem_coding_model(spark, snapshot_of(problemlist=rows))
    assert values(predictions_df, "id predicted_itemid") == [
        (11, 2),
        (12, 1),
        (13, 2),
        (14, 1),
    ]


def test_segments_are_compact_and_assign_patients_to_nearest_centroid(
    spark, data_dir, tmp_path
):
    segmented_df = patient_segments(spark, data_dir / "sf0.01", str(tmp_path))
    rows = np.array(
        values(segmented_df, "visits noshows prescriptions lab_orders segment")
    )
    features = np.log1p(rows[:, :4])
    segments = rows[:, 4]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    saved_segments = values(
        read_table(spark, f"{tmp_path}/patient_segments/segments"),
        "segment patients mean_log_visits",
    )
    assert saved_segments == [
        (n, (segments == n).sum(), pytest.approx(centroids[n, 0])) for n in range(6)
    ]


def test_linkage_matches_near_duplicates_but_not_twins_or_shared_placeholder_phones(
    spark, snapshot_of
):
    def make_patient(uid: int, **overrides) -> dict:
        name = "".join(
            "bcdfghjklm"[int(digit)] + "a" for digit in f"{uid * 7919 % 10007:05}"
        )
        demographics = {
            "ufname": name,
            "ulname": name[::-1] + "son",
            "dob": f"{uid % 12 + 1}/{uid % 11 + 1}/{1930 + uid % 79}",
        }
        contact = {
            "umobileno": f"010-555-{uid:04}",
            "upphone": "010-555-9999",
            "upaddress": f"{uid} Example Way",
        }
        return {
            "uid": uid,
            "usertype": "patient",
            "sex": "female",
            **demographics,
            **contact,
        } | overrides

    def make_variant(uid: int, **overrides) -> dict:
        return make_patient(uid) | {"uid": 1000 + uid} | overrides

    variants = [
        make_variant(1, ufname=make_patient(1)["ufname"][:-1].upper()),
        make_variant(2, ulname="Married", upaddress=None),
        make_variant(
            3, ufname=make_patient(3)["ulname"], ulname=make_patient(3)["ufname"]
        ),
        make_variant(4, dob=None),
        make_variant(13, dob="3/2/1943"),
        make_variant(6, ufname="Twin", sex="male"),
    ]
    linked_df = patient_record_linkage(
        spark, snapshot_of(users=[*map(make_patient, range(1, 600)), *variants])
    )
    assert values(linked_df, "patientid duplicateid") == [
        (uid, 1000 + uid) for uid in (1, 2, 3, 4, 13)
    ]


def test_linkage_covers_all_exact_match_duplicates(spark, data_dir):
    pairs = values(
        patient_record_linkage(spark, data_dir / "sf0.01"), "patientid duplicateid"
    )
    exact_match_ids = {
        row.patientid
        for row in duplicate_patient_groups(spark, data_dir / "sf0.01").collect()
    }
    assert exact_match_ids and exact_match_ids <= {
        uid for pair in pairs for uid in pair
    }


@pytest.mark.parametrize("review_from", [0.5, 0.1])
def test_blocking_keys_find_same_matches_as_all_pairs_scoring(
    spark, snapshot_of, review_from
):
    choice = random.Random(0).choice
    names = ["".join(letters) for letters in product("bdkmrs", "aeio", "lnt", "aeiy")]
    patients = [
        {
            "ufname": choice([None, *names]),
            "ulname": choice(names[:60]),
            "dob": choice(
                [
                    None,
                    *[
                        f"{choice(range(1, 13))}/{choice(range(1, 13))}/19{choice(range(80, 83))}"
                    ]
                    * 4,
                ]
            ),
            "umobileno": choice(
                [None, "010-555-9999", f"010-555-{choice(range(300)):04}"]
            ),
            "upaddress": f"{house_number} Example Way",
        }
        for house_number in range(500)
    ]
    birth_dates = ["1/2/1950", "3/4/1961", None, "5/6/1972"]
    same_name_patients = [
        {"ufname": "Quillon", "ulname": "Vexley", "dob": dob} for dob in birth_dates
    ]
    users = [
        {"uid": uid, "usertype": "patient", **row}
        for uid, row in enumerate([*patients, *same_name_patients, *[patients[0]] * 5])
    ]
    snapshot = Snapshot.from_folder(spark, snapshot_of(users=users))
    all_pairs_df = create_df(
        spark, "a bigint, b bigint", list(combinations(range(len(users)), 2))
    )
    profiles_df = linkage._with_value_frequencies(
        linkage._build_patient_profiles(snapshot)
    )
    scored_df = stage(
        linkage._score_pairs(
            all_pairs_df, profiles_df, linkage._get_policy_numbers(snapshot), len(users)
        )
    )
    reference_pairs = values(
        scored_df.filter(f"score >= {review_from}"), "patientid duplicateid"
    )
    actual_pairs = values(
        patient_record_linkage(spark, snapshot, review_from), "patientid duplicateid"
    )
    assert actual_pairs == [(a, b) for a, b in reference_pairs if b < 504 or a == 0]
    assert {uid for pair in actual_pairs for uid in pair} == {
        uid for pair in reference_pairs for uid in pair
    }
    assert review_from > 0.1 or {(500, 502), (501, 502), (502, 503)} < set(actual_pairs)
