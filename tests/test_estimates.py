"""Test sketch-based approximate reports against exact results from DuckDB."""

import pytest

from chartloom.analytics.visits import approx_active_patients, approx_wait_percentiles
from chartloom.quality.profiles import approx_key_overlap
from tests.awkward_data import generate_edge_case_rows
from tests.support import query_duckdb


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_dir, snapshot_of) -> str:
    return (
        snapshot_of(**generate_edge_case_rows(4))
        if request.param == "awkward"
        else str(data_dir / request.param)
    )


def test_active_patient_estimates_are_within_five_percent(spark, folder):
    months = query_duckdb(
        folder,
        """
        SELECT coalesce(facilityid, 0) AS facility, strftime(encdate, '%Y-%m') AS label,
            year(encdate) * 12 + month(encdate) AS number, list(patientid) AS patients
        FROM enc
        WHERE coalesce(deleteflag, 0) = 0 AND lower(rtrim(status)) = 'chk' AND year(encdate) >= 2000 AND patientid <> 0
        GROUP BY ALL
        """,
    )
    monthly_patients = {
        (month["facility"], month["number"]): set(month["patients"]) for month in months
    }
    estimates = {
        (row.facilityid, row.visitmonth): row
        for row in approx_active_patients(spark, folder).collect()
    }
    assert len(estimates) == len(months)
    for month in months:
        row = estimates[month["facility"], month["label"]]
        trailing_year_patients = set().union(
            *[
                monthly_patients.get((month["facility"], month["number"] - lag), ())
                for lag in range(12)
            ]
        )
        assert row.visits == len(month["patients"])
        assert row.month_patients == pytest.approx(
            len(set(month["patients"])), rel=0.05, abs=2
        )
        assert row.year_patients == pytest.approx(
            len(trailing_year_patients), rel=0.05, abs=2
        )


def test_wait_percentile_rank_error_is_within_one_percent(spark, folder):
    groups = query_duckdb(
        folder,
        """
        SELECT coalesce(facilityid, 0) AS facility, hour(arrivedtime) AS arrival,
            list((epoch_us(timein) - epoch_us(arrivedtime)) / 60000000) AS waits
        FROM enc
        WHERE coalesce(deleteflag, 0) = 0 AND year(arrivedtime) >= 2000 AND timein >= arrivedtime
        GROUP BY ALL
        """,
    )
    estimates = {
        (row.facilityid, row.arrival_hour): row
        for row in approx_wait_percentiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        row, waits = estimates[group["facility"], group["arrival"]], group["waits"]
        assert row.visits == len(waits)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in waits
            assert (
                sum(wait < estimate for wait in waits) / len(waits) <= quantile + 0.01
            )
            assert (
                sum(wait <= estimate for wait in waits) / len(waits) >= quantile - 0.01
            )


def test_key_overlap_estimates_are_within_five_percent(spark, folder):
    estimates = approx_key_overlap(spark, folder).collect()
    distinct_ids = {}
    for column in {
        column for row in estimates for column in (row.ref_column, row.key_column)
    }:
        rows = query_duckdb(
            folder,
            f"SELECT {column} AS id FROM {column.split('.')[0]} WHERE {column} <> 0",
        )
        distinct_ids[column] = {row["id"] for row in rows}
    assert len(estimates) == 18
    for row in estimates:
        foreign_keys = distinct_ids[row.ref_column]
        keys = distinct_ids[row.key_column]
        assert (row.ref_values, row.key_values) == pytest.approx(
            (len(foreign_keys), len(keys)), rel=0.05, abs=2
        )
        assert abs(row.shared_values - len(foreign_keys & keys)) <= max(
            2, 0.05 * len(foreign_keys | keys)
        )
        assert 0 <= row.shared_values <= min(row.ref_values, row.key_values)
