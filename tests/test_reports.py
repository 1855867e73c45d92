"""Tests for reports with non-default arguments and boundary cases. All rows are synthetic."""

from datetime import date

import pytest

from chartloom import read_table
from chartloom.analytics.prescribing import medication_episodes
from chartloom.analytics.scheduling import provider_peak_load, slot_page
from chartloom.cli import main
from chartloom.quality.consistency import primary_policy_conflicts
from tests.support import assert_same_records, at, records, values


def test_pagination_has_no_overlaps_or_gaps(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    paginated_rows = [
        row
        for offset in (0, 7, 14)
        for row in records(slot_page(spark, input_dir, offset, page_size=7))
    ]
    assert_same_records(
        paginated_rows, records(slot_page(spark, input_dir, page_size=21))
    )
    with pytest.raises(ValueError, match="page size"):
        slot_page(spark, input_dir, page_size=0)


def test_back_to_back_bookings_do_not_overlap(spark, snapshot_of):
    intervals = [
        ("09:00", "09:30"),
        ("09:30", "10:00"),
        ("09:45", "10:15"),
        ("11:00", "11:00"),
    ]
    common_fields = {
        "doctorid": 5,
        "encdate": at("2026-06-01"),
        "status": "PEN",
        "deleteflag": 0,
    }
    bookings = [
        {
            "encounterid": i,
            "starttime": at(f"1900-01-01 {start}"),
            "endtime": at(f"1900-01-01 {end}"),
            **common_fields,
        }
        for i, (start, end) in enumerate(intervals)
    ]
    peak_load_df = provider_peak_load(spark, snapshot_of(enc=bookings))
    assert values(
        peak_load_df, "bookings peak peak_start busy_minutes overlap_minutes"
    ) == [(3, 2, "09:45", 75, 15)]


@pytest.mark.parametrize(("grace_days", "sizes"), [(30, [(2,)]), (29, [(1,), (1,)])])
def test_renewal_within_grace_period_extends_episode(
    spark, snapshot_of, grace_days, sizes
):
    date_ranges = [("2026-01-01", "2026-01-31"), ("2026-03-02", "2026-03-31")]
    prescriptions = [
        {
            "oldrxid": rx_id,
            "encounterid": 1,
            "itemid": 3,
            "startdate": at(start),
            "stopdate": at(stop),
        }
        for rx_id, (start, stop) in enumerate(date_ranges)
    ]
    input_dir = snapshot_of(
        enc=[{"encounterid": 1, "patientid": 7}], oldrxmain=prescriptions
    )
    assert (
        values(
            medication_episodes(spark, input_dir, grace_days=grace_days),
            "prescriptions",
        )
        == sizes
    )


def test_primary_policy_with_max_end_date_is_open_ended(spark, snapshot_of):
    end_dates = [None, None, "12/31/9999", "2026-01-31"]
    primary_policy = {"pid": 7, "seqno": 1, "deleteflag": 0, "startdate": "2026-01-01"}
    input_dir = snapshot_of(
        insurancedetail=[
            {"id": i, "enddate": end_date, **primary_policy}
            for i, end_date in enumerate(end_dates)
        ]
    )
    assert values(
        primary_policy_conflicts(spark, input_dir), "first_day last_day policies"
    ) == [
        (date(2026, 1, 1), date(2026, 1, 31), 4),
        (date(2026, 2, 1), None, 3),
    ]


def test_cli_passes_arguments_to_job_and_writes_result(
    spark, data_dir, tmp_path, capsys
):
    path_args = ["--input", str(data_dir / "sf0.001"), "--output", str(tmp_path)]
    main(
        [
            "slot_extract",
            *path_args,
            "--set",
            "start=2026-05-04",
            "--set",
            "end=2026-05-10",
        ]
    )
    slot_dates = values(read_table(spark, f"{tmp_path}/slot_extract/table"), "slotdate")
    assert slot_dates and all(
        date(2026, 5, 4) <= slot_date <= date(2026, 5, 10)
        for (slot_date,) in slot_dates
    )
    main(["record_census", *path_args, "--set", "top=1"])
    assert set(values(read_table(spark, f"{tmp_path}/record_census"), "ordinal")) == {
        (1,)
    }
    main([])
    assert "slot_extract" in capsys.readouterr().out
