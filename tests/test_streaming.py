"""Tests for streaming jobs with restarts and late-arriving data. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest

from chartloom.jobs import JOBS
from chartloom.streaming.alerts import stream_abnormal_results
from chartloom.streaming.boards import stream_visit_status
from chartloom.streaming.call_sessions import stream_call_sessions
from chartloom.streaming.runner import BATCH_BYTES_CONF
from tests.support import at, settings, values, write_rows


def test_late_tickets_merge_sessions_and_extend_session_start(spark, tmp_path):
    def ingest_and_get_sessions(*times: str) -> list[tuple]:
        tickets = [
            {"src": "telenc", "userid": 5, "logdate": at(f"2026-06-01 {time}")}
            for time in times
        ]
        write_rows(
            tmp_path / f"workflow_records.parquet/{len(times)}.parquet",
            "workflow_records",
            tickets,
        )
        sessions = values(
            stream_call_sessions(spark, tmp_path, f"{tmp_path}/out"),
            "session_start session_end tickets",
        )
        return [
            (f"{start:%H:%M:%S}", f"{end:%H:%M:%S}", count)
            for start, end, count in sessions
        ]

    assert [
        count for _, _, count in ingest_and_get_sessions("09:00", "10:00", "10:30:01")
    ] == [1, 1, 1]
    assert ingest_and_get_sessions("09:30", "08:45") == [
        ("08:45:00", "10:00:00", 4),
        ("10:30:01", "10:30:01", 1),
    ]


def test_alerts_are_deduplicated_across_runs_but_corrections_trigger_new_alert(
    spark, tmp_path
):
    lab_result = {
        "src": "labdatadetail",
        "reportid": 9,
        "propid": 11,
        "propvalue": "12",
        "flag": "H",
    }
    write_rows(tmp_path / "enc.parquet", "enc", [{"encounterid": 1, "doctorid": 5}])
    write_rows(
        tmp_path / "labdata.parquet",
        "labdata",
        [{"reportid": 9, "encounterid": 1, "ordphyid": 0}],
    )
    late_results = [
        {**lab_result, "flag": " h", "propvalue": "12 "},
        {**lab_result, "flag": "HH", "propvalue": "21"},
    ]
    for number, rows in enumerate([[lab_result], late_results]):
        write_rows(
            tmp_path / f"order_details.parquet/{number}.parquet", "order_details", rows
        )
        alerts_df = stream_abnormal_results(spark, tmp_path, f"{tmp_path}/out")
    assert values(alerts_df, "valuetext doctorid critical") == [
        ("12", 5, False),
        ("21", 5, True),
    ]


@pytest.mark.parametrize(
    "layout",
    ["{}.parquet", "day=2026-06-0{}/rows.parquet", "src=encstatushistory/{}.parquet"],
)
def test_stream_reads_any_directory_layout_in_place_and_keeps_latest_status_by_event_time(
    spark, tmp_path, layout
):
    def write_status_change(change_id: int, status: str, event_time: str) -> None:
        change = {
            "src": "encstatushistory",
            "id": change_id,
            "encounterid": 1,
            "status": status,
            "logdate": at(event_time),
        }
        write_rows(
            path := tmp_path / "workflow_records.parquet" / layout.format(change_id),
            "workflow_records",
            [change],
        )
        if layout.startswith("src="):
            pq.write_table(pq.ParquetFile(path).read().drop_columns("src"), path)

    def run_status_stream() -> list[tuple]:
        return values(
            stream_visit_status(spark, tmp_path, f"{tmp_path}/out", 1),
            "status changes first_logdate",
        )

    write_status_change(1, "ARR", "2026-06-01 09:00")
    write_status_change(2, "CHK", "2026-06-01 10:00")
    with settings(spark, {"spark.sql.shuffle.partitions": 3, BATCH_BYTES_CONF: 1}):
        assert run_status_stream() == [("CHK", 2, at("2026-06-01 09:00"))]
    output_dir = tmp_path / "out" / "stream_visit_status"
    assert [
        len(list(output_dir.glob(f"checkpoint/{subdir}/[0-9]")))
        for subdir in ("state/0", "commits")
    ] == [3, 2]
    write_status_change(3, "PEN", "2026-05-01 08:00")
    assert run_status_stream() == [("CHK", 3, at("2026-05-01 08:00"))]
    assert not (output_dir / "inbox").exists()


def test_stream_restart_fails_if_single_file_source_has_changed(spark, tmp_path):
    changes = [
        {"src": "encstatushistory", "id": change_id, "encounterid": 1}
        for change_id in (1, 2)
    ]
    write_rows(tmp_path / "workflow_records.parquet", "workflow_records", changes[:1])
    stream_visit_status(spark, tmp_path, f"{tmp_path}/out")
    write_rows(tmp_path / "workflow_records.parquet", "workflow_records", changes)
    with pytest.raises(ValueError, match="encstatushistory has changed"):
        stream_visit_status(spark, tmp_path, f"{tmp_path}/out")
