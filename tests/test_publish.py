"""End-to-end publisher tests, from CSV export to store. All personal data is synthetic."""

import csv
import datetime
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitrank.jobs import publish
from fitrank.jobs.load import load_export
from fitrank.schemas import PAYLOAD_SCHEMA
from fitrank.sources.export import Watermark, WatermarkStore, read_export
from fitrank.sources.topic import FolderTopic
from tests.brute_force.tables import select_columns
from tests.brute_force.values import STORED_COLUMNS
from tests.comparing import assert_same_rows

EXPORT_CSV = """skills,id,full_name,gender,created_at
"[""SQL"", null]",10,"Lee, ""Al""
second line",f,3/7/2024
,2,first edit,,
,none,no id,,
,2,second edit,,
,1,,,
,2.0,third edit,,
,-4,below the mark,,
"""


class Stop(Exception):
    pass


@pytest.fixture
def places(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return [str(tmp_path / name) for name in ("export.csv", "mark", "topic")]


def run(spark, paths, pause_seconds=0.001):
    export_path, watermark_path, topic_path = paths
    throttle_options = {"batch_size": 2, "pause_seconds": pause_seconds}
    return publish.publish_export(
        spark,
        export_path,
        watermark_path,
        FolderTopic(spark, topic_path),
        **throttle_options,
    )


def read_payloads(spark, paths):
    messages = FolderTopic(spark, paths[2]).read().orderBy("msg_offset").collect()
    assert [row.msg_offset for row in messages] == list(range(1, len(messages) + 1))
    return [json.loads(row.msg_value) for row in messages]


@pytest.mark.parametrize("single_lines", [False, True])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_read_export_strips_line_endings(spark, tmp_path, setting, end, single_lines):
    setting("spark.sql.files.maxPartitionBytes", "7")
    (tmp_path / "a.csv").write_bytes(
        end.join(["id,major", "1,Law", '2,"A, B"', "3,x", ""]).encode()
    )
    export_df = read_export(spark, str(tmp_path), single_lines).select(
        "line_no", "id", "major"
    )
    assert_same_rows(export_df, [(1, "1", "Law"), (2, "2", "A, B"), (3, "3", "x")])


def test_publishes_rows_once_in_order_with_pauses_between_batches(
    spark, places, monkeypatch
):
    pauses = []
    monkeypatch.setattr(publish, "sleep", pauses.append)
    published_df = run(spark, places, pause_seconds=20).select(
        "line_no", "batch_no", "mark_after"
    )
    assert_same_rows(
        published_df, [(5, 1, 2), (2, 1, 2), (4, 2, 2), (6, 2, 2), (1, 3, 10)]
    )
    assert pauses == [20, 20]
    assert run(spark, places).isEmpty()
    assert [payload["id"] for payload in read_payloads(spark, places)] == [
        1,
        2,
        2,
        2,
        10,
    ]
    assert read_payloads(spark, places)[-1] == {
        "id": 10,
        "full_name": 'Lee, "Al"\nsecond line',
        "gender": "f",
        "skills": ["SQL", None],
        "created_at": datetime.date(2024, 3, 7).isoformat(),
    }


@pytest.mark.parametrize("receipts", [True, False])
def test_crash_between_updates_to_same_id_loses_no_rows(
    spark, places, monkeypatch, receipts
):
    if not receipts:
        monkeypatch.setattr(FolderTopic, "keeps_receipts", False)
        monkeypatch.setattr(FolderTopic, "note_of", lambda *_: None)
    original_save = WatermarkStore.save

    def fail_after_first_save(self, watermark):
        if self.read() != Watermark():
            raise Stop
        original_save(self, watermark)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(WatermarkStore, "save", fail_after_first_save)
        run(spark, places, pause_seconds=0.001 if receipts else 0)
    assert WatermarkStore(spark, places[1]).read() == Watermark(2, line_no=2)

    run(spark, places)
    updates = [
        payload["full_name"]
        for payload in read_payloads(spark, places)
        if payload["id"] == 2
    ]
    assert updates == [
        "first edit",
        *["second edit", "third edit"] * (1 if receipts else 2),
    ]
    assert WatermarkStore(spark, places[1]).read() == Watermark(10)


def test_unthrottled_run_recovers_from_crash_without_duplicates(
    spark, places, tmp_path, monkeypatch
):
    def fail(self, watermark):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(WatermarkStore, "save", fail)
        run(spark, places, pause_seconds=0)
    (tmp_path / "export.csv").write_text(EXPORT_CSV + ",11,exported meanwhile,,\n")
    run(spark, places, pause_seconds=0)
    assert [payload["id"] for payload in read_payloads(spark, places)] == [
        1,
        2,
        2,
        2,
        10,
        11,
    ]
    assert len(list(Path(places[1]).glob("mark-*"))) == 1

    export_path, _, topic_path = places
    assert (
        run(
            spark,
            [export_path, str(tmp_path / "new mark"), topic_path],
            pause_seconds=0,
        ).count()
        == 6
    )


def test_published_file_mtimes_follow_offset_order(spark, places, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    (tmp_path / "export.csv").write_text(
        "\n".join(["id", *map(str, range(400, 0, -1))])
    )
    run(spark, places, pause_seconds=0)
    files = sorted(
        Path(places[2]).glob("*/*.parquet"), key=lambda file: file.stat().st_mtime_ns
    )
    offsets = [pq.read_table(file)["msg_offset"].to_pylist() for file in files]
    assert len(files) > 4 and sum(offsets, []) == list(range(1, 401))


def test_watermark_is_not_saved_when_send_fails(spark, places, monkeypatch):
    def fail(self, messages, receipt):
        raise Stop

    monkeypatch.setattr(FolderTopic, "send", fail)
    with pytest.raises(Stop):
        run(spark, places)
    assert WatermarkStore(spark, places[1]).read() == Watermark()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multi_file_export_loads_into_store_unchanged(spark, model, tmp_path, line_end):
    rows = sorted(model.export, key=lambda row: row["line_no"])
    (tmp_path / "export").mkdir()
    for name, file_rows in {"a": rows[:99], "b": rows[99:900], "c": rows[900:]}.items():
        with open(
            tmp_path / "export" / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL)
            writer.writerows(
                [
                    PAYLOAD_SCHEMA,
                    *[select_columns(row, *PAYLOAD_SCHEMA) for row in file_rows],
                ]
            )
    export_path, topic_path, store_path, progress_path = (
        str(tmp_path / name) for name in ("export", "topic", "store", "progress")
    )
    latest_by_id = {
        row["id"]: select_columns(row, "id", *STORED_COLUMNS)
        for row in model.cleaned
        if row["id"] > 0
    }
    for _ in range(2):
        stored_df = load_export(
            spark,
            export_path,
            FolderTopic(spark, topic_path),
            store_path,
            progress_path,
        )
        assert_same_rows(stored_df, latest_by_id.values())
    assert not {"gender", "address", "birth_date"} & set(
        spark.read.parquet(store_path).columns
    )
