"""Tests for calls to the Kafka and MongoDB connectors. No server runs; all addresses are fake."""

import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from fitrank.schemas import MESSAGE_SCHEMA, STORED_FIELDS, STUDENT_SCHEMA, to_ddl
from fitrank.sources.store import open_store
from fitrank.sources.topic import open_topic
from tests.building import create_dataframe, student
from tests.comparing import assert_same_rows

KAFKA = "kafka://broker.example:9092/profiles"
MONGO = "mongodb://db.example/campus.students"
KAFKA_OPTIONS = {"format": "kafka", "kafka.bootstrap.servers": "broker.example:9092"}


class FakeConnector:
    """Fake data source that records its settings and holds the DataFrame read or written."""

    def __init__(self):
        self.settings, self.rows = {}, None


@pytest.fixture
def connector(monkeypatch):
    source = FakeConnector()

    def make_recorder(name):
        def record_call(self, *args, **kwargs):
            source.settings.update(
                kwargs or [args if name == "option" else (name, *args)]
            )
            return self

        return record_call

    for cls in (DataFrameReader, DataStreamReader, DataFrameWriter):
        for name in {"format", "schema", "mode", "option", "options"} & set(dir(cls)):
            monkeypatch.setattr(cls, name, make_recorder(name))
    for cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(cls, "load", lambda self: source.rows)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: setattr(source, "rows", self._df)
    )
    return source


def test_kafka_write_preserves_per_key_order_with_idempotent_producer(spark, connector):
    messages = spark.range(20, 0, -1).selectExpr(
        "id AS position", "string(id % 2) AS msg_key", "string(id) AS msg_value"
    )
    topic = open_topic(spark, KAFKA)
    topic.send(messages)
    producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
    assert connector.settings == KAFKA_OPTIONS | producer_options | {
        "topic": "profiles"
    }
    assert connector.rows.columns == ["key", "value"]
    odd_values = [int(value) for key, value in connector.rows.collect() if key == "1"]
    assert odd_values == list(range(1, 20, 2))
    assert not topic.keeps_receipts and topic.note_of("any") is None


def test_kafka_stream_sets_starting_offsets_and_rate_limit(spark, connector, tmp_path):
    sent_at = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
    connector.rows = spark.createDataFrame(
        [(b"7", b"{}", 0, 0, sent_at)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = open_topic(spark, KAFKA, batch_limit=500).stream(str(tmp_path), "latest")
    read_options = {
        "subscribe": "profiles",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
    }
    assert connector.settings == KAFKA_OPTIONS | read_options
    assert dict(messages.dtypes) == MESSAGE_SCHEMA


def test_mongodb_upserts_full_documents_by_id_and_round_trips(spark, connector):
    students = create_dataframe(
        spark, [student(7, ["sql"], full_name="Ada"), student(None)], STUDENT_SCHEMA
    )
    store = open_store(spark, MONGO)
    store.upsert(students.selectExpr("*", "3 AS last_offset", "'f' AS gender"))
    base_options = {"format": "mongodb", "connection.uri": MONGO}
    upsert_options = {
        "mode": "append",
        "operationType": "replace",
        "upsertDocument": "true",
    }
    assert connector.settings == base_options | upsert_options
    assert connector.rows.columns == ["_id", *STORED_FIELDS]

    connector.settings.clear()
    assert_same_rows(store.students(), students.filter("student_id = 7").collect())
    assert connector.settings == base_options | {
        "schema": to_ddl({"_id": "bigint", **STORED_FIELDS})
    }
