"""Test calls to Spark's Kafka connector using a stub. Broker addresses are placeholders."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from aislewatch.sinks.topics import KafkaPublisher
from aislewatch.sources.event_log import EventLog
from tests.compare import rows

BOOTSTRAP_SERVERS = "broker.example.com:9092"


def stub_io(monkeypatch, target, terminal_method, stub):
    """Capture the format and options passed to a reader or writer, and replace its terminal method with ``stub``."""
    captured = {}
    monkeypatch.setattr(
        target, "format", lambda self, name: captured.update(format=name) or self
    )
    monkeypatch.setattr(
        target, "options", lambda self, **options: captured.update(options) or self
    )
    monkeypatch.setattr(target, terminal_method, stub)
    return captured


@pytest.mark.parametrize(
    ("reader", "method"),
    [(DataFrameReader, EventLog.read), (DataStreamReader, EventLog.stream)],
)
def test_event_log_reads_from_configured_topic(spark, monkeypatch, reader, method):
    records_df = spark.sql(
        "SELECT 3 AS partition, 17L AS offset, timestamp_millis(0) AS timestamp, binary('{}') AS value"
    )
    captured = stub_io(monkeypatch, reader, "load", lambda self: records_df)
    messages_df = method(
        EventLog(BOOTSTRAP_SERVERS, "kafka", "clicks", {"startingOffsets": "latest"}),
        spark,
    )
    assert rows(messages_df, "shard", "log_offset", "payload") == [(3, 17, "{}")]
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }
    assert captured.items() >= expected.items()


def test_log_without_rate_limit_bounds_task_size_instead_of_batch_size(spark, caplog):
    options = (
        EventLog(BOOTSTRAP_SERVERS, "kafka", options={"maxOffsetsPerTrigger": "5"})
        .uncut()
        .kafka_options(spark)
    )
    assert "maxOffsetsPerTrigger" not in options and "maxRecordsPerPartition" in options
    assert "Not applying maxOffsetsPerTrigger" in caplog.text


def test_messages_are_written_to_their_topics(spark, monkeypatch):
    written = []
    captured = stub_io(
        monkeypatch,
        DataFrameWriter,
        "save",
        lambda self: written.extend(rows(self._df)),
    )
    messages_df = spark.sql(
        "SELECT 'brand_views' AS topic, '258' AS key, '[]' AS value"
    )
    KafkaPublisher(BOOTSTRAP_SERVERS, {"kafka.acks": "all"}).publish(messages_df, 7)
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "kafka.acks": "all",
    }
    assert written == [("brand_views", (258).to_bytes(8), b"[]")]
