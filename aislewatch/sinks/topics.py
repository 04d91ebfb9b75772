"""Publishers that write chart messages to Kafka topics or to Parquet partitioned by topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.operators.changelog import latest_per_key
from aislewatch.operators.charts import key_bytes


class Publisher(Protocol):
    """Interface for publishing the chart messages of a micro-batch."""

    def publish(self, messages: DataFrame, revision: int) -> None:
        """Publish at most one message per topic and key."""


@dataclass(frozen=True)
class ParquetPublisher:
    """Publisher that writes messages as Parquet under ``<path>/topic=<name>/revision=<n>``."""

    path: str

    def publish(self, messages: DataFrame, revision: int) -> None:
        """Write a revision partition for each topic that has messages. A retry overwrites the earlier attempt."""
        writer = self._stored(messages, revision).write.partitionBy("topic", "revision")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def replace(self, topic: str, messages: DataFrame) -> None:
        """Overwrite an entire topic, even if ``messages`` is empty."""
        writer = self._stored(messages, 0).drop("topic").write.partitionBy("revision")
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/topic={topic}", mode="overwrite"
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Read all published messages."""
        schema = (
            "topic string, key string, revision bigint, value string, key_bytes binary"
        )
        return storage.read_parquet_or_empty(spark, self.path, schema)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the latest message per topic and key, which is the current dashboard state."""
        return latest_per_key(self.history(spark), ["topic", "key"], "revision")

    @staticmethod
    def _stored(messages: DataFrame, revision: int) -> DataFrame:
        return messages.withColumns(
            {"key_bytes": key_bytes(), "revision": F.lit(revision)}
        )


@dataclass(frozen=True)
class KafkaPublisher:
    """Publisher that writes messages to Kafka. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. Duplicates are identical, so keeping the latest message per key is still correct.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, revision: int) -> None:
        """Send each message to its topic. Revisions are ordered by Kafka offset."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    return messages.select(
        "topic", key_bytes().alias("key"), F.col("value").cast("binary")
    )
