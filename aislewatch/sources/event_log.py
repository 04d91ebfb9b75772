"""Readers for the raw event log. Every format provides ``received_at``, ``payload`` and source metadata."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.schemas import TABLE_SCHEMAS
from aislewatch.sources.tables import stream_files

logger = logging.getLogger(__name__)

# The topic that producers write their events to.
LOG_TOPIC = "log-data"

LOG_FORMATS = ("kafka", "parquet", "jsonl")

_RATE_LIMIT_KEYS = ("maxfilespertrigger", "maxbytespertrigger", "maxoffsetspertrigger")
_UNLIMITED_FILES_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}
_KAFKA_PARTITION_OPTIONS = {"maxRecordsPerPartition": "2000000"}


@dataclass(frozen=True)
class EventLog:
    """An event log source. ``location`` is the broker list for ``kafka``, or a path for ``parquet`` and ``jsonl``.

    ``options`` are passed to Spark's reader, for example ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``.
    """

    location: str
    format: str = "parquet"
    topic: str = LOG_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.format not in LOG_FORMATS:
            raise ValueError(
                f"The log format must be one of {LOG_FORMATS}, not {self.format!r}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log as a batch."""
        if self.format == "kafka":
            return from_kafka_records(
                spark.read.format("kafka").options(**self.kafka_options(spark)).load()
            )
        if self.format == "jsonl":
            return _from_lines(spark.read.options(**self.options).text(self.location))
        return storage.read_parquet(
            spark, self.location, TABLE_SCHEMAS["log_messages"], **self.options
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the log from the beginning."""
        if self.format == "kafka":
            return from_kafka_records(
                spark.readStream.format("kafka")
                .options(**self.kafka_options(spark))
                .load()
            )
        if self.format == "jsonl":
            return _from_lines(
                stream_files(spark, self.location, "text", "value string", self.options)
            )
        return stream_files(
            spark, self.location, "parquet", TABLE_SCHEMAS["log_messages"], self.options
        )

    def uncut(self) -> "EventLog":
        """Return a copy without rate limits, so each micro-batch reads all available messages.

        Spark splits a backlog by file or by per-shard offsets, so newer messages from one shard can precede older
        ones from another. A job that depends on arrival order must read the entire backlog and sort it itself.
        """
        if limit_keys := [
            key for key in self.options if key.lower() in _RATE_LIMIT_KEYS
        ]:
            logger.warning(
                "Not applying %s, which would hand messages over out of order",
                ", ".join(limit_keys),
            )
        options = {
            key: value for key, value in self.options.items() if key not in limit_keys
        }
        default_options = (
            _KAFKA_PARTITION_OPTIONS
            if self.format == "kafka"
            else _UNLIMITED_FILES_OPTIONS
        )
        return replace(self, options={**default_options, **options})

    def kafka_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Kafka reader options. ``minPartitions`` splits a skewed shard across several tasks."""
        return {
            "kafka.bootstrap.servers": self.location,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the stored log schema.

    A topic may use producer timestamps instead of broker timestamps. A future timestamp would pin the arrival
    order at that time, so ``received_at`` is capped at the time the message is read.
    """
    return records_df.select(
        F.col("partition").cast("long").alias("shard"),
        F.col("offset").alias("log_offset"),
        F.least("timestamp", F.current_timestamp()).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _from_lines(lines_df: DataFrame) -> DataFrame:
    """Convert text lines to log messages, using the file modification time as ``received_at``."""
    return lines_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )
