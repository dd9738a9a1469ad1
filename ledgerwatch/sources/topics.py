"""The transaction topic, backed by either a Kafka broker or a folder that emulates one.

Both accept a ``payload`` column and expose ``message_id``, ``received_at`` and ``payload`` to subscribers.
"""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schemas import ENVELOPE_SCHEMA, to_ddl
from ledgerwatch.sources.messages import encode_messages
from ledgerwatch.sources.storage import (
    exists,
    glob_paths,
    move_into,
    put_marker,
    write_table,
)

DEFAULT_TOPIC = "transactions"

_KAFKA_PARTITION_BITS = 16


class Topic(Protocol):
    """Message transport interface used by the publisher and the scorer."""

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether this session can subscribe to the topic."""

    def send(self, payloads: DataFrame) -> None:
        """Publish the messages, blocking until all are delivered."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of message envelopes."""


class SendPosition(NamedTuple):
    """A folder topic's number of committed sends and the starting message id for the next send."""

    n_sends: int = 0
    next_id: int = 0


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder, with one set of files per send. New subscribers read from the beginning.

    Each send is staged in a hidden directory, committed with a marker, and then moved into place file by file. An
    interrupted send has therefore either delivered nothing, or ``resume`` can deliver exactly the remaining files.
    Concurrent writers are not supported.
    """

    path: str
    max_files_per_batch: int | None = None

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether the folder exists."""
        return exists(spark, self.path)

    def send(self, payloads: DataFrame) -> None:
        """Publish the messages with new ids and the current timestamp."""
        message_id = (
            F.monotonically_increasing_id() + self.resume(payloads.sparkSession).next_id
        )
        self.deliver(
            payloads.withColumns(
                {"message_id": message_id, "received_at": F.localtimestamp()}
            )
        )

    def deliver(self, envelopes: DataFrame) -> None:
        """Append envelopes that already have ids and arrival times, e.g. when restoring an archive."""
        spark = envelopes.sparkSession
        observation = Observation()
        n_sends, next_id = self.resume(spark)
        next_id_metric = F.greatest(F.max("message_id") + 1, F.lit(next_id)).alias(
            "next_id"
        )
        write_table(
            envelopes.select(*ENVELOPE_SCHEMA).observe(observation, next_id_metric),
            f"{self.path}/_outbox/{n_sends + 1}",
        )
        put_marker(
            spark, f"{self.path}/_receipts/{n_sends + 1}_{observation.get['next_id']}"
        )
        self.resume(spark)

    def resume(self, spark: SparkSession) -> SendPosition:
        """Publish any files still staged from the last committed send and return its position. Reads no messages."""
        commit_markers = (
            path.rpartition("/")[2]
            for path in glob_paths(spark, f"{self.path}/_receipts/[0-9]*")
        )
        position = max(
            (SendPosition(*map(int, name.split("_"))) for name in commit_markers),
            default=SendPosition(),
        )
        for file in glob_paths(spark, f"{self.path}/_outbox/{position.n_sends}/part-*"):
            move_into(spark, file, self.path)
        return position

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all envelopes delivered so far as a batch DataFrame."""
        return spark.read.schema(to_ddl(ENVELOPE_SCHEMA)).parquet(self._created(spark))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of message envelopes, reading the oldest files first."""
        reader = spark.readStream.schema(to_ddl(ENVELOPE_SCHEMA))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self._created(spark))

    def _created(self, spark: SparkSession) -> str:
        if not exists(spark, self.path):
            null_columns = (
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in ENVELOPE_SCHEMA.items()
            )
            spark.range(0).selectExpr(*null_columns).write.parquet(
                self.path, mode="append"
            )
        return self.path


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. New subscribers start at the latest offsets. Requires the ``spark-sql-kafka-0-10`` package."""

    brokers: str
    name: str = DEFAULT_TOPIC
    max_messages_per_batch: int = 5_000_000

    def writer_options(self) -> dict[str, str]:
        """Return Kafka sink options that require acks from all in-sync replicas and retry failed sends."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def reader_options(self) -> dict[str, str]:
        """Return Kafka source options. The starting offsets only apply to a job without a checkpoint."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "groupIdPrefix": "fraud-scorer",
        }

    def is_available(self, spark: SparkSession) -> bool:
        """Return whether the connector is installed. An unreachable broker only raises once the query is running."""
        try:
            self.subscribe(spark)
        except AnalysisException as error:
            if "Failed to find data source" not in str(error):
                raise
            return False
        return True

    def send(self, payloads: DataFrame) -> None:
        """Publish the messages without a key. Delivery is at-least-once, as a retried task resends its partition."""
        payloads.selectExpr("payload AS value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of message envelopes."""
        return kafka_envelopes(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. ``message_id`` is unique within the topic and increases with the offset."""
    return records.selectExpr(
        f"shiftleft(offset, {_KAFKA_PARTITION_BITS}) + partition AS message_id",
        "cast(timestamp AS timestamp_ntz) AS received_at",
        "cast(value AS string) AS payload",
    )


def publish(transactions: DataFrame, topic: Topic, *, keep_time: bool = False) -> int:
    """Publish each transaction as a message without a key or label, and return the number sent."""
    observation = Observation()
    topic.send(
        encode_messages(transactions, keep_time=keep_time).observe(
            observation, F.count("payload").alias("messages")
        )
    )
    return observation.get["messages"]
