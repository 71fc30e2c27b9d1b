"""Kafka and file sources for the message feed. Both produce the same four-column record schema."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from txlens.model import RECORD_SCHEMA
from txlens.sources.folders import Folder, get_or_compute

StartingOffsets = Literal["earliest", "latest"]

_MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class TopicFeed:
    """A feed source backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str
    max_records_per_batch: int | None = None

    def read_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the Kafka reader options. Records lost by the broker are skipped instead of failing the job."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the feed record schema."""
        return kafka_df.selectExpr(
            "CAST(partition AS bigint) AS partition_id",
            "offset AS record_offset",
            "timestamp AS appended_at",
            "CAST(value AS string) AS value",
        )

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Read the records as a stream. The connector itself persists the initial offsets in `checkpoint`."""
        return self.as_records(
            spark.readStream.format("kafka")
            .options(**self.read_options(starting_offsets))
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's `value` as an unkeyed Kafka record."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "snappy",
            "topic": self.topic,
        }
        messages.select("value").write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderFeed:
    """A feed source backed by a landing directory of Parquet records or text files with one message per line.

    Text records have no partition or offset, and use the file modification time as `appended_at`.
    """

    path: str
    format: Literal["parquet", "text"] = "parquet"
    max_bytes_per_batch: int = 64 * 2**30

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Read the records as a stream. With 'latest', skip records appended before the job's first run."""
        records = self._load(
            spark,
            spark.readStream.option("maxBytesPerTrigger", self.max_bytes_per_batch),
        )
        if starting_offsets == "earliest":
            return records
        backlog_end = get_or_compute(
            Folder(spark, checkpoint), "backlog_end", lambda: self._last_appended(spark)
        )
        return records.filter(
            F.col("appended_at") > F.timestamp_micros(F.lit(backlog_end))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""
        return self._load(spark, spark.read)

    def publish(self, messages: DataFrame) -> None:
        """Append each row's `value` as a line of text."""
        if self.format != "text":
            raise ValueError("messages can be published only to a folder of text files")
        messages.select("value").write.mode("append").text(self.path)

    def _last_appended(self, spark: SparkSession) -> int:
        latest_micros = (
            self.read(spark).agg(F.unix_micros(F.max("appended_at"))).first()[0]
        )
        return _MIN_TIMESTAMP if latest_micros is None else latest_micros

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        path = self.path
        if Folder(spark, path).is_file():
            # The file stream source rejects a single-file path, but accepts a glob matching only that file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        reader = reader.option("recursiveFileLookup", True)
        if self.format == "parquet":
            return reader.schema(RECORD_SCHEMA).parquet(path)
        return reader.text(path).selectExpr(
            "CAST(NULL AS bigint) AS partition_id",
            "CAST(NULL AS bigint) AS record_offset",
            "_metadata.file_modification_time AS appended_at",
            "value",
        )


StreamSource = TopicFeed | FolderFeed
