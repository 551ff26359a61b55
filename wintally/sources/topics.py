"""Message topics: a Kafka topic, or a folder of Parquet files standing in for one.

Both deliver rows with the columns of a Kafka source (key, value, topic,
partition, offset, timestamp, timestampType) and accept rows with ``key``
and ``value`` to publish.  The folder form lets the same jobs run where no
broker is reachable: publishing appends one Parquet file set per call and
assigns offsets that grow with each call; a stream over the folder picks up
new files as they arrive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import TOPIC_SCHEMA

UNKNOWN = -1  # noted where the next offset has to be looked up in the files
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


@dataclass
class KafkaTopic:
    """A Kafka topic.  Needs the Spark Kafka connector on the classpath."""

    servers: str
    name: str
    options: dict = field(default_factory=dict)

    def source_options(self, starting: str = "latest") -> dict:
        """Options of a source that tolerates expired offsets (``failOnDataLoss`` off)."""
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting,
            "failOnDataLoss": "false",
        }
        opts.update(self.options)
        return opts

    def sink_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        opts.update(self.options)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.source_options("earliest")).load()

    def read_stream(self, spark: SparkSession, starting: str = "latest", max_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.source_options(starting))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()

    def publish(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").options(**self.sink_options()).save()


@dataclass
class FolderTopic:
    """A folder of Parquet files with the columns of a Kafka source."""

    path: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path)

    def read_stream(self, spark: SparkSession, starting: str = "earliest", max_per_trigger: int | None = None) -> DataFrame:
        """A stream over the folder, oldest files first.

        A new checkpoint starts from the earliest file (a folder has no
        "latest" position); a resumed one goes on after the files it has
        recorded.  Files that vanish before they are read are skipped.
        """
        if starting != "earliest":
            raise ValueError("a folder topic can only be read from its earliest file")
        reader = spark.readStream.schema(TOPIC_SCHEMA).option("ignoreMissingFiles", "true")
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        return reader.parquet(self.path)

    def append(self, messages: DataFrame, files: int | None = None) -> None:
        """Append messages that already carry every topic column.

        With ``files`` the messages are cut into that many files by ranges of
        (partition, offset), so a stream reading a few files per trigger sees
        them in several micro-batches.
        """
        out = messages.select(*TOPIC_COLUMNS)
        if files:
            out = out.repartitionByRange(files, "partition", "offset")
        self._write(out)

    def append_in_order(self, messages: DataFrame) -> None:
        """Append messages that carry every topic column, in one parallel write whose
        files each hold a range of (partition, offset), in order."""
        out = messages.select(*TOPIC_COLUMNS)
        self._write(out.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset"))

    def _write(self, rows: DataFrame) -> None:
        """Append rows, and note the offset after the largest one beside the folder.

        The note is void while a write is under way, so one that fails halfway makes the
        next publish look into the files again.
        """
        spark, seen = rows.sparkSession, Observation()
        before = self._noted_offset(spark)
        self._note_offset(spark, UNKNOWN)
        rows.observe(seen, F.max("offset").alias("last")).write.mode("append").parquet(self.path)
        if before != UNKNOWN:
            last = seen.get["last"]
            self._note_offset(spark, before if last is None else max(before, last + 1))

    def _note(self, spark: SparkSession):
        folder, _, name = self.path.rstrip("/").rpartition("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_{name}_next_offset")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _noted_offset(self, spark: SparkSession) -> int:
        """The next offset as noted; 0 for a topic without messages."""
        files, note = self._note(spark)
        if not files.exists(note):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
            return UNKNOWN if files.exists(folder) else 0
        data = files.open(note)
        try:
            return data.readLong()
        finally:
            data.close()

    def _note_offset(self, spark: SparkSession, offset: int) -> None:
        files, note = self._note(spark)
        data = files.create(note, True)
        data.writeLong(offset)
        data.close()

    def _next_offset(self, spark: SparkSession) -> int:
        """The offset after the largest one in the folder."""
        noted = self._noted_offset(spark)
        if noted == UNKNOWN:
            try:
                last = spark.read.schema(TOPIC_SCHEMA).parquet(self.path).agg(F.max("offset")).first()[0]
            except AnalysisException:  # nothing published yet
                last = None
            noted = 0 if last is None else last + 1
            self._note_offset(spark, noted)
        return noted

    def publish(self, messages: DataFrame) -> None:
        """Append ``key``/``value`` messages, as a broker would receive them.

        Offsets are unique and start after the largest one in the folder, so
        later publishes order after earlier ones.  One process publishes at a
        time.  All messages of one call share one broker time.
        """
        value = F.col("value")
        if dict(messages.dtypes).get("value") == "string":
            value = F.encode(value, "UTF-8")
        key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
        out = messages.select(
            key.alias("key"),
            value.alias("value"),
            F.lit(self.name).alias("topic"),
            F.lit(0).alias("partition"),
            (F.lit(self._next_offset(messages.sparkSession)).cast("long") + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        self._write(out)
