"""Input tables: the frame-record dump, the camera registry, the snapshot
archive listing, human tile labels, the tile model's node table and the log of
snapshot fetches.

Every reader takes the folder that holds the tables; nothing here names a
particular location. Each table is one Parquet dataset ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from framecount import session

FRAME_RECORDS = "frame_records"
CAMERAS = "cameras"
ARCHIVE_FILES = "archive_files"
TILE_LABELS = "tile_labels"
FOREST_NODES = "forest_nodes"
FETCH_LOG = "fetch_log"

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

# The columns a Kafka source returns, plus the sending camera.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)

# The rows Spark's binaryFile source returns for a folder of snapshots.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def frame_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FRAME_RECORDS)


def cameras(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CAMERAS)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE_FILES)


def tile_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TILE_LABELS)


def forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FOREST_NODES)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FETCH_LOG)


def record_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Frame records from the Parquet files that appear in the folder ``path``."""
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def _table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    table = table_path(folder, name)
    if session.is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def frame_record_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The record table read as a file stream with a fixed schema.

    If the table is a folder, its part files are the stream; otherwise the files
    ``frame_records*.parquet`` in ``folder`` are. New files are picked up as they
    appear, at most ``max_files_per_trigger`` per micro-batch. With a Kafka
    connector installed, :func:`kafka_record_stream` gives the same columns.
    """
    return _table_stream(spark, folder, FRAME_RECORDS, RECORD_SCHEMA, max_files_per_trigger)


def archive_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The stored archive listing read as a file stream, like :func:`frame_record_stream`.

    Each Parquet file holds the binary-file rows of one delivery of snapshots.
    """
    return _table_stream(spark, folder, ARCHIVE_FILES, ARCHIVE_SCHEMA, max_files_per_trigger)


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Frame records from a Kafka topic (needs the Spark Kafka connector on the classpath).

    The source's own columns are kept; ``camera_id`` comes from the header that
    :func:`framecount.sinks.topic.publish_frames` writes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "latest"))
        .option("includeHeaders", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    from pyspark.sql import functions as F

    from framecount.sinks.topic import camera_of

    return reader.load().select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        camera_of(F.col("headers")).alias("camera_id"),
        "headers",
    )
