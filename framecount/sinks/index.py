"""Count documents for the search index behind the dashboard.

A document is the JSON text ``{"t":"<UTC time>","count":N}`` with the time in
the form ``yyyy-MM-dd'T'HH:mm:ss.SSS+0000``. Every document has a stable id
built from the camera and capture time, so writing the same counts again
replaces documents instead of adding copies.

With the Elasticsearch Spark connector on the classpath, :func:`write_index`
writes through it with ``es.mapping.id`` set to the id. Without it, the bulk
requests (an action line and a source line per document) are written as
newline-delimited JSON files that the bulk API accepts as they are, and
:func:`read_index` replays such files into the index's final state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framecount.functions import times

DEFAULT_INDEX = "analysis"


def utc_text(ts_ms: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` for an epoch-ms instant, independent of the session zone."""
    return F.concat(F.date_format(times.utc_wall(ts_ms), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000"))


def doc_id(*parts: Column) -> Column:
    """A stable document id from key columns; null parts are spelled ``null``."""
    return F.concat_ws(":", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])


def count_documents(counts: DataFrame, id_columns: tuple[str, ...] = ("camera_id", "ts_ms")) -> DataFrame:
    """``camera_id, ts_ms, doc_id, document`` for count rows ``(camera_id, ts_ms, count)``."""
    doc = F.to_json(F.struct(utc_text(F.col("ts_ms")).alias("t"), F.col("count").cast("long").alias("count")))
    return counts.select(
        "camera_id",
        "ts_ms",
        doc_id(*[F.col(c) for c in id_columns]).alias("doc_id"),
        doc.alias("document"),
    )


def bulk_lines(docs: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk-API request text per document: an ``index`` action by id, then the source with its keys."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    batch = (
        [F.lit(',"batch_id":'), F.col("batch_id").cast("string")] if "batch_id" in docs.columns else []
    )
    source = F.concat(
        F.expr("substring(document, 1, length(document) - 1)"),
        F.lit(',"camera_id":'),
        F.coalesce(F.col("camera_id").cast("string"), F.lit("null")),
        F.lit(',"ts_ms":'),
        F.col("ts_ms").cast("string"),
        *batch,
        F.lit("}"),
    )
    return docs.select(F.concat_ws("\n", action, source).alias("value"))


def write_index(
    docs: DataFrame,
    path: str | None,
    index: str = DEFAULT_INDEX,
    es_options: dict | None = None,
    mode: str = "append",
) -> None:
    """Write documents to the index by id (connector), or as bulk NDJSON files under ``path``.

    ``mode="overwrite"`` replaces the files under ``path``; streaming jobs use
    one path per micro-batch so that a replayed batch rewrites its own files.
    """
    if es_options is not None:
        (
            docs.withColumn("body", F.from_json("document", "t string, count long"))
            .select("doc_id", "camera_id", "body.t", "body.count")
            .write.format("org.elasticsearch.spark.sql")
            .options(**es_options)
            .option("es.mapping.id", "doc_id")
            .option("es.write.operation", "index")
            .mode("append")
            .save(index)
        )
        return
    bulk_lines(docs, index).write.mode(mode).text(path)


_SOURCE = T.StructType(
    [
        T.StructField("t", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("camera_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Replay bulk NDJSON files into the index state: one document per id.

    Source lines carry ``camera_id`` and ``ts_ms``, from which the id is
    derived. Of several documents with one id the last written file's counts.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_modification_time").alias("written"))
    src = lines.filter(F.get_json_object("value", "$.index").isNull()).select(
        F.from_json("value", _SOURCE).alias("s"), "written"
    )
    ident = F.when(
        F.col("s.batch_id").isNull(), doc_id(F.col("s.camera_id"), F.col("s.ts_ms"))
    ).otherwise(doc_id(F.col("s.batch_id"), F.col("s.camera_id"), F.col("s.ts_ms")))
    docs = src.select(
        F.col("s.camera_id").alias("camera_id"),
        F.col("s.ts_ms").alias("ts_ms"),
        F.col("s.batch_id").alias("batch_id"),
        ident.alias("doc_id"),
        F.to_json(F.struct(F.col("s.t").alias("t"), F.col("s.count").alias("count"))).alias("document"),
        "written",
    )
    columns = ["camera_id", "ts_ms", "batch_id", "document"]
    return docs.groupBy("doc_id").agg(F.max_by(F.struct(*columns), F.struct("written", "document")).alias("last")).select(
        *(f"last.{c}" for c in columns[:3]), "doc_id", "last.document"
    )
