"""Streaming jobs over call documents as they land.

Both jobs read a folder of call-document Parquet files as a file stream,
keep their state in a checkpoint, and write each micro-batch's result into a
folder named by its batch id (overwritten if the batch is replayed after a
failure), so results are exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.functions import calls as C
from switchboard.store import Store

# Documents landing more than this long after the call are not counted.
LATE_LIMIT = "INTERVAL 48 HOURS"


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink}/batch_id={batch_id}"


def hourly_volume(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                  sink: str, files_per_trigger: int = 2) -> DataFrame:
    """Completed calls per organisation and call-time hour, from a file stream.

    A document counts when its call time parses and it landed at most 48
    hours after the call; each request id counts once, at its earliest counting
    document. Files may come in any order: no watermark drops a document, only
    its own lateness does. Micro-batches keep a slim row per counting document;
    when the stream has taken all files, windows that are new or have changed
    are appended to the windows table, whose latest row per window is returned.
    """
    docs = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))
    counting = (docs.filter(F.col("process_status") == C.COMPLETED)
                .withColumn("call_time", C.call_time("original_date"))
                .filter(F.col("call_time").isNotNull()
                        & (F.col("landed_at") <= F.col("call_time") + F.expr(LATE_LIMIT)))
                .select("request_id", "landed_at", "call_time",
                        F.col("organisation_id_id").alias("organisation_id")))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _earliest(batch).write.mode("overwrite").parquet(_batch_dir(f"{sink}/documents", batch_id))

    query = (counting.writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()

    w = F.window("call_time", "1 hour")
    counts = (_earliest(spark.read.parquet(f"{sink}/documents")).groupBy("organisation_id", w.alias("w"))
              .agg(F.count(F.lit(1)).alias("calls"))
              .select("organisation_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "calls"))
    run = 0
    if Store(spark, sink).exists("windows"):
        run = spark.read.parquet(f"{sink}/windows").agg(F.max("batch_id")).first()[0] + 1
        known = latest_rows(spark, f"{sink}/windows", ["organisation_id", "window_start"])
        same = [counts[c].eqNullSafe(known[c]) for c in ("organisation_id", "window_start", "calls")]
        counts = counts.join(known, same[0] & same[1] & same[2], "left_anti")
    if not run or not counts.isEmpty():
        counts.write.parquet(_batch_dir(f"{sink}/windows", run))
    return latest_rows(spark, f"{sink}/windows", ["organisation_id", "window_start"])


def _earliest(docs: DataFrame) -> DataFrame:
    """The earliest landed document of each request id."""
    first = F.min(F.struct("landed_at", "call_time", "organisation_id")).alias("first")
    return docs.groupBy("request_id").agg(first).select("request_id", "first.*")


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest micro-batch."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def agent_sentiment_totals(spark: SparkSession, source: str, schema: T.StructType,
                           checkpoint: str, sink: str, files_per_trigger: int = 2) -> DataFrame:
    """Running customer-sentiment totals per agent; a call's later document
    replaces its earlier one.

    Each micro-batch keeps, per request id, its newest completed document;
    it looks up the currently counted version of those ids (written by
    earlier batches, pruned by a semi join) and writes per-agent deltas:
    minus the replaced version, plus the new one. Totals are sums of deltas.
    """
    docs = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))
    top = C.sentiment_top("tone_data.Sentiment.customer_sentiment")
    slim = (docs.filter(F.col("process_status") == C.COMPLETED)
            .select("request_id", "landed_at", F.col("agent_id_id").alias("agent_id"),
                    top["label"].alias("label"), top["score"].alias("score")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("request_id").orderBy(F.col("landed_at").desc())
        newest = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        versions = f"{sink}/versions"
        seen = None
        if Store(spark, sink).exists("versions"):
            seen = spark.read.parquet(versions).filter(F.col("batch_id") < batch_id)
        if seen is not None:
            wp = Window.partitionBy("request_id").orderBy(F.col("landed_at").desc())
            current = (seen.join(newest.select("request_id"), "request_id", "left_semi")
                       .withColumn("_rn", F.row_number().over(wp)).filter("_rn = 1").drop("_rn", "batch_id"))
            joined = newest.join(current.select("request_id", F.col("landed_at").alias("_prev_at")),
                                 "request_id", "left")
            winners = joined.filter(F.col("_prev_at").isNull() | (F.col("landed_at") >= F.col("_prev_at"))
                                    ).drop("_prev_at")
            replaced = current.join(winners.select("request_id"), "request_id", "left_semi")
        else:
            winners, replaced = newest, None
        winners.write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")

        def contrib(df: DataFrame, sign: int) -> DataFrame:
            return df.filter(F.col("agent_id").isNotNull()).select(
                "agent_id", F.lit(sign).alias("calls"),
                (F.col("label").isNotNull().cast("int") * sign).alias("labelled"),
                (F.when(F.col("label") == "NEGATIVE", sign).otherwise(0)).alias("negative"),
                (F.coalesce(F.col("score"), F.lit(0.0)) * sign).alias("score_sum"))

        deltas = contrib(winners, 1)
        if replaced is not None:
            deltas = deltas.unionByName(contrib(replaced, -1))
        (deltas.groupBy("agent_id").agg(*[F.sum(c).alias(c) for c in ("calls", "labelled", "negative", "score_sum")])
         .write.mode("overwrite").parquet(f"{sink}/deltas/batch_id={batch_id}"))

    query = (slim.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    totals = (spark.read.parquet(f"{sink}/deltas").groupBy("agent_id")
              .agg(*[F.sum(c).alias(c) for c in ("calls", "labelled", "negative", "score_sum")]))
    return totals.filter(F.col("calls") > 0).select(
        "agent_id", F.col("calls").cast("bigint"), F.col("labelled").cast("bigint"),
        F.col("negative").cast("bigint"),
        F.when(F.col("labelled") > 0, F.col("score_sum") / F.col("labelled")).alias("avg_customer_score"))
