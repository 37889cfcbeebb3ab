"""Early warning of calls that are going to end with an unhappy customer.

A logistic model looks at the mood of customer and agent in a call's first segments, so
that a supervisor can step in while the call goes on. It learns from calls whose
``request_id % 5`` is not 0; the others show how good it is. The fitted pipeline is saved,
and ``risk`` applies it to the first segments of running calls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.sources.tables import read_table
from switchboard.store import Store

EARLY = 3  # segments heard before a warning
MOODS = ("NEGATIVE", "POSITIVE")
SPEAKERS = ("CUSTOMER", "AGENT")
FEATURES = [f"{who}_{part}_{mood}".lower() for who in SPEAKERS for part in ("mean", "last") for mood in MOODS]


def first_segments(segments: DataFrame) -> DataFrame:
    """(call_id, features...) of every call with a segment among the first ``EARLY``.

    A speaker who has not been heard, or without a score, counts as neither happy nor unhappy.
    """
    def score(mood: str) -> Column:
        found = F.try_element_at("sentiment", F.lit(mood))
        return F.when(~F.isnan(found), F.greatest(F.lit(0.0), F.least(F.lit(1.0), found)))

    def parts(who: str, mood: str) -> list[Column]:
        said = F.when(F.col("speaker") == who, score(mood))
        last = F.max(F.when(said.isNotNull(), F.struct("segment_no", said.alias("score"))))["score"]
        return [F.coalesce(value, F.lit(1 / 3)).alias(f"{who}_{part}_{mood}".lower()) for part, value in (("mean", F.avg(said)), ("last", last))]

    return segments.where(F.col("segment_no") <= EARLY).groupBy(F.col("request_id").alias("call_id")) \
        .agg(*(c for who in SPEAKERS for mood in MOODS for c in parts(who, mood)))


def endings(segments: DataFrame) -> DataFrame:
    """(call_id, ended_negative): the customer's last label after the first segments.

    If the last segment has several labels, the one that sorts first counts.
    """
    labelled = segments.where((F.col("speaker") == "CUSTOMER") & (F.col("segment_no") > EARLY)) \
        .select(F.col("request_id").alias("call_id"), "segment_no", C.sentiment_top("sentiment")["label"].alias("label")).where("label IS NOT NULL")
    last = F.min(F.struct((-F.col("segment_no")).alias("back"), "label"))["label"]
    return labelled.groupBy("call_id").agg((last == "NEGATIVE").alias("ended_negative"))


def learn(calls: DataFrame) -> PipelineModel | None:
    """Model of ``ended_negative`` from the features; None if no call has a known ending."""
    known = calls.where("ended_negative IS NOT NULL").withColumn("label", F.col("ended_negative").cast("double"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]).fit(known)


def risk(calls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``calls`` with the probability that each ends with an unhappy customer (one half without a model)."""
    if model is None:
        return calls.withColumn("risk", F.lit(0.5))
    return model.transform(calls).withColumn("risk", F.round(vector_to_array("probability")[1], 9)).drop("features", "rawPrediction", "probability", "prediction")


def sour_call_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call's risk after its first segments, and how it ended."""
    store = Store.for_job(spark, "sour_call_warning")
    segments = read_table(spark, tables_dir, "call_segments")
    calls = store.write("calls", first_segments(segments).join(endings(segments), "call_id", "left").sortWithinPartitions("call_id"))
    model = learn(calls.where("call_id % 5 <> 0"))
    if model is not None:
        model.write().save(store.path("model"))
        model = PipelineModel.load(store.path("model"))
    return risk(calls, model).select("call_id", "risk", "ended_negative")
