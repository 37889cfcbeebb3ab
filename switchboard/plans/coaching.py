"""What quality reviewers and team leads need to coach agents: calls to listen to, and
agents whose compliance fell. Calls are completed calls, the latest document of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.plans import calls as P
from switchboard.sources.tables import read_table

DRAWN = 5  # calls to review for each agent and month
EARLIER_MONTHS = 3  # an agent's own recent level


def _calls_by_month(spark: SparkSession, tables_dir: str, **more: Column) -> DataFrame:
    """(call_id, agent_id, month) of calls with a known agent and time."""
    month = F.trunc(F.to_date(C.call_time("original_date")), "month")
    return P.completed_calls(spark, tables_dir).select(
        F.col("request_id").alias("call_id"), F.col("agent_id_id").cast("bigint").alias("agent_id"), month.alias("month"),
        *(c.alias(name) for name, c in more.items())).filter("agent_id IS NOT NULL AND month IS NOT NULL")


def qa_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five random calls of each agent and month with the agent's reviewer.

    The draw depends on the call id alone, through a hash, so that a rerun hands out the
    same calls and every call of an agent's month has the same chance.
    """
    draw = Window.partitionBy("agent_id", "month").orderBy(C.unit_draw("call_id", "quality_review"), "call_id")
    drawn = _calls_by_month(spark, tables_dir).withColumn("place", F.row_number().over(draw)).filter(F.col("place") <= DRAWN)
    reviewers = read_table(spark, tables_dir, "agent_docs").groupBy(F.col("user_id").alias("agent_id")).agg(
        F.min("qa_id").cast("bigint").alias("reviewer_id"))
    return drawn.join(reviewers, "agent_id", "left").select("call_id", "agent_id", "month", "reviewer_id")


def agent_compliance_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean compliance per agent and month, and whether it fell below the agent's own level.

    The level is that of the three calendar months before. A month is flagged if it lies
    more than two standard errors below. Calls are summed up by month first, so the
    window sees a row for each month and an agent with very many calls costs no more.
    """
    score = F.col("compliance_data.average_maximum_score").cast("double")
    finite = ~F.isnan("score") & (F.abs("score") < float("inf"))
    months = _calls_by_month(spark, tables_dir, score=score).filter(finite).groupBy("agent_id", "month").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("score").alias("avg_compliance"),
        (F.var_pop("score") * F.count(F.lit(1))).alias("squares"))
    before = Window.partitionBy("agent_id").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-EARLIER_MONTHS, -1)
    level = months.withColumn("earlier", F.collect_list(F.struct("calls", "avg_compliance", "squares")).over(before)) \
        .withColumn("earlier_calls", F.coalesce(F.sum("calls").over(before), F.lit(0))) \
        .withColumn("earlier_avg", F.sum(F.col("calls") * F.col("avg_compliance")).over(before) / F.sum("calls").over(before))
    apart = lambda m: m["squares"] + m["calls"] * (m["avg_compliance"] - F.col("earlier_avg")) ** 2
    spread = F.sqrt(F.aggregate("earlier", F.lit(0.0), lambda total, m: total + apart(m)) / (F.col("earlier_calls") - 1))
    fall = F.col("earlier_avg") - F.col("avg_compliance")
    below = (fall > 0.001) & (fall > 2 * spread * F.sqrt(1 / F.col("calls") + 1 / F.col("earlier_calls")))
    return level.select("agent_id", "month", "calls", "avg_compliance", "earlier_calls", "earlier_avg",
                        F.when(F.col("earlier_calls") >= 2, below).otherwise(False).alias("alert"))
