"""Call documents: reading, de-duplication and flattened per-call views.

Raw call documents may arrive more than once (re-deliveries and re-processed
copies). Analytical jobs work on *completed* calls, one document per call:
the most recently landed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.functions.rows import canonical_row
from switchboard.sources.tables import read_table


def read_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_docs")


def completed(calls: DataFrame) -> DataFrame:
    """Documents whose analysis finished (exact status text)."""
    return calls.filter(F.col("process_status") == C.COMPLETED)


def latest_per_call(calls: DataFrame) -> DataFrame:
    """One document per request_id: the one with the greatest landed_at.

    ``row_number() = 1`` over the key lets Spark apply a partial window group
    limit before the shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("landed_at").desc())
    return (calls.withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


def completed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis batch: completed calls, latest document per call."""
    return latest_per_call(completed(read_calls(spark, tables_dir)))


def call_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call: latest landing time, survivor status, copies and distinct versions."""
    calls = read_calls(spark, tables_dir)
    survivors = latest_per_call(calls).select("request_id", "landed_at", "process_status")
    # A digest of each document goes through the shuffle instead of its transcripts.
    text = F.to_json(canonical_row(calls), {"ignoreNullFields": "false",
                                            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    counts = (calls.select("request_id", F.sha2(text, 256).alias("version")).groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("version").alias("versions")))
    return (survivors.join(counts, "request_id", "inner")
            .select("request_id", "landed_at", "process_status", "rows", "versions"))


def sentiment_top_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant sentiment label and score of agent and customer, per document."""
    calls = read_calls(spark, tables_dir)
    a = C.sentiment_top("tone_data.Sentiment.agent_sentiment")
    c = C.sentiment_top("tone_data.Sentiment.customer_sentiment")
    return calls.select(
        "request_id", "landed_at",
        a["label"].alias("agent_label"), a["score"].alias("agent_score"),
        c["label"].alias("customer_label"), c["score"].alias("customer_score"))


def keyword_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked keywords of agent and customer as one text each, per document."""
    calls = read_calls(spark, tables_dir)
    return calls.select(
        "request_id", "landed_at",
        C.keyword_text("tone_data.keywords_tracking.agent_keywords_tracking").alias("agent_keywords"),
        C.keyword_text("tone_data.keywords_tracking.customer_keywords_tracking").alias("customer_keywords"))


def call_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent, customer and full transcript texts, per document."""
    calls = read_calls(spark, tables_dir)
    return calls.select(
        "request_id", "landed_at",
        C.utterances_text("tone_data.transcript.AGENT").alias("agent_transcript"),
        C.utterances_text("tone_data.transcript.CUSTOMER").alias("customer_transcript"),
        C.full_text("tone_data.transcript.full").alias("full_transcript"))


def intent_keys_per_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected intents of each document as one text."""
    calls = read_calls(spark, tables_dir)
    return calls.select("request_id", "landed_at",
                        C.intent_text("tone_data.level_1").alias("customer_intent"))


def intent_keys_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intent seen in the batch of completed calls, as one text.

    Distinct keys are found by a grouped aggregation (map-side partial
    distinct), so only one row per intent reaches the final single-row step.
    """
    calls = completed(read_calls(spark, tables_dir))
    keys = (calls.select(F.explode(F.map_keys("tone_data.level_1")).alias("intent"))
            .distinct())
    return (keys.agg(F.array_sort(F.collect_list("intent")).alias("_k"))
            .select(F.array_join("_k", ", ").alias("intents"),
                    F.size("_k").cast("bigint").alias("distinct_intents")))


def duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call duration and dead air in seconds, per document."""
    calls = read_calls(spark, tables_dir)
    return calls.select("request_id", "landed_at",
                        C.duration_seconds("duration").alias("duration_s"),
                        C.duration_seconds("tone_data.dead_air_res").alias("dead_air_s"))


def synthetic_call_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible stand-in experience scores and CRM customer per completed call."""
    calls = completed(read_calls(spark, tables_dir))
    k = F.col("request_id")
    return calls.select(
        k.alias("call_id"),
        C.customer_draw(k).alias("customer_id"),
        C.score_draw(k, "customer_satisfaction_rates").alias("customer_satisfaction_rates"),
        C.score_draw(k, "customer_effort_score").alias("customer_effort_score"),
        C.score_draw(k, "NPS_Score").alias("NPS_Score"),
        C.score_draw(k, "customer_rating").alias("customer_rating"))


def escalation_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible stand-in escalation flag and reason per completed call."""
    calls = completed(read_calls(spark, tables_dir))
    esc, reason = C.escalation_draw("request_id")
    return calls.select(F.col("request_id").alias("call_id"),
                        esc.alias("escalation"), reason.alias("escalation_reason"))


# Every intent key of the completed calls, as one sorted text.
INTENT_KEYS_BATCH_SQL = """
WITH k AS (SELECT DISTINCT unnest(map_keys(tone_data.level_1)) AS intent
           FROM call_docs WHERE process_status = 'Process Completed')
SELECT coalesce(string_agg(intent, ', ' ORDER BY intent COLLATE C), '') AS intents,
       count(intent) AS distinct_intents FROM k
"""

