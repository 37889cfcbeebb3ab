"""The three call-grain fact tables and their load guards.

A fact batch is the completed calls, one document per call (latest landed).
Natural ids are swapped for surrogate keys of the dimensions' active rows;
a load is refused (nothing written) if the fact table already holds one of
the batch's interaction ids, or if a non-empty batch matches no row of a
looked-up dimension. In ``skip`` mode already-loaded ids are left out, so a
restarted load appends only what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.operators.keys import LoadRefused, Lookup, dup_guard, match_counts, resolve_keys
from switchboard.plans import calls as P
from switchboard.plans import dimensions as D
from switchboard.store import Store

# Every call of the silver extract is a call-centre call of product 1 on
# channel 1.
DEFAULT_PRODUCT_ID = 1
DEFAULT_CHANNEL_ID = 1


def lookups(fact: str) -> list[Lookup]:
    agent = Lookup("user_id", "agent", F.col("agent_id_id"))
    org = Lookup("organisation_id", "org", F.col("organisation_id_id"))
    product = Lookup("product_id", "product", F.lit(DEFAULT_PRODUCT_ID))
    channel = Lookup("channel_id", "channel", F.lit(DEFAULT_CHANNEL_ID))
    crm = Lookup("customer_id", "crm", C.customer_draw("request_id"))
    client = Lookup("client_id", "client", F.col("customer_id_id"))
    return {
        "workforce": [agent, org, product, channel],
        "interaction": [crm, agent, product, org, channel, client],
        "experience": [crm, product, org, channel],
        "contact": [Lookup("user_id", "agent", F.col("agent_id")), Lookup("client_id", "client", F.col("client_id")),
                    Lookup("customer_id", "crm", F.col("customer_id")), Lookup("organisation_id", "org", F.col("organisation_id")),
                    Lookup("product_id", "product", F.col("product_id")), Lookup("channel_id", "channel", F.col("channel_id"), ("channel_name",))],
    }[fact]


FACTS = ("workforce", "interaction", "experience")


def _key(name: str) -> Column:
    return F.col(f"_key_{name}").cast("bigint").alias(name)


def experience_scores() -> list[Column]:
    """csat_score, ces_score and nps_score of the experience fact.

    The scores are stand-in draws keyed by the call id alone, so they can be
    computed from the call batch without the key lookups of the load.
    """
    k = F.col("request_id")
    return [C.truncated_score(C.score_draw(k, "customer_satisfaction_rates")).alias("csat_score"),
            C.truncated_score(C.score_draw(k, "customer_effort_score")).alias("ces_score"),
            C.truncated_score(C.score_draw(k, "NPS_Score")).alias("nps_score")]


def contact_columns() -> list[Column]:
    """One contact over a channel other than calls, with all that the three facts take from it."""
    agent, customer = C.sentiment_top("agent_sentiment"), C.sentiment_top("customer_sentiment")
    return [
        F.col("contact_id").cast("bigint").alias("interaction_id"), *map(_key, (
            "user_id", "client_id", "customer_id", "organisation_id", "product_id", "channel_id")),
        F.col("_channel_id_channel_name").alias("interaction_channel"),
        F.col("started_at").alias("interaction_date"), F.col("status").alias("interaction_status"),
        F.col("transferred").alias("interaction_transferred"), "escalation", "escalation_reason",
        C.intent_text("intents").alias("customer_intent"), F.col("body").alias("full_transcript"),
        F.col("language").alias("language_detection"),
        agent["label"].alias("agent_sentiment"), agent["score"].alias("agent_sentiment_score"),
        customer["label"].alias("customer_sentiment"), customer["score"].alias("customer_sentiment_score"),
        *[C.truncated_score(s).alias(s) for s in ("csat_score", "ces_score", "nps_score")]]


# Columns of each fact table, filled from calls or from contacts; the other kind leaves null what it lacks.
FACT_SCHEMAS = {
    "workforce": "interaction_id bigint, user_id bigint, organisation_id bigint, product_id bigint, channel_id bigint, processes string, "
                 "agent_final_tone string, agent_keyword string, agent_sentiment string, agent_sentiment_score double, "
                 "average_compliance_score double, ai_feedback string, ai_feedback_reason string, manual_feedback string, "
                 "manual_rating bigint, agent_transcript string",
    "interaction": "interaction_id bigint, interaction_file_id string, customer_id bigint, user_id bigint, product_id bigint, "
                   "organisation_id bigint, channel_id bigint, client_id bigint, department string, wait_time string, hold_time string, "
                   "dead_air string, interaction_duration string, interaction_type string, interaction_date timestamp, "
                   "interaction_channel string, interaction_status string, interaction_transferred string, customer_intent string, "
                   "self_service string, full_transcript string, escalation string, escalation_reason string, language_detection string",
    "experience": "interaction_id bigint, customer_id bigint, product_id bigint, organisation_id bigint, channel_id bigint, "
                  "csat_score bigint, ces_score bigint, nps_score bigint, customer_rating string, customer_churn string, "
                  "customer_intent string, customer_final_tone string, customer_keywords string, customer_sentiment string, "
                  "customer_sentiment_score double, customer_transcript string",
}


def as_fact(rows: DataFrame, fact: str) -> DataFrame:
    """Rows under the columns of a fact table, null where they have none."""
    fields = [f.strip().split(" ") for f in FACT_SCHEMAS[fact].split(",")]
    return rows.select(*[(F.col(n) if n in rows.columns else F.lit(None)).cast(t).alias(n) for n, t in fields])


def _fact_columns(fact: str) -> list[Column]:
    if fact == "contact":
        return contact_columns()
    agent_top = C.sentiment_top("tone_data.Sentiment.agent_sentiment")
    cust_top = C.sentiment_top("tone_data.Sentiment.customer_sentiment")
    iid = F.col("request_id").cast("bigint").alias("interaction_id")
    if fact == "workforce":
        return [
            iid, _key("user_id"), _key("organisation_id"), _key("product_id"), _key("channel_id"),
            C.strip_brackets("processes").alias("processes"),
            F.col("tone_data.agent_final_tone").alias("agent_final_tone"),
            C.keyword_text("tone_data.keywords_tracking.agent_keywords_tracking").alias("agent_keyword"),
            agent_top["label"].alias("agent_sentiment"),
            agent_top["score"].alias("agent_sentiment_score"),
            F.col("compliance_data.average_maximum_score").alias("average_compliance_score"),
            F.col("compliance_data.call_tagging.tag").alias("ai_feedback"),
            F.col("compliance_data.call_tagging.reason_of").alias("ai_feedback_reason"),
            F.lit("").alias("manual_feedback"),
            F.lit(None).cast("bigint").alias("manual_rating"),
            C.utterances_text("tone_data.transcript.AGENT").alias("agent_transcript"),
        ]
    if fact == "interaction":
        esc, reason = C.escalation_draw("request_id")
        return [
            iid, F.col("interaction_id").alias("interaction_file_id"),
            _key("customer_id"), _key("user_id"), _key("product_id"), _key("organisation_id"),
            _key("channel_id"), _key("client_id"),
            F.lit("customer_support").alias("department"),
            F.lit("00:00:00.00").alias("wait_time"), F.lit("00:00:00.00").alias("hold_time"),
            F.coalesce(F.col("tone_data.dead_air_res"), F.lit("")).alias("dead_air"),
            F.coalesce(F.col("duration"), F.lit("")).alias("interaction_duration"),
            F.lit(None).cast("string").alias("interaction_type"),
            C.call_time("original_date").alias("interaction_date"),
            F.lit("call").alias("interaction_channel"),
            F.lit("received").alias("interaction_status"),
            F.lit("").alias("interaction_transferred"),
            C.intent_text("tone_data.level_1").alias("customer_intent"),
            F.lit("no").alias("self_service"),
            C.full_text("tone_data.transcript.full").alias("full_transcript"),
            esc.alias("escalation"), reason.alias("escalation_reason"),
            F.col("language_detection"),
        ]
    k = F.col("request_id")
    return [
        iid, _key("customer_id"), _key("product_id"), _key("organisation_id"), _key("channel_id"),
        *experience_scores(),
        C.score_draw(k, "customer_rating").alias("customer_rating"),
        F.lit(None).cast("string").alias("customer_churn"),
        C.intent_text("tone_data.level_1").alias("customer_intent"),
        F.col("tone_data.cust_final_tone").alias("customer_final_tone"),
        C.keyword_text("tone_data.keywords_tracking.customer_keywords_tracking").alias("customer_keywords"),
        cust_top["label"].alias("customer_sentiment"),
        cust_top["score"].alias("customer_sentiment_score"),
        C.utterances_text("tone_data.transcript.CUSTOMER").alias("customer_transcript"),
    ]


def build_fact(batch: DataFrame, fact: str, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of a call batch with surrogate keys resolved."""
    resolved = resolve_keys(batch, lookups(fact), dims, D.SPECS)
    return resolved.select(*_fact_columns(fact))


def check_matches(batch: DataFrame, fact: str, dims: dict[str, DataFrame]) -> DataFrame:
    return match_counts(batch, lookups(fact), dims, D.SPECS).select(
        F.lit(fact).alias("fact"), "dimension", "rows", "matched", "unmatched", "fails")


def load_fact(store: Store, fact: str, batch: DataFrame, dims: dict[str, DataFrame],
              mode: str = "fail") -> DataFrame:
    """Guard and append one fact table; returns the table after the load."""
    _refuse_unmatched(batch, fact, dims)
    return store.append(f"{fact}_fact", _not_loaded(store, fact, build_fact(batch, fact, dims), mode))


def _refuse_unmatched(batch: DataFrame, fact: str, dims: dict[str, DataFrame]) -> None:
    failing = check_matches(batch, fact, dims).filter("fails").collect()
    if failing:
        names = ", ".join(r["dimension"] for r in failing)
        raise LoadRefused(f"{fact} load refused: batch matches no row of {names}")


def _not_loaded(store: Store, fact: str, rows: DataFrame, mode: str) -> DataFrame:
    table = f"{fact}_fact"
    existing = store.read(table) if store.exists(table) else None
    return dup_guard(rows, existing, mode=mode, refusals=store.path(f"refused/{table}_{uuid.uuid4().hex}"))


def load_contacts(store: Store, contacts: DataFrame, dims: dict[str, DataFrame], mode: str = "fail") -> DataFrame:
    """Append contacts, one row each, to the three facts; returns the rows in full.

    Both guards look at all three facts before any of them is written. ``contacts``
    holds one document per contact_id.
    """
    _refuse_unmatched(contacts, "contact", dims)
    rows = store.write(f"contact_rows_{uuid.uuid4().hex}", build_fact(contacts, "contact", dims))
    parts = {fact: _not_loaded(store, fact, as_fact(rows, fact), mode) for fact in FACTS}
    for fact, part in parts.items():
        store.append(f"{fact}_fact", part)
    return rows


def fact_inputs(spark: SparkSession, tables_dir: str, job: str) -> tuple[Store, DataFrame, dict]:
    """A fresh store with the six dimensions built, and the call batch."""
    store = Store.for_job(spark, job)
    dims = D.build_all(spark, tables_dir, store)
    batch = store.write("call_batch", P.completed_calls(spark, tables_dir))
    return store, batch, dims


def fact_load(spark: SparkSession, tables_dir: str, fact: str) -> DataFrame:
    store, batch, dims = fact_inputs(spark, tables_dir, f"{fact}_fact_load")
    return load_fact(store, fact, batch, dims)


def workforce_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_load(spark, tables_dir, "workforce")


def interaction_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_load(spark, tables_dir, "interaction")


def experience_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_load(spark, tables_dir, "experience")


def fact_load_rerun_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three facts, then load them again in skip mode: no duplicates."""
    store, batch, dims = fact_inputs(spark, tables_dir, "fact_load_rerun")
    for fact in FACTS:
        load_fact(store, fact, batch, dims, mode="fail")
    parts = []
    for fact in FACTS:
        table = load_fact(store, fact, batch, dims, mode="skip")
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("interaction_id").alias("ids"))
                     .select(F.lit(fact).alias("fact"), "rows", "ids"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, batch, dims = fact_inputs(spark, tables_dir, "dimension_match_check")
    parts = [check_matches(batch, fact, dims) for fact in FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unmatched_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural ids of the batch without an active dimension row (null ids too)."""
    store, batch, dims = fact_inputs(spark, tables_dir, "unmatched_key_report")
    parts = []
    for dim, col in (("agent", "agent_id_id"), ("client", "customer_id_id"), ("org", "organisation_id_id")):
        spec = D.SPECS[dim]
        keys = D.scd2.active(dims[dim]).select(F.col(spec.natural_key).alias("natural_id")).distinct()
        ids = batch.select(F.col(col).cast("bigint").alias("natural_id"))
        missing = ids.join(keys, "natural_id", "left_anti")
        parts.append(missing.groupBy("natural_id").agg(F.count(F.lit(1)).alias("calls"))
                     .select(F.lit(dim).alias("dimension"), "natural_id", "calls"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def active_key_uniqueness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys with more than one active version in any dimension."""
    store = Store.for_job(spark, "active_key_uniqueness")
    dims = D.build_all(spark, tables_dir, store)
    parts = [D.scd2.uniqueness_report(dims[n], s)
             .select(F.lit(n).alias("dimension"), F.col(s.natural_key).cast("bigint").alias("natural_key"),
                     "active_rows")
             for n, s in D.SPECS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Calls landed before this instant form the already-loaded fact table of the
# duplicate-guard report.
GUARD_CUTOFF = "2024-07-01 00:00:00"


def fact_duplicate_guard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction ids of the incoming batch already in the fact table.

    The guard takes in the whole batch or nothing; the report has the ids for
    which it refused the batch, and no row if it did not.
    """
    store = Store.for_job(spark, "duplicate_guard")
    calls = P.completed(P.read_calls(spark, tables_dir)).filter(F.col("request_id").isNotNull())
    existing = (calls.filter(F.col("landed_at") < F.to_timestamp(F.lit(GUARD_CUTOFF)))
                .groupBy(F.col("request_id").alias("interaction_id"))
                .agg(F.min("landed_at").alias("first_landed")))
    incoming = (calls.groupBy(F.col("request_id").alias("interaction_id"))
                .agg(F.count(F.lit(1)).alias("incoming_rows")))
    refused = store.path("refused")
    try:
        dup_guard(incoming, existing, refusals=refused)
    except LoadRefused:
        pass  # the refusal table says for which ids
    return spark.read.parquet(refused).join(existing, "interaction_id").join(incoming, "interaction_id").select(
        "interaction_id", "first_landed", "incoming_rows")


# Ids of the incoming completed calls already loaded before the cut-off.
DUPLICATE_GUARD_SQL = """
WITH c AS (SELECT * FROM call_docs WHERE process_status = 'Process Completed' AND request_id IS NOT NULL),
e AS (SELECT request_id, min(landed_at) AS first_landed FROM c
      WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY request_id),
i AS (SELECT request_id, count(*) AS incoming_rows FROM c GROUP BY request_id)
SELECT e.request_id AS interaction_id, first_landed, incoming_rows FROM e JOIN i USING (request_id)
"""
