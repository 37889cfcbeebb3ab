"""Calls together with contacts over the other channels, outcomes and segments.

Calls are completed calls, the latest document of each; contacts likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.plans import calls as P
from switchboard.plans import dimensions as D
from switchboard.plans import facts
from switchboard.plans.facts import DEFAULT_CHANNEL_ID
from switchboard.sources.tables import read_table
from switchboard.store import Store

DAY_US = 86_400_000_000
JOURNEY_DAYS = 7  # a client who comes back within so many days goes on with the same matter


def latest_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per contact_id: the one with the greatest landed_at."""
    newest = Window.partitionBy("contact_id").orderBy(F.desc("landed_at"))
    return (read_table(spark, tables_dir, "contact_docs")
            .withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn"))


def interactions(spark: SparkSession, tables_dir: str, **more: tuple[Column, Column]) -> DataFrame:
    """Calls and contacts as (client_id, channel_id, at, mood).

    ``more`` names further columns, each with its value for a call and for a contact.
    """
    calls = P.completed_calls(spark, tables_dir).select(
        F.col("customer_id_id").cast("bigint").alias("client_id"),
        F.lit(DEFAULT_CHANNEL_ID).cast("bigint").alias("channel_id"), C.call_time("original_date").alias("at"),
        C.sentiment_top("tone_data.Sentiment.customer_sentiment")["label"].alias("mood"), *(c.alias(name) for name, (c, _) in more.items()))
    contacts = latest_contacts(spark, tables_dir).select(
        F.col("client_id").cast("bigint").alias("client_id"), F.col("channel_id").cast("bigint").alias("channel_id"),
        F.col("started_at").cast("timestamp").alias("at"), C.sentiment_top("customer_sentiment")["label"].alias("mood"),
        *(c.alias(name) for name, (_, c) in more.items()))
    return calls.unionByName(contacts)


def call_volume_by_channel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions per channel and hour of day, for staffing."""
    return (interactions(spark, tables_dir).filter(F.col("at").isNotNull())
            .groupBy("channel_id", F.hour("at").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("calls")))


def client_contact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: how often, when and how they got in touch, and in what mood."""
    # The greatest (time, -channel) is the last time with its smallest channel; nulls come first.
    last = F.max(F.when(F.col("at").isNotNull(), F.struct("at", (-F.col("channel_id")).alias("minus"))))
    seen = interactions(spark, tables_dir).filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("channel_id").alias("channels"),
        F.min("at").alias("first_at"), last.alias("last"),
        F.avg((F.col("mood") == "NEGATIVE").cast("double")).alias("negative_share"))
    clients = read_table(spark, tables_dir, "client_docs").select(
        F.col("customer_id").alias("client_id"), F.col("organisation_id_id").alias("organisation_id"))
    return clients.join(seen, "client_id", "left").select(
        "client_id", "organisation_id", F.coalesce("interactions", F.lit(0)).alias("interactions"),
        F.coalesce("channels", F.lit(0)).alias("channels"), "first_at", F.col("last.at").alias("last_at"),
        (-F.col("last.minus")).alias("last_channel_id"), "negative_share")


def customer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's interactions joined into journeys, with the channels they went through.

    Only changes of channel are gathered for a journey's path, so a client with very many
    interactions over one channel stays one short row.
    """
    in_time = Window.partitionBy("client_id").orderBy("at", "channel_id")
    pause = F.unix_micros("at") - F.unix_micros(F.lag("at").over(in_time))
    rows = (interactions(spark, tables_dir).filter("client_id IS NOT NULL AND at IS NOT NULL").select("client_id", "at", "channel_id")
            .withColumn("starts", F.coalesce(pause > JOURNEY_DAYS * DAY_US, F.lit(False)).cast("int"))
            .withColumn("journey", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    so_far = Window.partitionBy("client_id", "journey").orderBy("at", "channel_id").rowsBetween(Window.unboundedPreceding, -1)
    changes = F.col("channel_id").isNotNull() & ~F.col("channel_id").eqNullSafe(F.last("channel_id", ignorenulls=True).over(so_far))
    steps = F.sort_array(F.collect_list(F.when(F.col("changes"), F.struct("at", "channel_id"))))
    return rows.withColumn("changes", changes).groupBy("client_id", "journey").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("interactions"), steps.alias("steps")) \
        .select("client_id", "started_at", "last_at", "interactions",
                F.array_join(F.col("steps.channel_id").cast("array<string>"), ">").alias("channel_path"))


def omnichannel_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle time, satisfaction, mood and reach by month, organisation and channel, with all subtotals.

    Interactions are summed up by client first: the cube makes eight rows out of each of
    those sums instead of each interaction.
    """
    seconds = (F.unix_micros(F.col("ended_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1_000_000
    rows = interactions(
        spark, tables_dir, organisation_id=(F.col("organisation_id_id").cast("bigint"), F.col("organisation_id").cast("bigint")),
        handle_s=(C.duration_seconds("duration"), seconds), csat=(F.lit(None).cast("bigint"), C.truncated_score("csat_score")))
    by = ["month", "organisation_id", "channel_id"]
    handled = F.when(F.col("handle_s") >= 0, F.col("handle_s"))
    sums = rows.withColumn("month", F.trunc(F.to_date("at"), "month")).groupBy(*by, "client_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.sum(handled).alias("handle_s"), F.count(handled).alias("handled"),
        F.sum("csat").alias("csat"), F.count("csat").alias("rated"),
        F.count_if(F.col("mood") == "NEGATIVE").alias("negative"), F.count("mood").alias("labelled"))
    share = lambda part, whole: F.try_divide(F.sum(part).cast("double"), F.sum(whole))
    return sums.cube(*by).agg(
        (F.grouping("month") == 0).alias("by_month"), (F.grouping("organisation_id") == 0).alias("by_organisation"),
        (F.grouping("channel_id") == 0).alias("by_channel"), F.sum("interactions").alias("interactions"),
        F.count_distinct("client_id").alias("clients"), share("handle_s", "handled").alias("avg_handle_s"),
        share("csat", "rated").alias("avg_csat"), share("negative", "labelled").alias("negative_share")) \
        .select("by_month", "by_organisation", "by_channel", *by, "interactions", "clients", "avg_handle_s", "avg_csat", "negative_share")


def agent_transfer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each agent's calls that were escalated or transferred."""
    outcome = F.lower(F.trim("outcome"))
    logged = read_table(spark, tables_dir, "call_outcomes").groupBy("request_id").agg(
        *(F.coalesce(F.bool_or(outcome == x), F.lit(False)).alias(x) for x in ("transferred", "escalated")))
    calls = (P.completed_calls(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
             .select("request_id", F.col("agent_id_id").alias("agent_id")))
    return calls.join(logged, "request_id", "left").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("transferred").alias("transferred"),
        F.count_if("escalated").alias("escalated"),
        F.avg(F.coalesce(F.col("transferred") | F.col("escalated"), F.lit(False)).cast("double")).alias("transfer_rate"))


def sentiment_shift_per_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer's mood in the first and last labelled segment of each call."""
    segments = (read_table(spark, tables_dir, "call_segments").filter("speaker = 'CUSTOMER'")
                .select("request_id", "segment_no", C.sentiment_top("sentiment")["label"].alias("label"))
                .filter(F.col("label").isNotNull())
                .groupBy("request_id", "segment_no").agg(F.min("label").alias("label")))
    shifts = segments.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("segments"), F.min_by("label", "segment_no").alias("first_label"),
        F.max_by("label", "segment_no").alias("last_label"))
    return P.completed_calls(spark, tables_dir).select("request_id", "agent_id_id", "organisation_id_id").join(shifts, "request_id").select(
        F.col("request_id").alias("call_id"), F.col("agent_id_id").alias("agent_id"),
        F.col("organisation_id_id").alias("organisation_id"), "segments", "first_label", "last_label",
        ((F.col("last_label") == "NEGATIVE") & (F.col("first_label") != "NEGATIVE")).alias("turned_sour"))


def calls_with_agent_at_call_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call with the version of its agent that was valid on the day of the call."""
    calls = P.completed_calls(spark, tables_dir).select(
        F.col("request_id").alias("call_id"), F.col("agent_id_id").alias("agent_id"),
        F.to_date(C.call_time("original_date")).alias("call_day"))
    versions = D.dimension_history(spark, tables_dir, "agent").select(
        "user_id", "user_key_id", "tenure", "bucket", "status", "start_date", "end_date")
    valid = (F.col("agent_id") == F.col("user_id")) & (F.col("start_date") <= F.col("call_day")) & (F.col("call_day") < F.col("end_date"))
    return calls.join(versions, valid, "left").select(
        "call_id", "agent_id", "call_day", F.col("user_key_id").cast("bigint").alias("user_key_id"), "tenure", "bucket", "status")


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most calls in progress at one moment, per organisation and day.

    A call adds one at its start and takes one away at its end, on each day that it
    touches. The changes are summed by moment before the running total.
    """
    start = F.unix_micros(C.call_time("original_date"))
    calls = (P.completed_calls(spark, tables_dir)
             .select(F.col("organisation_id_id").alias("organisation_id"), start.alias("start"),
                     F.round(C.duration_seconds("duration") * 1_000_000).cast("bigint").alias("length"))
             .filter("start IS NOT NULL AND length > 0").withColumn("end", F.col("start") + F.col("length")))
    days = calls.withColumn("day_no", F.explode(F.expr(
        f"sequence(floor(start / {DAY_US}D), floor((end - 1) / {DAY_US}D))")))
    changes = days.select("organisation_id", "day_no", F.explode(F.array(
        F.struct(F.greatest("start", F.col("day_no") * DAY_US).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c")) \
        .select("organisation_id", "day_no", "c.*").filter(F.col("at") < (F.col("day_no") + 1) * DAY_US)
    group = ["organisation_id", "day_no"]
    running = (changes.groupBy(*group, "at").agg(F.sum("change").alias("change"))
               .withColumn("calls", F.sum("change").over(Window.partitionBy(*group).orderBy("at"))))
    return running.groupBy(*group).agg(F.max(F.struct("calls", (-F.col("at")).alias("minus"))).alias("top")).select(
        "organisation_id", F.to_date(F.timestamp_micros(F.col("day_no") * DAY_US)).alias("day"),
        F.col("top.calls").alias("peak"), F.timestamp_micros(-F.col("top.minus")).alias("peak_at"))


def contact_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of all contacts over email, chat, messaging, social media and bots."""
    store = Store.for_job(spark, "contact_fact_load")
    dims = D.build_all(spark, tables_dir, store)
    return facts.load_contacts(store, store.write("contacts", latest_contacts(spark, tables_dir)), dims)
