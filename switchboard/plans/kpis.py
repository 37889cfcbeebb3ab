"""Contact-centre KPIs over the completed-call batch.

All of them are grouped aggregations or windows over the deduplicated
completed calls (``calls.completed_calls``); partial aggregation runs before
every shuffle, and windows are keyed by organisation or agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions import calls as C
from switchboard.plans import calls as P
from switchboard.plans import dimensions as D
from switchboard.plans import facts as FX
from switchboard.store import Store


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.completed_calls(spark, tables_dir)


def _score():
    s = F.col("compliance_data.average_maximum_score")
    return F.when(~F.isnan(s), s)


def aht_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average handle time (duration plus zero hold time) per agent."""
    calls = _batch(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
    d = C.duration_seconds("duration")
    return (calls.groupBy(F.col("agent_id_id").alias("agent_id"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count(d).alias("timed_calls"),
                 F.avg(d).alias("aht_s")))


def aht_by_org_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    d = C.duration_seconds("duration")
    month = F.date_format(C.call_time("original_date"), "yyyy-MM")
    return (calls.groupBy(F.col("organisation_id_id").alias("organisation_id"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count(d).alias("timed_calls"),
                 F.avg(d).alias("aht_s")))


def csat_ces_nps_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score summaries per organisation from the experience scores.

    The experience fact holds one row per deduplicated completed call, and
    its scores depend only on the call id, so the summary is taken straight
    from the call batch: no dimension build and no join back to the calls.
    """
    rows = _batch(spark, tables_dir).select(
        F.col("organisation_id_id").cast("bigint").alias("organisation_id"), *FX.experience_scores())
    return (rows.groupBy("organisation_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("csat_score").alias("avg_csat"),
        F.try_divide(F.count(F.when(F.col("csat_score") >= 4, 1)), F.count("csat_score")).alias("csat_top_share"),
        F.avg("ces_score").alias("avg_ces"),
        F.try_divide(F.count(F.when(F.col("ces_score") <= 2, 1)), F.count("ces_score")).alias("ces_low_share"),
        F.avg("nps_score").alias("avg_nps")))


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: calls, mean compliance, positive sentiment share, most
    common final tone and escalation rate.

    One scan and one deduplication of the calls feed a single aggregation at
    (agent, tone) grain; the agent totals and the top tone are then taken
    from that much smaller result, so the calls are never read twice.
    """
    calls = _batch(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
    label = C.sentiment_top("tone_data.Sentiment.agent_sentiment")["label"]
    esc, _ = C.escalation_draw("request_id")
    tone = F.lower(F.trim(F.col("tone_data.agent_final_tone")))
    score = _score()
    per_tone = (calls.select(F.col("agent_id_id").alias("agent_id"), score.alias("score"),
                             label.alias("label"), tone.alias("tone"), esc.alias("esc"))
                .groupBy("agent_id", "tone").agg(
                    F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum"),
                    F.count("score").alias("scored"), F.count("label").alias("labelled"),
                    F.count(F.when(F.col("label") == "POSITIVE", 1)).alias("positive"),
                    F.count(F.when(F.col("esc") == "yes", 1)).alias("escalated")))
    # Most common tone: the least (-count, tone) among non-null tones.
    tone_rank = F.when(F.col("tone").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("tone")))
    return per_tone.groupBy("agent_id").agg(
        F.sum("n").alias("calls"),
        F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_compliance"),
        F.try_divide(F.sum("positive"), F.sum("labelled")).alias("positive_share"),
        F.min_by("tone", tone_rank).alias("top_tone"),
        (F.sum("escalated") / F.sum("n")).alias("escalation_rate"))


def sentiment_alignment_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: how often the agent's dominant sentiment matches the customer's.

    Over the deduplicated completed calls of each non-null agent: ``calls``,
    ``labelled`` (both speakers have a dominant label), ``aligned`` (the two
    labels are equal), ``aligned_share`` (aligned / labelled, null if none
    is labelled) and ``positive_over_negative`` (the agent sounds POSITIVE
    while the customer is NEGATIVE). A low aligned share or many
    positive-over-negative calls marks an agent for coaching review. One
    grouped aggregation with partial aggregation before the shuffle.
    """
    calls = _batch(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
    agent = C.sentiment_top("tone_data.Sentiment.agent_sentiment")["label"]
    cust = C.sentiment_top("tone_data.Sentiment.customer_sentiment")["label"]
    base = calls.select(F.col("agent_id_id").alias("agent_id"), agent.alias("a"), cust.alias("c"))
    both = F.col("a").isNotNull() & F.col("c").isNotNull()
    aligned = F.count(F.when(both & (F.col("a") == F.col("c")), 1))
    return base.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(both, 1)).alias("labelled"),
        aligned.alias("aligned"),
        F.try_divide(aligned, F.count(F.when(both, 1))).alias("aligned_share"),
        F.count(F.when((F.col("a") == "POSITIVE") & (F.col("c") == "NEGATIVE"), 1))
        .alias("positive_over_negative"))


# Agent/customer sentiment alignment per agent: dominant label = greatest
# non-null value, ties to the first key in byte order.
SENTIMENT_ALIGNMENT_SQL = """
WITH b AS (
  SELECT * FROM call_docs WHERE process_status = 'Process Completed'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at DESC) = 1),
l AS (
  SELECT agent_id_id AS agent_id,
    list_sort(list_transform(list_filter(map_entries(tone_data.Sentiment.agent_sentiment),
              lambda e: e.value IS NOT NULL), lambda e: {'neg': -e.value, 'key': e.key}))[1].key AS a,
    list_sort(list_transform(list_filter(map_entries(tone_data.Sentiment.customer_sentiment),
              lambda e: e.value IS NOT NULL), lambda e: {'neg': -e.value, 'key': e.key}))[1].key AS c
  FROM b WHERE agent_id_id IS NOT NULL)
SELECT agent_id, count(*) AS calls,
  count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL) AS labelled,
  count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL AND a = c) AS aligned,
  CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL AND a = c))::DOUBLE
            / count(*) FILTER (WHERE a IS NOT NULL AND c IS NOT NULL) END AS aligned_share,
  count(*) FILTER (WHERE a = 'POSITIVE' AND c = 'NEGATIVE') AS positive_over_negative
FROM l GROUP BY agent_id
"""


def sentiment_mix_by_org_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    day = F.to_date(C.call_time("original_date"))
    speakers = F.array(
        F.struct(F.lit("agent").alias("speaker"),
                 C.sentiment_top("tone_data.Sentiment.agent_sentiment")["label"].alias("label")),
        F.struct(F.lit("customer").alias("speaker"),
                 C.sentiment_top("tone_data.Sentiment.customer_sentiment")["label"].alias("label")))
    rows = (calls.select(F.col("organisation_id_id").alias("organisation_id"), day.alias("day"),
                         F.explode(speakers).alias("s"))
            .select("organisation_id", "day", "s.speaker", "s.label")
            .filter(F.col("label").isNotNull()))
    counts = rows.groupBy("organisation_id", "day", "speaker", "label").agg(
        F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("organisation_id", "day", "speaker")
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(w))


def tone_mix_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    speakers = F.array(
        F.struct(F.lit("agent").alias("speaker"),
                 F.lower(F.trim(F.col("tone_data.agent_final_tone"))).alias("tone")),
        F.struct(F.lit("customer").alias("speaker"),
                 F.lower(F.trim(F.col("tone_data.cust_final_tone"))).alias("tone")))
    rows = (calls.select(F.col("organisation_id_id").alias("organisation_id"),
                         F.explode(speakers).alias("s"))
            .select("organisation_id", "s.speaker", "s.tone")
            .filter(F.col("tone").isNotNull() & (F.col("tone") != "")))
    counts = rows.groupBy("organisation_id", "speaker", "tone").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("organisation_id", "speaker")
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(w))


def intent_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    rows = calls.select(F.col("request_id"), F.col("organisation_id_id").alias("organisation_id"),
                        F.explode(F.map_keys("tone_data.level_1")).alias("intent"))
    counts = rows.groupBy("organisation_id", "intent").agg(F.count(F.lit(1)).alias("calls"))
    with_intent = (calls.filter(F.size(F.map_keys("tone_data.level_1")) > 0)
                   .groupBy(F.col("organisation_id_id").alias("organisation_id"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (counts.join(with_intent, counts["organisation_id"].eqNullSafe(with_intent["organisation_id"]))
            .select(counts["organisation_id"], "intent", "calls", (F.col("calls") / F.col("_n")).alias("share")))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions per active channel; every silver call is channel 1."""
    store = Store.for_job(spark, "channel_mix")
    channels = D.scd2.active(D.history(D.L.read_landing(spark, tables_dir), D.CHANNEL, store))
    calls = _batch(spark, tables_dir).select(F.lit(FX.DEFAULT_CHANNEL_ID).cast("bigint").alias("channel_id"))
    # One row per channel id seen in calls, outer-joined to the active
    # channels: a frame of a few rows, so the grand total is a window over it.
    per_channel = calls.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    both = (channels.select("channel_id", "channel_name", F.lit(True).alias("_active"))
            .join(per_channel, "channel_id", "full_outer")
            .withColumn("_all", F.sum("n").over(Window.partitionBy())))
    n = F.coalesce(F.col("n"), F.lit(0))
    return both.filter(F.col("_active")).select(
        "channel_id", "channel_name", n.alias("interactions"), (n / F.col("_all")).alias("share"))


def keyword_top_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    parts = []
    for speaker, col in (("agent", "tone_data.keywords_tracking.agent_keywords_tracking"),
                         ("customer", "tone_data.keywords_tracking.customer_keywords_tracking")):
        cats = calls.select("request_id", F.explode(col).alias("category", "kw"))
        kws = (cats.select("request_id", "category", F.explode("kw").alias("keyword", "n"))
               .filter(F.col("n").isNotNull()))
        parts.append(kws.groupBy("category", "keyword").agg(F.count_distinct("request_id").alias("calls"))
                     .withColumn("speaker", F.lit(speaker)))
    counts = parts[0].unionByName(parts[1])
    w = Window.partitionBy("speaker", "category").orderBy(F.col("calls").desc(), F.col("keyword").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
    return ranked.select("speaker", "category", "keyword", "calls", F.col("rank").cast("int"))


def top_agents_by_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = (_batch(spark, tables_dir)
             .filter(F.col("organisation_id_id").isNotNull() & F.col("agent_id_id").isNotNull()))
    per_agent = (calls.select(F.col("organisation_id_id").alias("organisation_id"),
                              F.col("agent_id_id").alias("agent_id"), _score().alias("score"))
                 .filter(F.col("score").isNotNull())
                 .groupBy("organisation_id", "agent_id")
                 .agg(F.count(F.lit(1)).alias("scored_calls"), F.avg("score").alias("avg_compliance")))
    w = Window.partitionBy("organisation_id").orderBy(F.col("avg_compliance").desc(), F.col("agent_id"))
    return (per_agent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5)
            .select("organisation_id", F.col("rank").cast("int"), "agent_id", "scored_calls",
                    "avg_compliance"))


def dead_air_share_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
    d = C.duration_seconds("duration")
    a = C.duration_seconds("tone_data.dead_air_res")
    rows = (calls.select(F.col("agent_id_id").alias("agent_id"), d.alias("d"), a.alias("a"))
            .filter(F.col("d").isNotNull() & F.col("a").isNotNull()))
    return (rows.groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("measured_calls"), F.sum("a").alias("_a"), F.sum("d").alias("_d"))
            .select("agent_id", "measured_calls",
                    F.when(F.col("_d") != 0, F.col("_a") / F.col("_d")).alias("dead_air_share")))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir)
    counts = (calls.groupBy(F.col("organisation_id_id").alias("organisation_id"),
                            F.col("language_detection").alias("language"))
              .agg(F.count(F.lit(1)).alias("calls")))
    w = Window.partitionBy("organisation_id")
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(w))


def compliance_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile (percentile sketch per group)."""
    calls = _batch(spark, tables_dir)
    rows = (calls.select(F.col("organisation_id_id").alias("organisation_id"), _score().alias("s"))
            .filter(F.col("s").isNotNull()))
    q = F.percentile_approx("s", [0.5, 0.9], 10000)
    return (rows.groupBy("organisation_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("organisation_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def handle_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = _batch(spark, tables_dir).filter(F.col("agent_id_id").isNotNull())
    rows = (calls.select(F.col("agent_id_id").alias("agent_id"),
                         C.duration_seconds("duration").alias("d"))
            .filter(F.col("d").isNotNull()))
    q = F.percentile_approx("d", [0.5, 0.95], 10000)
    return (rows.groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("agent_id", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s")))


def distinct_clients_per_org_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per organisation (1% error)."""
    calls = _batch(spark, tables_dir)
    return (calls.groupBy(F.col("organisation_id_id").alias("organisation_id"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct("customer_id_id", 0.01).alias("clients")))


def repeat_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of calls followed by another call of the same client within 7 days.

    Per client, calls are ordered by time; a call is a trigger when the next
    call with a strictly later time lies within 7 days. The next strictly
    later time is found with a window over the client's calls (distinct times
    first, so ties at one instant are not "later"), avoiding any pairing of
    calls within a client.
    """
    calls = _batch(spark, tables_dir)
    rows = (calls.select(F.col("organisation_id_id").alias("organisation_id"),
                         F.col("customer_id_id").alias("client"),
                         C.call_time("original_date").alias("t"))
            .filter(F.col("client").isNotNull() & F.col("t").isNotNull()))
    times = rows.select("client", "t").distinct()
    wt = Window.partitionBy("client").orderBy("t")
    nxt = times.withColumn("next_t", F.lead("t").over(wt))
    flagged = rows.join(nxt, ["client", "t"], "left").withColumn(
        "repeat", F.col("next_t").isNotNull() & (F.col("next_t") <= F.col("t") + F.expr("INTERVAL 7 DAYS")))
    return (flagged.groupBy("organisation_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("repeat"), 1)).alias("repeated"))
            .withColumn("repeat_rate", F.col("repeated") / F.col("calls")))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of every document with a call time, per organisation."""
    calls = P.read_calls(spark, tables_dir)
    t = C.call_time("original_date")
    rows = calls.select(F.col("organisation_id_id").alias("organisation_id"),
                        ((F.unix_micros("landed_at") - F.unix_micros(t)) / 3.6e9).alias("delay_h"))
    rows = rows.filter(F.col("delay_h").isNotNull())
    return rows.groupBy("organisation_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("delay_h") > 24, 1)).alias("late_docs"),
        F.max("delay_h").alias("max_delay_h"),
        F.count(F.when(F.col("delay_h") < 0, 1)).alias("negative_docs"))


def daily_volume_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily calls per organisation and the trailing seven-day total.

    The range frame over the day number counts calendar days, so days
    without calls count 0 without generating them.
    """
    calls = _batch(spark, tables_dir)
    day = F.to_date(C.call_time("original_date"))
    daily = (calls.select(F.col("organisation_id_id").alias("organisation_id"), day.alias("day"))
             .filter(F.col("day").isNotNull())
             .groupBy("organisation_id", "day").agg(F.count(F.lit(1)).alias("calls")))
    w = (Window.partitionBy("organisation_id").orderBy(F.unix_date("day"))
         .rangeBetween(-6, 0))
    return daily.withColumn("rolling_7d", F.sum("calls").over(w))


def agent_work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of an agent's calls separated by gaps of more than 30 minutes.

    A call starts a session when it begins more than 30 minutes after the
    greatest end of all earlier calls (running max over the agent's ordered
    calls); a running sum of starts numbers the sessions. Ordering is per
    agent; ties at one call time are ordered by request id.
    """
    calls = _batch(spark, tables_dir)
    t = C.call_time("original_date")
    d = F.coalesce(C.duration_seconds("duration"), F.lit(0.0))
    rows = (calls.select(F.col("agent_id_id").alias("agent_id"), "request_id", t.alias("t"),
                         d.alias("d"))
            .filter(F.col("agent_id").isNotNull() & F.col("t").isNotNull())
            .withColumn("end", F.timestamp_micros(F.unix_micros("t") + F.round(F.col("d") * 1e6).cast("bigint"))))
    w = Window.partitionBy("agent_id").orderBy("t", "request_id")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn(
        "_start", F.when(prev_end.isNull() | (F.col("t") > prev_end + F.expr("INTERVAL 30 MINUTES")), 1)
        .otherwise(0))
    sessions = starts.withColumn("_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("agent_id", "_sid")
            .agg(F.min("t").alias("session_start"), F.max("end").alias("session_end"),
                 F.count(F.lit(1)).alias("calls"))
            .drop("_sid"))


# Call start time as DuckDB SQL, for the reference queries below.
_CALL_TIME_SQL = r"""CASE
  WHEN regexp_full_match(original_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(original_date, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(original_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
    THEN try_strptime(original_date, '%Y-%m-%dT%H:%M:%S.%gZ') END"""

# Arrival delay per organisation over every document with a call time.
LATE_ARRIVAL_SQL = f"""
WITH t AS (SELECT organisation_id_id AS organisation_id,
                  (epoch_us(landed_at) - epoch_us(({_CALL_TIME_SQL}))) / 3.6e9 AS delay_h
           FROM call_docs)
SELECT organisation_id, count(*) AS docs, count(*) FILTER (WHERE delay_h > 24) AS late_docs,
       max(delay_h) AS max_delay_h, count(*) FILTER (WHERE delay_h < 0) AS negative_docs
FROM t WHERE delay_h IS NOT NULL GROUP BY organisation_id
"""
