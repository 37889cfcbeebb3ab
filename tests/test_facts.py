"""Fact rows of made-up calls and contacts, with made-up dimensions."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from switchboard.operators.keys import LoadRefused
from switchboard.plans import dimensions as D
from switchboard.plans import facts
from switchboard.store import Store

DAY, END = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
KEYS = {"agent": (7, 70), "org": (5, 50), "client": (3, 30), "product": (1, 10), "crm": (4, 40), "channel": (1, 11)}


@pytest.fixture(scope="module")
def dims(spark):
    """One active row in each dimension, and a closed one of the same key that must not be looked up."""
    out = {}
    for name, (natural, key) in KEYS.items():
        spec = D.SPECS[name]
        row = lambda k, active: tuple({spec.surrogate_key: k, spec.natural_key: natural, "channel_name": "call", "active_flag": active,
                                       "start_date": DAY, "end_date": END}.get(c) for c in spec.table_columns)
        out[name] = spark.createDataFrame([row(key, 1), row(key + 1, 0)], spec.schema)
    chat = tuple({"channel_key_id": 13, "channel_id": 3, "channel_name": "chat", "active_flag": 1}.get(c) for c in D.CHANNEL.table_columns)
    out["channel"] = out["channel"].union(spark.createDataFrame([chat], D.CHANNEL.schema))
    return out


@pytest.fixture(scope="module")
def calls(spark, small):
    schema = spark.read.parquet(os.path.join(small, "call_docs.parquet")).schema
    tone = {"Sentiment": {"agent_sentiment": {"NEUTRAL": 0.5, "POSITIVE": 0.5}, "customer_sentiment": {"NEGATIVE": 0.9, "POSITIVE": None}},
            "transcript": {"full": {"english": "all [of] it", "hindi": "first "}, "AGENT": {"english": ["he", "[llo]"]}, "CUSTOMER": {"english": ["hi"]}},
            "keywords_tracking": {"agent_keywords_tracking": {"b": {"z": 1, "a": 2, "gone": None}, "a": {"k": 1}}, "customer_keywords_tracking": {}},
            "level_1": {"Refund": 0.3, "billing": 0.7}, "agent_final_tone": "calm", "cust_final_tone": "angry"}
    rows = [{"request_id": 1, "agent_id_id": 7, "customer_id_id": 3, "organisation_id_id": 5, "interaction_id": "itx_1", "duration": "00:01:00.00",
             "processes": "[a, b]", "process_status": "Process Completed", "tone_data": tone, "original_date": "2024-03-01 10:00:00",
             "compliance_data": {"average_maximum_score": "NaN", "call_tagging": {"tag": "good", "reason_of": "polite"}}, "language_detection": "english"},
            {"request_id": 2, "agent_id_id": 8, "process_status": "Process Completed", "original_date": "N/A"}]
    lines = spark.createDataFrame([(json.dumps(r),) for r in rows], "value string")
    return lines.select(F.from_json("value", schema).alias("call")).select("call.*")


def by_id(df):
    return {r.interaction_id: r.asDict() for r in df.collect()}


def test_workforce_rows(calls, dims):
    df = facts.build_fact(calls, "workforce", dims)
    assert df.dtypes == facts.as_fact(df, "workforce").dtypes
    got = by_id(df)
    assert str(got[1].pop("average_compliance_score")) == "nan"
    assert got[1] == {"interaction_id": 1, "user_id": 70, "organisation_id": 50, "product_id": 10, "channel_id": 11, "processes": "a, b",
                      "agent_final_tone": "calm", "agent_keyword": "k; a, z", "agent_sentiment": "NEUTRAL", "agent_sentiment_score": 0.5,
                      "ai_feedback": "good", "ai_feedback_reason": "polite", "manual_feedback": "", "manual_rating": None, "agent_transcript": "hello"}
    assert (got[2]["user_id"], got[2]["organisation_id"], got[2]["product_id"], got[2]["processes"], got[2]["agent_transcript"]) == (None, None, 10, "", "")


def test_interaction_and_experience_rows(calls, dims):
    df = facts.build_fact(calls, "interaction", dims)
    assert df.dtypes == facts.as_fact(df, "interaction").dtypes
    one = by_id(df)[1]
    assert {k: one[k] for k in ("client_id", "user_id", "interaction_file_id", "interaction_duration", "interaction_date", "customer_intent", "full_transcript")} == {
        "client_id": 30, "user_id": 70, "interaction_file_id": "itx_1", "interaction_duration": "00:01:00.00",
        "interaction_date": dt.datetime(2024, 3, 1, 10), "customer_intent": "Refund, billing", "full_transcript": "first all [of] it"}
    df = facts.build_fact(calls, "experience", dims)
    assert df.dtypes == facts.as_fact(df, "experience").dtypes
    one = by_id(df)[1]
    assert (one["customer_sentiment"], one["customer_sentiment_score"], one["customer_final_tone"], one["customer_transcript"]) == ("NEGATIVE", 0.9, "angry", "hi")
    assert all(1 <= one[s] <= 4 for s in ("csat_score", "ces_score", "nps_score"))


CONTACTS = ("contact_id long, channel_id long, organisation_id long, agent_id long, client_id long, customer_id long, product_id long, started_at timestamp, "
            "status string, transferred string, escalation string, escalation_reason string, agent_sentiment map<string,double>, customer_sentiment map<string,double>, "
            "intents map<string,double>, language string, body string, csat_score string, ces_score string, nps_score string")


def test_contacts_go_to_all_three_facts_once(spark, calls, dims, tmp_path):
    at = dt.datetime(2024, 5, 1, 9)
    contacts = spark.createDataFrame([
        (101, 3, 5, 7, 3, 4, 1, at, "closed", "no", "yes", "delay", {"POSITIVE": 0.6}, {}, {"b": 1.0, "a": 0.2}, "english", "hello", "4.0", "", None),
        (102, 9, None, 99, None, 4, None, None, None, None, None, None, None, None, None, None, None, "x", "2.9", "-1.5")], CONTACTS)
    store = Store(spark, str(tmp_path))
    store.append("workforce_fact", facts.build_fact(calls, "workforce", dims))
    got = by_id(facts.load_contacts(store, contacts, dims))
    assert got[101] == {
        "interaction_id": 101, "user_id": 70, "client_id": 30, "customer_id": 40, "organisation_id": 50, "product_id": 10, "channel_id": 13,
        "interaction_channel": "chat", "interaction_date": at, "interaction_status": "closed", "interaction_transferred": "no", "escalation": "yes",
        "escalation_reason": "delay", "customer_intent": "a, b", "full_transcript": "hello", "language_detection": "english", "agent_sentiment": "POSITIVE",
        "agent_sentiment_score": 0.6, "customer_sentiment": None, "customer_sentiment_score": None, "csat_score": 4, "ces_score": None, "nps_score": None}
    assert {k: v for k, v in got[102].items() if v is not None} == {"interaction_id": 102, "customer_id": 40, "ces_score": 2, "nps_score": -1}
    assert by_id(store.read("workforce_fact"))[1]["agent_keyword"] == "k; a, z"  # calls and contacts share the tables
    assert {f: store.read(f"{f}_fact").count() for f in facts.FACTS} == {"workforce": 4, "interaction": 2, "experience": 2}
    with pytest.raises(LoadRefused, match="2 interaction ids"):
        facts.load_contacts(store, contacts, dims)
    with pytest.raises(LoadRefused, match="no row of agent"):
        facts.load_contacts(store, contacts.where("contact_id = 102").withColumn("contact_id", F.lit(103)), dims)
    facts.load_contacts(store, contacts, dims, mode="skip")
    assert {f: store.read(f"{f}_fact").count() for f in facts.FACTS} == {"workforce": 4, "interaction": 2, "experience": 2}
