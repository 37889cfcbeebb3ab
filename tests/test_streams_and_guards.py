"""Streaming jobs over differently stored files, and the guard of the fact tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.operators.keys import LoadRefused, dup_guard
from switchboard.streaming import calls as S

CALLS = ("request_id long, agent_id_id long, organisation_id_id long, process_status string, original_date string, landed_at timestamp, "
         "tone_data struct<Sentiment: struct<customer_sentiment: map<string,double>>>")


def call(request, landed_hours, hour=0, org=1, status="Process Completed", mood=None, agent=7):
    start = dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
    tone = ({"customer_sentiment": mood},) if mood else None
    return (request, agent, org, status, start.strftime("%Y-%m-%d %H:%M:%S"), start + dt.timedelta(hours=landed_hours), tone)


def rows():
    """Made-up calls over 60 days, with repeats, late ones and ones not completed."""
    out = [call(i, i % 60, hour=24 * (i % 60), org=i % 3 or None) for i in range(240)]
    out += [call(i, 47, hour=24 * ((i + 7) % 60) + 1, org=5) for i in range(0, 240, 9)]
    return out + [call(900, 1, status="Processing"), call(901, 49), call(902, 48)]


def expected(docs):
    first = {}
    for request, _, org, status, start, landed, _ in docs:
        start = dt.datetime.strptime(start, "%Y-%m-%d %H:%M:%S")
        if status == "Process Completed" and landed <= start + dt.timedelta(hours=48):
            first[request] = min(first.get(request, (landed, start, org)), (landed, start, org))
    out = {}
    for _, start, org in first.values():
        out[org, start.replace(minute=0)] = out.get((org, start.replace(minute=0)), 0) + 1
    return out


@pytest.mark.parametrize("files", [1, 9])
def test_hourly_volume_is_complete_for_any_file_layout(spark, tmp_path, files):
    docs = spark.createDataFrame(rows(), CALLS)
    docs.orderBy(F.xxhash64("request_id", "landed_at")).repartition(files).write.parquet(str(tmp_path / "in"))
    run = lambda: S.hourly_volume(spark, str(tmp_path / "in"), docs.schema, str(tmp_path / "state"), str(tmp_path / "out"), files_per_trigger=3)
    want = expected(rows())
    for _ in range(2):  # a restart changes nothing
        assert {(r.organisation_id, r.window_start): r.calls for r in run().collect()} == want
    late = [call(950, 2, hour=5, org=8)]
    spark.createDataFrame(late, CALLS).write.mode("append").parquet(str(tmp_path / "in"))
    assert {(r.organisation_id, r.window_start): r.calls for r in run().collect()} == expected(rows() + late)


def test_sentiment_totals_have_no_null_counts(spark, tmp_path):
    docs = spark.createDataFrame([call(1, 1), call(2, 1, agent=8, mood={"NEGATIVE": 0.9, "POSITIVE": 0.1}), call(2, 2, agent=8, mood={"POSITIVE": 0.8})], CALLS)
    docs.write.parquet(str(tmp_path / "in"))
    got = S.agent_sentiment_totals(spark, str(tmp_path / "in"), docs.schema, str(tmp_path / "state"), str(tmp_path / "out")).collect()
    assert {(r.agent_id, r.calls, r.labelled, r.negative) for r in got} == {(7, 1, 0, 0), (8, 1, 1, 0)}


def test_guard_names_every_clashing_id(spark, tmp_path):
    loaded, batch = (spark.range(a, b).withColumnRenamed("id", "interaction_id") for a, b in ((0, 50), (10, 70)))
    with pytest.raises(LoadRefused, match="40 interaction ids"):
        dup_guard(batch, loaded, refusals=str(tmp_path / "refused"))
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "refused")).collect()) == list(range(10, 50))
    assert dup_guard(batch, loaded, mode="skip").count() == 20
    assert dup_guard(batch, loaded.where("interaction_id < 5"), refusals=str(tmp_path / "none")).count() == 60
