"""Calls together with contacts, outcomes and segments, on small made-up tables."""

import datetime as dt

from switchboard.plans import contacts as K

DAY = dt.datetime(2024, 3, 1)
MOOD = "map<string,double>"
CALLS = ("request_id long, agent_id_id long, organisation_id_id long, customer_id_id long, process_status string, original_date string, "
         f"duration string, landed_at timestamp, tone_data struct<Sentiment: struct<customer_sentiment: {MOOD}>>")


def call(request, start, duration="00:10:00.00", agent=7, org=1, client=5, landed=1, status="Process Completed", mood=None):
    return request, agent, org, client, status, start, duration, DAY + dt.timedelta(days=landed), ({"customer_sentiment": mood},)


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_peak_counts_each_day_and_no_touching_calls(spark, tmp_path):
    rows = [call(1, "2024-03-01 10:00:00"), call(2, "2024-03-01 10:10:00"), call(3, "2024-03-01 10:15:00"),
            call(4, "2024-03-01 23:55:00"), call(5, "2024-03-01 23:58:00"), call(6, "N/A"), call(7, "2024-03-05 10:00:00", "00:00:00.00"),
            call(8, "2024-03-01 10:00:00", org=None), call(9, "2024-03-01 10:00:00", status="Processing")]
    got = K.peak_concurrent_calls(spark, save(spark, tmp_path, call_docs=(rows, CALLS))).collect()
    assert {(r.organisation_id, r.day.day): (r.peak, r.peak_at) for r in got} == {
        (1, 1): (2, dt.datetime(2024, 3, 1, 10, 15)), (1, 2): (2, dt.datetime(2024, 3, 2)), (None, 1): (1, dt.datetime(2024, 3, 1, 10))}


def test_transfers_count_once_for_each_call(spark, tmp_path):
    rows = [call(k, "2024-03-01 10:00:00") for k in (1, 2, 3, 4)] + [call(1, "2024-03-01 10:00:00", landed=2), call(5, None, agent=None)]
    outcomes = [(1, " Transferred"), (1, "transferred"), (1, "escalated"), (2, "ESCALATED "), (3, None), (9, "transferred")]
    where = save(spark, tmp_path, call_docs=(rows, CALLS), call_outcomes=(outcomes, "request_id long, outcome string"))
    assert [tuple(r) for r in K.agent_transfer_rate(spark, where).collect()] == [(7, 4, 1, 2, 0.5)]


def test_shift_takes_first_and_last_labelled_segment(spark, tmp_path):
    good, bad = {"POSITIVE": 0.9, "NEGATIVE": 0.1}, {"NEGATIVE": 0.8}
    segments = [(1, 9, "CUSTOMER", bad), (1, 2, "CUSTOMER", good), (1, 2, "CUSTOMER", good), (1, 1, "AGENT", bad), (1, 10, "CUSTOMER", {}),
                (2, 1, "CUSTOMER", bad), (2, 1, "CUSTOMER", good), (3, 1, "CUSTOMER", None)]
    where = save(spark, tmp_path, call_docs=([call(k, None) for k in (1, 2, 3)], CALLS),
                 call_segments=(segments, f"request_id long, segment_no long, speaker string, sentiment {MOOD}"))
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in K.sentiment_shift_per_call(spark, where).collect()) == [
        (1, 2, "POSITIVE", "NEGATIVE", True), (2, 1, "NEGATIVE", "NEGATIVE", False)]


def test_profile_and_volume_join_calls_and_contacts(spark, tmp_path):
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    contacts = [(1, 3, 5, at(12), at(13), {"POSITIVE": 1.0}), (1, 2, 5, at(12), at(14), {"POSITIVE": 1.0}), (2, None, 5, at(12), at(13), None),
                (3, 4, 5, None, at(13), None), (4, 1, None, at(10), at(13), None)]
    where = save(spark, tmp_path, call_docs=([call(1, "2024-03-01 10:00:00", mood={"NEGATIVE": 1.0})], CALLS),
                 client_docs=([(5, 1), (6, 1)], "customer_id long, organisation_id_id long"),
                 contact_docs=(contacts, f"contact_id long, channel_id long, client_id long, started_at timestamp, landed_at timestamp, customer_sentiment {MOOD}"))
    assert sorted(tuple(r) for r in K.client_contact_profile(spark, where).collect()) == [
        (5, 1, 4, 3, at(10), at(12), 2, 0.5), (6, 1, 0, 0, None, None, None, None)]
    assert {tuple(r) for r in K.call_volume_by_channel_hour(spark, where).collect()} == {(1, 10, 2), (2, 12, 1), (None, 12, 1)}
