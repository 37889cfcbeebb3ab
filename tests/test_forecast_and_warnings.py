"""Contact forecasts and warnings of calls that end badly, on small made-up tables."""

import datetime as dt

import pytest

from switchboard.plans import forecast as P
from switchboard.plans import sour_calls as S

MOOD = "map<string,double>"


def test_forecast_follows_level_and_day_of_week(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 31)  # 13 whole weeks
    days = [first + dt.timedelta(k) for k in range(120)]
    # Channel 1 has 100 contacts on weekdays only, channel 2 one a week, channel 3 only later ones.
    rows = [(1, d, 100) for d in days if d.weekday() < 5] + [(2, d, 1) for d in days if d.weekday() == 0] + [(3, dt.date(2024, 4, 2), 9)]
    got = {(r.channel_id, r.day): r.forecast for r in P.forecast(spark.createDataFrame(rows, "channel_id long, day date, contacts long"), first, last, 7).collect()}
    assert len(got) == 14 and {c for c, _ in got} == {1, 2}
    week = [got[1, last + dt.timedelta(k)] for k in range(1, 8)]
    assert week[:5] == pytest.approx([100] * 5, rel=0.05) and week[5:] == pytest.approx([0, 0], abs=0.1)
    assert 0.1 < got[2, dt.date(2024, 4, 1)] < 0.4  # its one weekday is drawn towards the pattern of all channels
    future = [(c, d, n * 50 if d > last else n) for c, d, n in rows]
    again = P.forecast(spark.createDataFrame(future, "channel_id long, day date, contacts long"), first, last, 7).collect()
    assert {(r.channel_id, r.day): r.forecast for r in again} == pytest.approx(got)


def test_forecast_counts_each_contact_once(spark, tmp_path):
    at = lambda day, hour=12: dt.datetime(2024, 12, day, hour)
    rows = [(1, 2, at(2), at(2)), (1, 2, at(3), at(3)), (2, 2, at(5), at(5)), (2, 2, at(6), at(7)), (3, None, at(5), at(5)), (4, 2, None, at(5)), (5, 7, at(9), at(9))]
    spark.createDataFrame(rows, "contact_id long, channel_id long, started_at timestamp, landed_at timestamp").write.parquet(str(tmp_path / "contact_docs.parquet"))
    got = P.contact_volume_forecast(spark, str(tmp_path)).collect()
    assert len(got) == 28 and {r.channel_id for r in got} == {2} and all(r.forecast >= 0 for r in got)
    assert {r.day.day: r.actual for r in got if r.actual} == {6: 1}


def segments(spark, rows):
    return spark.createDataFrame(rows, f"request_id long, segment_no long, speaker string, sentiment {MOOD}")


def test_features_and_endings_of_calls(spark):
    good, bad = {"POSITIVE": 0.9, "NEGATIVE": 0.1}, {"POSITIVE": 0.2, "NEGATIVE": 0.7}
    rows = [(1, 1, "CUSTOMER", good), (1, 3, "CUSTOMER", bad), (1, 2, "AGENT", {"NEGATIVE": float("nan")}), (1, 4, "CUSTOMER", good), (1, 5, "CUSTOMER", good),
            (1, 5, "CUSTOMER", bad), (1, 9, "CUSTOMER", {}), (1, 8, "AGENT", good), (2, 1, "customer", bad), (3, 4, "CUSTOMER", bad)]
    table = segments(spark, rows)
    got = {r.call_id: r for r in S.first_segments(table).collect()}
    assert set(got) == {1, 2}
    assert (got[1].customer_mean_negative, got[1].customer_last_negative, got[1].customer_last_positive) == (pytest.approx(0.4), 0.7, 0.2)
    assert {got[1].agent_mean_negative, *got[2][1:]} == {1 / 3}
    assert {r.call_id: r.ended_negative for r in S.endings(table).collect()} == {1: True, 3: True}


def test_risk_tells_calls_apart_and_is_never_missing(spark, tmp_path):
    # Calls that begin badly end badly, but for each tenth.
    rows = []
    for k in range(300):
        mood = lambda sour: {"NEGATIVE": 0.8 if sour else 0.1, "POSITIVE": 0.1 if sour else 0.8}
        rows += [(k, 1, "CUSTOMER", mood(k % 2)), (k, 7, "CUSTOMER", mood((k % 2) ^ (k % 10 == 3)))]
    rows += [(1000, 2, "AGENT", None)]
    segments(spark, rows).write.parquet(str(tmp_path / "all" / "call_segments.parquet"))
    got = {r.call_id: r for r in S.sour_call_warning(spark, str(tmp_path / "all")).collect()}
    assert len(got) == 301 and got[1000].ended_negative is None
    assert min(got[k].risk for k in range(1, 300, 2)) > 0.6 > 0.4 > max(got[k].risk for k in range(0, 300, 2))
    segments(spark, rows[-1:]).write.parquet(str(tmp_path / "few" / "call_segments.parquet"))
    assert [tuple(r) for r in S.sour_call_warning(spark, str(tmp_path / "few")).collect()] == [(1000, 0.5, None)]
