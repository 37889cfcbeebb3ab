"""Journeys, the cube over all channels, and what coaches get, on small made-up tables."""

import datetime as dt
import itertools
import random
import statistics

import pytest

from switchboard.plans import coaching, contacts as K

START = dt.datetime(2024, 3, 1)
MOOD = "map<string,double>"
CALLS = ("request_id long, agent_id_id long, organisation_id_id long, customer_id_id long, process_status string, original_date string, "
         f"duration string, landed_at timestamp, tone_data struct<Sentiment: struct<customer_sentiment: {MOOD}>>, "
         "compliance_data struct<average_maximum_score: double>")
CONTACTS = ("contact_id long, channel_id long, client_id long, organisation_id long, started_at timestamp, ended_at timestamp, "
            f"landed_at timestamp, csat_score string, customer_sentiment {MOOD}")


def at(hours):
    return START + dt.timedelta(hours=hours)


def call(request, when, client=5, org=1, agent=7, duration="00:10:00.00", mood=None, score=None):
    return request, agent, org, client, "Process Completed", when and f"{when:%Y-%m-%d %H:%M:%S}", duration, START, ({"customer_sentiment": mood},), (score,)


def contact(number, channel, when, client=5, org=1, seconds=60, csat=None, mood=None):
    return number, channel, client, org, when, when and when + dt.timedelta(seconds=seconds), START, csat, mood


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_journeys_end_after_a_week_and_name_each_change_of_channel(spark, tmp_path):
    steps = [(6, 0), (6, 1), (None, 2), (6, 3), (3, 4), (4, 400), (2, 400), (2, 400), (None, 900)]
    rows = [contact(n, channel, at(hours)) for n, (channel, hours) in enumerate(steps)]
    rows += [contact(20, 2, at(0), client=8), contact(21, 3, at(168), client=8), contact(22, 2, at(336) + dt.timedelta(microseconds=1), client=8),
             contact(23, 2, None), contact(24, 2, at(1), client=None)]
    where = save(spark, tmp_path, call_docs=([call(1, at(5)), call(2, None)], CALLS), contact_docs=(rows, CONTACTS))
    assert sorted(tuple(r) for r in K.customer_journeys(spark, where).collect()) == [
        (5, at(0), at(5), 6, "6>3>1"), (5, at(400), at(400), 3, "2>4"), (5, at(900), at(900), 1, ""),
        (8, at(0), at(168), 2, "2>3"), (8, at(336) + dt.timedelta(microseconds=1), at(336) + dt.timedelta(microseconds=1), 1, "2")]


def test_cube_equals_plain_sums_over_every_subset(spark, tmp_path):
    draw = random.Random(3)
    plain, calls, others = [], [], []
    for n in range(120):
        when, client, org = draw.choice([None, at(1), at(900)]), draw.choice([None, 1, 2, 3]), draw.choice([None, 1, 2])
        mood, seconds, csat = draw.choice([None, "NEGATIVE", "POSITIVE"]), draw.choice([-5, 0, 90]), draw.choice([None, "", "4.0", "2.0"])
        channel = draw.choice([None, 1, 2, 3])
        if channel == 1:
            calls.append(call(n, when, client, org, duration="1:30" if seconds > 0 else None, mood=mood and {mood: 1.0}))
            seconds, csat = (90 if seconds > 0 else None), None
        else:
            others.append(contact(n, channel, when, client, org, seconds, csat, mood and {mood: 1.0}))
            seconds = seconds if when and seconds >= 0 else None
        plain.append(((when and when.date().replace(day=1), org, channel), client, seconds, csat and float(csat), mood))
    where = save(spark, tmp_path, call_docs=(calls, CALLS), contact_docs=(others, CONTACTS))
    mean = lambda values: pytest.approx(statistics.mean(values)) if values else None
    expected = {}
    for shown in itertools.product([True, False], repeat=3):
        groups = {}
        for keys, *rest in plain:
            groups.setdefault(tuple(k if s else None for k, s in zip(keys, shown)), []).append(rest)
        for keys, rows in groups.items():
            known = lambda i: [r[i] for r in rows if r[i] not in (None, "")]
            expected[shown + keys] = (len(rows), len(set(known(0))), mean(known(1)), mean(known(2)), mean([float(m == "NEGATIVE") for m in known(3)]))
    got = {tuple(r)[:6]: tuple(r)[6:] for r in K.omnichannel_kpi_cube(spark, where).collect()}
    assert got == expected


def test_review_sample_is_fair_and_repeatable(spark, tmp_path):
    rows = [call(1000 + 10 * agent + k, at(k), agent=agent) for agent in range(400) for k in range(10)]
    rows += [call(9001, at(1), agent=900), call(9002, at(1), agent=None), call(9003, None, agent=900)]
    agents = [(0, 31), (0, 30), (0, None), (1, None)]
    tables = lambda n: dict(call_docs=(rows * n, CALLS), agent_docs=(agents * n, "user_id long, qa_id long"))
    once, twice = (coaching.qa_review_sample(spark, save(spark, tmp_path / str(n), **tables(n))).collect() for n in (1, 2))
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    assert len(once) == 400 * 5 + 1 and {r.reviewer_id for r in once if r.agent_id == 0} == {30}
    assert all(r.month == dt.date(2024, 3, 1) for r in once)
    for k in range(10):  # each place among an agent's calls is drawn in about half the cases
        assert 150 < sum(r.call_id % 10 == k for r in once if r.agent_id < 400) < 250


def test_alerts_equal_plain_statistics(spark, tmp_path):
    draw = random.Random(8)
    scores, rows = {}, []
    for n in range(600):
        agent, month = draw.randrange(6), draw.choice([1, 2, 3, 5, 6, 11, 12])
        score = 80.0 if agent == 0 else draw.gauss(80 - 15 * (month in (3, 12)), 5)
        scores.setdefault((agent, month), []).append(score)
        rows.append(call(n, dt.datetime(2024, month, 9), agent=agent, score=score))
    rows += [call(1000 + k, at(k), agent=0, score=s) for k, s in enumerate([None, float("nan"), float("inf")])]
    got = {(r.agent_id, r.month.month): r for r in coaching.agent_compliance_alerts(spark, save(spark, tmp_path, call_docs=(rows, CALLS))).collect()}
    assert set(got) == set(scores)
    for (agent, month), own in scores.items():
        r, earlier = got[agent, month], [s for m in range(month - 3, month) for s in scores.get((agent, m), [])]
        assert (r.calls, r.earlier_calls) == (len(own), len(earlier))
        assert r.avg_compliance == pytest.approx(statistics.mean(own))
        assert r.earlier_avg == (pytest.approx(statistics.mean(earlier)) if earlier else None)
        fall = statistics.mean(earlier) - statistics.mean(own) if len(earlier) > 1 else 0
        assert r.alert == (fall > 0.001 and fall > 2 * statistics.stdev(earlier) * (1 / len(own) + 1 / len(earlier)) ** 0.5)
    assert any(r.alert for r in got.values())
