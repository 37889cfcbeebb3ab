"""Golden rows for the call-flattening expressions (inputs made up for the test)."""

from pyspark.sql import functions as F

from switchboard.functions import calls as C


def _one(spark, expr, ddl, value):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_sentiment_top_ties_and_nulls(spark):
    ddl = "m map<string,double>"
    top = C.sentiment_top("m")
    assert tuple(_one(spark, top, ddl, {"NEGATIVE": 0.1, "NEUTRAL": 0.2, "POSITIVE": 0.7})) == ("POSITIVE", 0.7)
    assert tuple(_one(spark, top, ddl, {"POSITIVE": 0.5, "NEGATIVE": 0.0, "NEUTRAL": 0.5})) == ("NEUTRAL", 0.5)
    assert _one(spark, top, ddl, {}) is None
    assert _one(spark, top, ddl, None) is None
    assert _one(spark, top, ddl, {"NEUTRAL": None}) is None
    assert tuple(_one(spark, top, ddl, {"NEUTRAL": None, "NEGATIVE": -1.0})) == ("NEGATIVE", -1.0)


def test_keyword_text(spark):
    ddl = "m map<string,map<string,int>>"
    kt = C.keyword_text("m")
    assert _one(spark, kt, ddl, {"open": {"hello": 2, "hi": 1}, "close": {"bye": 1}}) == "bye; hello, hi"
    assert _one(spark, kt, ddl, {"b": {"x": None}, "a": {" z": 1, "Z": None}}) == " z; "
    assert _one(spark, kt, ddl, {}) == ""
    assert _one(spark, kt, ddl, None) is None


def test_transcripts(spark):
    ddl = "m map<string,array<string>>"
    t = C.utterances_text("m")
    assert _one(spark, t, ddl, {"English": ["c"], "english": ["a", "b"], "tamil": ["x"]}) == "abc"
    assert _one(spark, t, ddl, {"hindi": ["[x]", None, " y"]}) == "x y"
    assert _one(spark, t, ddl, None) == ""
    full = C.full_text("m")
    assert _one(spark, full, "m map<string,string>",
                {"english": "[a]", "hindi": "h", "transcript_for_summary": "s"}) == "h[a]"
    assert _one(spark, full, "m map<string,string>", None) == ""


def test_intents_brackets_scores(spark):
    assert _one(spark, C.intent_text("m"), "m map<string,double>", {"refund": 1.0, "Refund": None}) == "Refund, refund"
    assert _one(spark, C.intent_text("m"), "m map<string,double>", None) is None
    assert _one(spark, C.strip_brackets("s"), "s string", "[sales, care]") == "sales, care"
    assert _one(spark, C.strip_brackets("s"), "s string", None) == ""
    for text, want in (("3.7", 3), ("-1.5", -1), (" 4 ", 4), ("", None), (None, None), ("x", None)):
        assert _one(spark, C.truncated_score("s"), "s string", text) == want


def test_duration_and_call_time(spark):
    for text, want in (("01:10:32.10", 4232.1), ("6:18", 378.0), ("12:34", 754.0), ("", None),
                       (None, None), ("0:61", None), ("1:60:00", None), (" 0:00:05.5 ", 5.5)):
        got = _one(spark, C.duration_seconds("s"), "s string", text)
        assert (got is None and want is None) or abs(got - want) < 1e-9, (text, got)
    import datetime as dt
    assert _one(spark, C.call_time("s"), "s string", "2024-03-01 10:00:00") == dt.datetime(2024, 3, 1, 10)
    assert _one(spark, C.call_time("s"), "s string", "2024-03-01T10:00:00.250Z") == dt.datetime(2024, 3, 1, 10, 0, 0, 250000)
    for bad in ("01/03/2024 10:00", "N/A", "", None):
        assert _one(spark, C.call_time("s"), "s string", bad) is None


def test_draws_are_reproducible_and_balanced(spark):
    df = spark.range(20000).select(F.col("id").alias("k"))
    esc, reason = C.escalation_draw("k")
    out = df.select("k", esc.alias("e"), reason.alias("r"), C.score_draw("k", "csat").alias("s"),
                    C.customer_draw("k").alias("c"))
    a = out.collect()
    assert a == out.collect()
    n = len(a)
    yes = [r for r in a if r["e"] == "yes"]
    assert abs(len(yes) / n - 0.5) < 0.03
    for name, odds in zip(C.ESCALATION_REASONS, C.ESCALATION_ODDS):
        assert abs(sum(r["r"] == name for r in yes) / len(yes) - odds) < 0.03
    assert all(r["r"] == "" for r in a if r["e"] == "no")
    scores = [float(r["s"]) for r in a]
    assert min(scores) >= 1 and max(scores) < 5
    for lo in range(1, 5):
        assert abs(sum(lo <= s < lo + 1 for s in scores) / n - 0.25) < 0.03
    assert all(1 <= r["c"] <= 1000 for r in a)
