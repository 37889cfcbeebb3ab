"""Landing-line rules on made-up lines covering each rule."""

from pyspark.sql import functions as F

from switchboard.operators.validation import validate_entity_lines, validate_lines
from switchboard.sources import landing as L


def _check(spark, entity, lines):
    df = spark.createDataFrame([(entity, l) for l in lines], "entity string, line string")
    return validate_entity_lines(df, entity).collect()


def test_client_rules(spark):
    good = '{"client_id": " 7 ", "organisation_id": 1.0, "client_first_name": "A", "client_last_name": null, "client_language": null, "client_email": "e", "client_mobile": "m", "extra": 5}'
    rows = _check(spark, "client", [
        good,
        '{"organisation_id": 1, "client_first_name": "A", "client_last_name": null, "client_language": null, "client_email": "e", "client_mobile": "m"}',
        '{"client_id": 1.5, "organisation_id": null, "client_first_name": 5, "client_last_name": null, "client_language": null, "client_email": "e", "client_mobile": "m"}',
        '{"client_id": 1, "organisation_id": 2, "client_fi',
        '[1, 2]',
    ])
    assert rows[0]["valid"] and rows[0]["record"]["client_id"] == 7 and rows[0]["record"]["organisation_id"] == 1
    assert "client_id: missing" in rows[1]["remark"]
    r = rows[2]["remark"]
    assert "client_id: not an integer" in r and "organisation_id: null not allowed" in r and "client_first_name: not a string" in r
    assert rows[3]["remark"] == "line: not a JSON object" and rows[4]["remark"] == "line: not a JSON object"


def test_bool_and_float_rules(spark):
    base = '"channel_id": 1, "channel_name": "c"'
    rows = _check(spark, "channel", ['{' + base + '}', '{"channel_id": true, "channel_name": "c"}'])
    assert rows[0]["valid"] and not rows[1]["valid"]
    df = spark.createDataFrame(
        [("user", '{"user_id": 1, "is_active": "%s"}' % v) for v in ("Yes", "off", "", "2")],
        "entity string, line string")
    rows = validate_entity_lines(df, "user").collect()
    assert [("is_active: not a boolean" in r["remark"]) for r in rows] == [False, False, True, True]
    assert [r["record"]["is_active"] for r in rows[:2]] == [True, False]


def test_all_entities_add_up(spark, small):
    from switchboard.sources import landing as L
    lines = L.landing_lines(L.read_landing(spark, small))
    checked = validate_lines(lines)
    assert checked.count() == lines.count()
    assert checked.filter("valid").count() + checked.filter("NOT valid").count() == lines.count()
    assert checked.filter("valid AND remark <> ''").count() == 0


def test_whole_numbers_as_text_and_repeated_keys(spark):
    line = '{"channel_id": "%s", "channel_name": "c"}'
    texts = {"7": True, " +7 ": True, "1.0": True, "-3": True, "1e3": False, "7.": False, "1.5": False, "": False, "\\t7": False}
    rows = _check(spark, "channel", [line % t for t in texts])
    assert {t: r["valid"] for t, r in zip(texts, rows)} == texts
    twice, broken = _check(spark, "channel", ['{"channel_id": 1, "channel_id": 2, "channel_name": "c"}', '{"channel_id": 1, "channel_id": 2'])
    assert (twice["remark"], broken["remark"]) == ("line: a key occurs twice", "line: not a JSON object")


def test_lines_of_one_file_are_judged_by_several_tasks(spark):
    files = spark.range(1).selectExpr("'landing/o/user_data/f.json' file_path", "'user' entity", "timestamp'2024-01-01' modified_at",
                                      "encode(repeat('{}\n', 500), 'UTF-8') content").coalesce(1)
    lines = L.landing_lines(files)
    tasks = lines.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 500
