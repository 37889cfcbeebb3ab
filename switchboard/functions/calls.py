"""Expressions that flatten a call document into analysable columns.

Every function takes and returns a ``Column`` built from built-in Spark
functions and higher-order functions, so the work stays inside whole-stage
code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transcript languages in the order their texts are concatenated. Keys are
# case-sensitive: ``english`` and ``English`` are different languages here.
TRANSCRIPT_LANGUAGES = ("hindi", "english", "arabic", "marathi", "English")

# Status text of a call whose speech analytics finished.
COMPLETED = "Process Completed"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_top(m: Column | str) -> Column:
    """Dominant entry of a ``map<string,double>`` as ``struct<label, score>``.

    Entries with a null value are ignored; the greatest value wins, ties go to
    the key that sorts first. A null or empty map (or one with only null
    values) gives a null struct.
    """
    entries = F.filter(F.map_entries(_c(m)), lambda e: e["value"].isNotNull())
    # Sort by value descending, then key ascending; the head is the winner.
    ranked = F.array_sort(
        F.transform(entries, lambda e: F.struct(
            (-e["value"]).alias("neg"), e["key"].alias("key"), e["value"].alias("value"))))
    top = F.get(ranked, 0)
    return F.when(F.size(entries) > 0,
                  F.struct(top["key"].alias("label"), top["value"].alias("score")))


def keyword_text(m: Column | str) -> Column:
    """Tracked keywords ``map<category, map<keyword, count>>`` as one text.

    Categories in ascending order joined by ``'; '``; inside a category the
    keywords with a non-null count, ascending, joined by ``', '``.
    """
    mc = _c(m)
    return F.array_join(
        F.transform(
            F.array_sort(F.map_keys(mc)),
            lambda cat: F.array_join(
                F.array_sort(F.map_keys(F.map_filter(mc[cat], lambda k, v: v.isNotNull()))),
                ", ")),
        "; ")


def utterances_text(m: Column | str, languages=TRANSCRIPT_LANGUAGES) -> Column:
    """Utterances of a ``map<language, array<string>>`` in language order,
    concatenated without separator; null utterances skipped, brackets removed."""
    mc = _c(m)
    parts = [F.coalesce(F.try_element_at(mc, F.lit(lang)), F.array().cast("array<string>"))
             for lang in languages]
    joined = F.array_join(F.concat(*parts), "")
    return F.regexp_replace(F.coalesce(joined, F.lit("")), r"[\[\]]", "")


def full_text(m: Column | str, languages=TRANSCRIPT_LANGUAGES) -> Column:
    """Texts of a ``map<language, string>`` in language order, brackets kept."""
    mc = _c(m)
    return F.concat_ws("", *[F.try_element_at(mc, F.lit(lang)) for lang in languages])


def intent_text(m: Column | str) -> Column:
    """Keys of the intent map in ascending order joined by ``', '``."""
    return F.array_join(F.array_sort(F.map_keys(_c(m))), ", ")


def strip_brackets(c: Column | str) -> Column:
    """Remove every ``[`` and ``]``; null becomes empty text."""
    return F.regexp_replace(F.coalesce(_c(c), F.lit("")), r"[\[\]]", "")


_HMS = r"^(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)$"
_MS = r"^(\d+):(\d{1,2})$"


def duration_seconds(c: Column | str) -> Column:
    """Seconds of an ``H:MM:SS.ff`` or ``M:SS`` text; other text gives null."""
    t = F.trim(_c(c))
    h = F.regexp_extract(t, _HMS, 1).try_cast("double")
    m = F.regexp_extract(t, _HMS, 2).try_cast("double")
    s = F.regexp_extract(t, _HMS, 3).try_cast("double")
    m2 = F.regexp_extract(t, _MS, 1).try_cast("double")
    s2 = F.regexp_extract(t, _MS, 2).try_cast("double")
    return (F.when(t.rlike(_HMS) & (m < 60) & (s < 60), h * 3600 + m * 60 + s)
             .when(t.rlike(_MS) & (m2 < 60) & (s2 < 60), m2 * 60 + s2))


def call_time(c: Column | str) -> Column:
    """Call start as a UTC timestamp from ``YYYY-MM-DD HH:MM:SS`` or
    ``YYYY-MM-DDTHH:MM:SS.fffZ``; other text gives null.

    Relies on the session time zone being UTC (see ``session.DEFAULT_CONF``).
    """
    t = _c(c)
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
               F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))))


def truncated_score(c: Column | str) -> Column:
    """Decimal text read as a number and truncated toward zero; bad text gives null."""
    d = F.trim(_c(c)).try_cast("decimal(38,10)")
    return F.when(d.isNotNull(), F.when(d < 0, F.ceil(d)).otherwise(F.floor(d)).cast("bigint"))


def unit_draw(key: Column | str, tag: str) -> Column:
    """Reproducible uniform number in [0, 1) from a key and a column tag.

    A 64-bit hash of (key, tag) keeps draws of different columns independent
    and makes every rerun and every copy of the same key agree.
    """
    bits = F.pmod(F.xxhash64(_c(key), F.lit(tag)), F.lit(1 << 53))
    return bits.cast("double") / float(1 << 53)


def score_draw(key: Column | str, tag: str) -> Column:
    """Stand-in score text of a number in [1, 5) with two decimals."""
    return (F.floor(F.lit(100) + unit_draw(key, tag) * 400) / 100).cast("decimal(3,2)").cast("string")


def customer_draw(key: Column | str) -> Column:
    """Stand-in CRM customer id in 1..1000."""
    return (F.floor(unit_draw(key, "customer_id") * 1000) + 1).cast("int")


# Escalation reasons and the odds the stand-in draw gives them once a call is
# escalated: 1/4, 3/16, 9/64 and 27/64 (a cascade of three 1-in-4 draws).
ESCALATION_REASONS = ("billing dispute", "agent incompetency", "service delay", "policy constrain")
ESCALATION_ODDS = (16 / 64, 12 / 64, 9 / 64, 27 / 64)


def escalation_draw(key: Column | str) -> tuple[Column, Column]:
    """Stand-in escalation flag ('yes' at 1/2) and reason, reproducible by key."""
    yes = unit_draw(key, "escalation") < 0.5
    u = unit_draw(key, "escalation_reason")
    reason = None
    bound = 0.0
    for name, odds in zip(ESCALATION_REASONS[:-1], ESCALATION_ODDS[:-1]):
        bound += odds
        reason = (F.when(u < bound, F.lit(name)) if reason is None
                  else reason.when(u < bound, F.lit(name)))
    reason = reason.otherwise(F.lit(ESCALATION_REASONS[-1]))
    return (F.when(yes, F.lit("yes")).otherwise(F.lit("no")),
            F.when(yes, reason).otherwise(F.lit("")))
