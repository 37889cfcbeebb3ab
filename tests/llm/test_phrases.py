"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter
from pathlib import Path

from switchboard.llm import phrases
from switchboard.session import run_dir


def plainly(rows, support, longest, listed):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    often = {p: a for p, a in counts.items() if a >= support}
    inner = set()
    for (lang, words), a in often.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                if j - i < len(words) and often[lang, words[i:j]] == a:
                    inner.add((lang, words[i:j]))
    out = {}
    for (lang, words), a in often.items():
        if len(words) > 1 and (lang, words) not in inner:
            score, _, l, r = min((1000 * a * totals[lang] // (often[lang, words[:k]] * often[lang, words[k:]]), k,
                                  often[lang, words[:k]], often[lang, words[k:]]) for k in range(1, len(words)))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -s)
            for lang, found in out.items() for rank, (s, a, p, l, r) in enumerate(sorted(found)[:listed], 1)}


def rows():
    """Made-up texts of few words, with phrases that always stay together."""
    draw = random.Random(5)
    words = ["Ab", "ab", "c", "dé", "É", "new york", "new york city", "x\ty z", " "]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "  ", " ", ", ", "\n", ". "]) for _ in range(draw.randrange(40))) for _ in range(150)]
    return [(draw.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", None), ("en", ""), (None, " .;\n"), ("fr", "a a a a a a a a a")] \
        + [("en", "one long text " * 3000)]


def test_equal_to_plain_counting(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "lang string, text string, phrase int").repartition(3)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    for support, longest, listed in ((5, 5, 2000), (12, 3, 7)):
        got = phrases.collocations(docs, support, longest, listed)
        assert {tuple(r) for r in got.collect()} == plainly(rows(), support, longest, listed)


def test_many_frequent_phrases_take_little_disk(spark, monkeypatch):
    """Made-up texts in which nearly all phrases of up to four words are frequent."""
    draw = random.Random(3)
    made = [("en", " ".join(draw.choices(["north", "south", "east", "west", "upward", "downward", "left", "right"], k=400))) for _ in range(300)]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 50_000)
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 20_000)
    jobs = Path(run_dir(spark, "phrases")).parent
    before = set(jobs.iterdir())
    got = {tuple(r) for r in phrases.collocations(spark.createDataFrame(made, "lang string, text string").repartition(3), 10, 5, 2000).collect()}
    assert got == plainly(made, 10, 5, 2000)
    written = sum(f.stat().st_size for job in set(jobs.iterdir()) - before for f in job.rglob("*.parquet"))
    assert written < sum(len(text) for _, text in made) / 2


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
