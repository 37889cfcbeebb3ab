"""Operators on training text, against plain versions on small made-up rows."""

import collections
import functools
import gzip
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from switchboard.llm import archives, backoff, leaks, lines, mixing, near_copies, pages, toxicity, vectors
from switchboard.llm.words import shingles, words

WORD = re.compile(r"[^\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, lang string, source string, n_dropped string"
draw = random.Random(4)
VOCABULARY = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]


def prose(n):
    return " ".join(draw.choices(VOCABULARY, k=n))


def table(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 2}", "x") for i, t in enumerate(texts)], schema)


def changed(text, places):
    w = text.split()
    for p in places:
        w[p] = "new%d" % p
    return " ".join(w)


BASE = prose(200)
ODD = [None, "", " \n\t ", "one", "One", "two words", BASE, BASE.upper(), changed(BASE, [5, 90]), changed(BASE, range(0, 200, 9)), prose(9000), prose(60)]


def test_words_are_split_and_hashed_alike_in_any_batch():
    texts = [*ODD, "a\x0bb\x0cc", "é x ü", "x" * 9000 + " y"]
    whole = [s for b in words(pa.array(texts, pa.string())) for s in shingles(b, 1)]
    assert [len(s) for s in whole] == [len(set(WORD.findall((t or "").lower()))) for t in texts]
    alone = [next(iter(shingles(next(iter(words(pa.array([t], pa.string())))), 1))) for t in texts]
    assert all((a == b).all() for a, b in zip(whole, alone))


def test_near_copies_match_all_pairs(spark):
    texts = ODD + [changed(BASE, draw.sample(range(200), k)) for k in range(1, 30)]
    got = {r.doc_id: r for r in near_copies.near_copies(table(spark, texts), shingle_words=2).collect()}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 2]) for i in range(max(len(w) - 1, min(len(w), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root))]


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    # Any two texts are alike at about 0.73, those of a pair at about 0.82.
    draw = random.Random(8)
    template, texts = [f"w{i}" for i in range(601)], []
    for i in range(0, 1600, 2):
        places = draw.sample(range(0, 600, 2), 39)
        for k, own in enumerate((places[9:24], places[24:])):
            new = {p: f"new{i}-{p}" for p in places[:9]} | {p: f"new{i + k}-{p}" for p in own}
            texts.append(" ".join(new.get(p, w) for p, w in enumerate(template)))
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(table(spark, texts), shingle_words=2).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_common_lines_stay_in_the_largest_document_only(spark):
    common = "This line is made up and stands in every one of many texts"
    texts = [f"a{i}\n {common.upper() if i % 2 else common}\t\nend\n" for i in range(6)] + [None, "", common[:30]]
    got = {r.doc_id: r for r in lines.drop_common_lines(table(spark, texts)).collect()}
    for i in range(5):
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (f"a{i}\nend\n", 4, 1)
    assert got[5].text == texts[5] and (got[6].text, got[6].n_lines) == ("", 1) and got[8].text == common[:30]
    rare = lines.drop_common_lines(table(spark, texts[:4])).collect()
    assert all(r.n_dropped == 0 for r in rare)


def test_leaks_finds_copied_items_only(spark):
    items = [prose(30), prose(50), None, "", prose(18)]
    texts = [prose(40) + " " + items[0].upper() + ".\n" + prose(9), items[1], changed(items[1], [4]), changed(items[1], [4, 20, 40]), prose(80), None, "", items[4] + " " + items[4]]
    found = leaks.leaks(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 1), (7, 4)}
    assert sorted(r.start for r in found if r.doc_id == 7) == [0, 18]
    assert {r.doc_id: r.start for r in found}[0] == 40


def test_leaks_match_all_windows(spark):
    items = [prose(n) for n in (12, 25, 60)] + ["of of of of of of", "two words"]
    texts = [prose(300) for _ in range(5)] + ["Two  Words", "two words more"]
    for k in range(40):
        cut = [changed(i, draw.sample(range(len(i.split())), draw.randint(0, 2))) for i in draw.sample(items[:3], 2)]
        texts.append(" ".join([prose(k), cut[0], prose(k % 3), cut[1], prose(9), cut[0]]))
    runs = lambda w: [tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))]
    expected = []
    for d, text in enumerate(texts):
        all_runs = runs(text.lower().split())
        for i, item in enumerate(items):
            size, wanted, near = len(item.split()), collections.Counter(runs(item.split())), []
            for start in range(max(len(all_runs) - max(size - 4, 1), 0) + 1):
                held = collections.Counter(all_runs[start:start + max(size - 4, 1)])
                similarity = (held & wanted).total() / (held | wanted).total()
                if similarity >= 0.8:
                    if near and 2 * (start - near[-1][0]) < size:
                        near[-1] = (start, max(near[-1][1], similarity))
                    else:
                        near.append((start, similarity))
            expected += [(d, i, round(x, 6)) for _, x in near]
    found = leaks.leaks(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    got, wanted = (collections.Counter(x) for x in ([(r.doc_id, r.item_id, round(r.similarity, 6)) for r in found], expected))
    assert (got - wanted, wanted - got) == ({}, {}) and len(expected) > 50


def test_leaks_in_rows_with_repeated_ids(spark):
    item = prose(30)
    docs = spark.createDataFrame([(1, prose(50)), (1, f"{prose(9)} {item}"), (None, item), (2, item), (2, item)], "doc_id long, text string")
    found = leaks.leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.start) for r in found) == [(0, 0), (1, 9), (2, 0), (2, 0)]


def test_mixture_meets_its_targets(spark):
    texts = [prose(50 + i) for i in range(120)] + [None, ""]
    rows = mixing.mix(table(spark, texts), targets={"source": {"s0": 0.7, "s1": 0.3}}).collect()
    assert len(rows) == len(texts)
    seen = collections.Counter()
    for r in rows:
        seen[r.source] += r.rate * r.n_tokens
        assert r.copies in (math.floor(r.rate), math.floor(r.rate) + 1)
    assert seen["s0"] / sum(seen.values()) == pytest.approx(0.7, abs=1e-3)
    assert mixing.mix(table(spark, [])).count() == 0


def test_toxicity_learns_pairs_of_terms():
    # Made-up terms: 1 or 2 alone is harmless, both together are not.
    sample = [np.unique(np.array([k for k in (1, 2) if draw.random() < 0.5] + draw.sample(range(10, 60), 5), np.uint64)) for _ in range(1500)]
    labels = np.array([float(1 in t and 2 in t) for t in sample])
    model = toxicity.fit(sample, labels)
    x = lambda *held: np.array([[float(t in held) for t in model.terms]])
    assert model.margins(x(1, 2)) > 1 and model.margins(x(1)) < -1 and model.margins(x(2)) < -1


def test_toxicity_scores_every_text(spark):
    insult = "madeupslur"  # stands for an insult
    texts = [prose(40) + (f" {insult}! " if i % 4 == 0 else " ") + prose(9) for i in range(200)] + [None, "", insult]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(151, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200)) and scores[202] > 0.7 and max(scores[200], scores[201]) < 0.5
    assert toxicity.keep_clean(docs, model).columns == docs.columns
    assert toxicity.learn(docs, labels.limit(0)).margins(np.zeros((1, 0))) < 0


@pytest.mark.parametrize("packed", [False, True])
def test_arc_files_become_warc_files(spark, tmp_path, packed):
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    bodies = [page + b"same", page + b"WARC/1.1\r\n\r\nhttp://x 1 2 3 4\n", page + b"same", page, b"plain \xff\x00 bytes"]
    for version, names in (("1", ""), ("2", " 200 - - 0 f.arc")):
        about = f"{version} 0 made-up\nfields\n\n".encode()
        data = b"filedesc://f.arc 0.0.0.0 20240101000000 text/plain" + names.encode() + f" {len(about)}\n".encode() + about
        for i, b in enumerate(bodies):
            data += f"http://h/{version} {i} 0.0.0.0 2024010100000{i} text/html{names} {len(b)}\n".encode() + b + b"\n"
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"f{version}.arc").write_bytes(gzip.compress(data) if packed else data)
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.url: r for r in archives.read_warcs(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == 10
    first = got["http://h/1 0"]
    assert first.record_type == "response" and first.payload == b"same" and first.date == "2024-01-01T00:00:00Z"
    assert {u for u, r in got.items() if r.refers_to == first.record_id} == {"http://h/1 2", "http://h/2 0", "http://h/2 2"}
    assert got["http://h/1 1"].payload == bodies[1][len(page):] and got["http://h/1 3"].payload == b""
    assert got["http://h/1 4"].record_type == "resource" and got["http://h/1 4"].payload == bodies[4]
    assert first.digest == "sha1:" + archives.digest(b"same")


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=32)
    rows = [rng.normal(size=32) for _ in range(150)] + [base + rng.normal(scale=0.2, size=32) for _ in range(60)] + [base, base, base * 3]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] * 32, [math.inf] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]]
    data = [[float(x) for x in v] for v in rows] + odd
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")).collect()}
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    root = np.arange(len(x))
    for _ in x:
        root = np.array([root[row].min() for row in linked])
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == root.tolist()
    n = len(x)
    assert [got[n + i].n_links for i in range(len(odd))] == [0] * 6 + [1, 1] and got[n + 7].component_id == n + 6


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_matches_a_plain_model(spark, order):
    texts = [prose(draw.randint(1, 200)) for _ in range(60)] + [None, "", "of of of of of of of of of of"]
    texts += [" ".join(t.split()[3:40]) + " of " + t for t in texts[:9]]  # so that longer runs repeat
    docs = table(spark, texts)
    got = {r.doc_id: r for r in backoff.score_texts(docs, docs.doc_id % 5 != 2, order).collect()}
    tokens = {i: WORD.findall((t or "").lower()) + [""] for i, t in enumerate(texts)}
    runs = lambda t, k: [tuple(["", *t][i - k + 1 : i + 1]) for i in range(max(k - 1, 1), len(t) + 1)]
    seen = {k: collections.Counter(g for i, t in tokens.items() if i % 5 != 2 for g in runs(t, k)) for k in range(1, order + 1)}
    single = seen[1]
    total = sum(single.values())
    factors = {k: backoff.discounts(np.array([sum(x == r for x in c.values()) for r in range(1, 7)])) for k, c in seen.items()}
    less = lambda g: (lambda c: c * factors[len(g)][c] if c <= 5 else c - 0.5)(seen[len(g)][g])
    freed = sum(c - less(g) for g, c in single.items())
    followers = collections.defaultdict(list)
    for k in range(2, order + 1):
        for g in seen[k]:
            followers[g[:-1]].append(g[-1])

    @functools.cache
    def weight(h):
        return (1 - sum(prob(h, w) for w in followers[h])) / (1 - sum(prob(h[1:], w) for w in followers[h]))

    def prob(h, w):
        if not h:
            return (less((w,)) if (w,) in single else freed) / total
        if (*h, w) in seen[len(h) + 1]:
            return less((*h, w)) / seen[len(h)][h]
        return prob(h[1:], w) * (weight(h) if h in seen[len(h)] else 1)

    longest = max(followers, key=lambda h: (len(h), len(followers[h])))
    assert sum(prob(longest, w) for w in [*(w for w, in single), "never seen"]) == pytest.approx(1)
    for i, t in tokens.items():
        past = ["", *t]
        assert got[i].score == pytest.approx(sum(math.log10(prob(tuple(past[max(j - order + 1, 0) : j]), past[j])) for j in range(1, len(past))))
        assert got[i].base_score == pytest.approx(sum(math.log10((single[w,] + 1) / (total + len(single) + 1)) for w in t))
        assert (got[i].n_tokens, got[i].n_known, got[i].held_out) == (len(t), sum((w,) in single for w in t), i % 5 == 2)


def test_backoff_scores_rows_with_repeated_or_missing_ids_by_themselves(spark):
    texts = [prose(40) for _ in range(20)]
    ids = [7, 7, None, None, *range(100, 116)]
    docs = spark.createDataFrame([(i, texts[0] if n < 4 else t, n > 4) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, learn boolean")
    got = backoff.score_texts(docs, docs.learn).collect()
    alike = {round(r.score, 9) for r in got if r.doc_id in (7, None)}
    assert len(got) == 20 and len(alike) == 1 and sum(r.doc_id is None for r in got) == 2


def test_main_text_leaves_out_what_surrounds_it():
    long = "The cat and the dog are in the house with a hat that is on it. " * 4
    page = (f"<title>t</title><nav><a href=1>Home</a></nav><script>x='</p><p>no'</script><div class='ad'>Buy it and be the first of all.</div>"
            f"<article><h1>A &amp; B</h1><p>{long}<p>x &lt;b&gt;\n  y<br>z<aside>{long}</aside></article><div class=comments><p>{long}</div><footer>{long}</footer>")
    assert pages.main_text(page) == f"A & B\n{long.strip()}\nx <b> y z"
    plain = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>{long}</div><div>Short and open</div><div>{long}</div>"
    assert pages.main_text(plain) == f"{long.strip()}\nShort and open\n{long.strip()}"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p> </p>") == ""


def test_main_text_inside_wrappers_named_after_their_surroundings():
    long = "The cat and the dog are in the house with a hat that is on it. " * 4
    article, aside = f"<article><p>{long}</p></article>", f"<div class='sidebar left'>{long}</div>"
    for name in ("content no-sidebar", "with-comments", "page sidebar", "social"):
        assert pages.main_text(f'<div class="{name}">{article}{aside}</div>') == long.strip()
    assert pages.main_text(f'<div class="content no-sidebar"><p>{long}</p>{aside}</div>') == long.strip()
    assert pages.main_text(f"{article}<div class=related-posts><article>{long}</article></div>") == long.strip()
    assert pages.main_text(f"<footer><div class=social>{article}</div></footer>") == ""


@pytest.mark.parametrize("long", [
    "Кошка и собака живут в доме у реки, а по утрам они вместе ходят к старому мосту. " * 3,
    "Kot i pies mieszkają w domu nad rzeką, a rano chodzą razem do starego mostu. " * 3,
    "猫和狗住在河边的房子里,每天早上它们一起走到那座古老的桥边,看着船只慢慢驶过。" * 3])
def test_main_text_in_languages_without_stop_words(long):
    page = f"<div><a href=1>{long[:20]}</a> <a href=2>{long[20:40]}</a></div><div><p>{long}</p><p>{long[:35]}</p><p>{long}</p></div><div><a href=3>{long}</a></div>"
    assert pages.main_text(page).split("\n") == [long.strip(), long[:35].strip(), long.strip()]


def test_rows_with_repeated_or_missing_ids_lose_their_own_lines_only(spark):
    common = "This line is made up and stands in every one of many texts"
    rows = [(1, f"first\n{common}"), (1, f"a1\nb1\n{common}\nc1"), (None, f"{common}\nn"), (2, common), (3, common), (3, common), (4, None)]
    docs = spark.createDataFrame([(*r, k, k, k) for k, r in enumerate(rows)], "doc_id long, text string, _lines int, _dropped int, _row int")
    got = {r._lines: r for r in lines.drop_common_lines(docs).collect()}
    assert [got[k].text for k in range(4)] == ["first", "a1\nb1\nc1", "n", ""] and got[6].text == "" and got[0]._row == got[0]._dropped == 0
    assert sorted((got[4].text, got[5].text)) == ["", common]


def test_only_first_captures_carry_their_payload():
    about, page = b"1 0 made-up\nfields\n", b"HTTP/1.1 200 OK\r\n\r\nsame"
    data = b"filedesc://f.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    places = []
    for i in range(3):
        places.append(len(data) + (i > 0))
        data += b"\n" * (i > 0) + b"http://h/%d 0.0.0.0 2024010100000%d text/html %d\n" % (i, i, len(page)) + page
    again = [{"place": places[2], "first_id": "one", "first_url": "http://h/0", "first_captured": "20240101000000"}]
    batch = pa.RecordBatch.from_pylist([{"path": "f.arc", "content": data, "revisits": again}])
    got = [r for b in archives._captures([batch]) for r in b.to_pylist()]
    assert [(r["first_id"], r["payload"]) for r in got] == [(None, b"same"), (None, b"same"), ("one", b"")]


def test_empty_arc_files_hold_no_records():
    assert list(archives.arc_records(b"")) == []


def test_main_text_keeps_sections_named_after_the_subject():
    long = "The cat and the dog are in the house with a hat that is on it. " * 4
    own = "".join(f"<{tag}><p>{long}{k}</p></{tag.split()[0]}>" for k, tag in enumerate(["section id=naval-battles", 'section id="related-work"', 'div class="share-price"']))
    around = "".join(f'<div class="{name}">{long}</div>' for name in ("share-buttons", "related-posts", "ad", "newsletter_signup", "comments"))
    assert pages.main_text(f"<article>{own}{around}</article>") == "\n".join(f"{long}{k}" for k in range(3))


def test_main_text_between_and_beside_content():
    long = "The cat and the dog are in the house with a hat that is on it. " * 4
    names, linked = "Anna Berg, Carl Dorn, Emil Falk, Gerd Horn", "See <a href=1>the long list of all cats</a> here."
    for short in (names, linked):
        plain = short.replace("<a href=1>", "").replace("</a>", "")
        assert pages.main_text(f"<p>{long}</p><p>{short}</p><p>{long}</p>") == f"{long.strip()}\n{plain}\n{long.strip()}"
    assert pages.main_text(f"<p>{long}</p><p><a href=1>Read this as well, it is on the cat</a></p><p>{long}</p>") == f"{long.strip()}\n{long.strip()}"
    notice = "<p>We use cookies on this site to make it work for you.</p>"
    assert pages.main_text(f"{notice}<article><p>{long}</p></article>{notice}") == long.strip()
