"""The corpus operators against brute force on small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ingestflow.llm import (decontamination, exact_dedup, language_model, line_dedup, mixing, quality,
                            repeated_spans, similar_texts, toxicity, web_archive)

SCHEMA = "doc_id long, text string, lang string, n long, digest string, id long"
BASE = " ".join(f"word{i}" for i in range(60))
#: Invented texts: NULL, empty, blanks only, copies, near copies, shared lines, a very long text.
TEXTS = [None, "", " \t ", "short", BASE, BASE, BASE.replace("word30", "other"), BASE + " tail",
         "A shared line here\nown line of nine", "a SHARED line here \nanother line of ten",
         "la la " * 3000, "intro " + BASE.upper(), "é È shared line\n\n\né È shared line", "é È shared line"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if t is None else "en", i, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_exact_duplicates(docs, nothing, spark):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    for i, t in enumerate(TEXTS):
        group = groups[t or ""]
        assert tuple(got[i]) == (i, max(group), len(group), i == max(group),
                                 hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    no_ids = spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")
    assert [r.kept for r in exact_dedup.exact_duplicates(no_ids).collect()] == [True, True]


def test_shared_lines(docs, nothing):
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    key = lambda line: lower(line).strip(" \t\n\x0b\f\r")
    holders = collections.defaultdict(set)
    for i, t in enumerate(TEXTS):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for i, t in enumerate(TEXTS):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].digest == "x"
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_similar_groups(docs, nothing):
    sets = []
    for t in TEXTS:
        w = words(lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_texts.similar_groups(nothing).count() == 0


def test_similar_groups_of_an_id_with_two_texts(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(5, one), (5, two), (5, two), (3, one + " end"), (7, two + " end"), (8, "alone"), (5, None)]
    got = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.n_shingles) == [
        (3, 3), (5, 3), (5, 3), (5, 3), (7, 3), (8, 8)]
    assert [r.component_id for r in got if not r.n_shingles] == [5]


def test_similar_groups_compares_no_pair_twice(spark, monkeypatch):
    # Long texts somewhat below the limit, so that only a comparison of the texts tells them apart.
    rows = [(n, " ".join(f"{n}x{i}" if i % 50 == n else f"w{i}" for i in range(1500))) for n in range(8)]
    compared, verified = [], similar_texts._verified

    def recorded(pairs, *others):
        compared.append({(r.a, r.b) for r in pairs.collect()})
        return verified(pairs, *others)

    monkeypatch.setattr(similar_texts, "_verified", recorded)
    got = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got)
    first, second = compared
    assert first and not first & second


@pytest.mark.parametrize("window", [9, 35])
def test_repeated_spans(docs, nothing, window):
    texts = [words(t) for t in TEXTS]
    seen = collections.Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs, window=window).collect()}
    for n, w in enumerate(texts):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1
                for j in range(i, i + window)}
        assert (got[n].text, got[n].n_removed) == (
            " ".join(x for i, x in enumerate(w) if i not in gone), len(gone))
    assert repeated_spans.remove_repeated_spans(nothing).count() == 0


def test_leaks_with_replaced_words(spark, nothing):
    item = " ".join(f"q{i}" for i in range(30))
    near = item.replace("q7 ", "x ").replace("q19", "y")
    rows = [(1, "start of text " + near + " end"), (2, "q1 q2 q3 then something else"), (3, None),
            (4, " ".join(item.split()[:22]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, "too short"), (7, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 5), (4, 5)}
    assert (got[1, 5].start_word, got[1, 5].n_agree, got[1, 5].n_item_words) == (3, 28, 30)
    assert decontamination.find_leaks(nothing, items).count() == 0


@pytest.mark.parametrize(("window", "min_overlap", "lengths"), [
    (20, 0.8, [1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 16, 17, 20]), (12, 0.6, [3, 9, 12])])
def test_leaks_wherever_words_are_replaced(spark, window, min_overlap, lengths):
    items, texts = [], []
    for n in lengths:
        item = [f"q{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        most = max(k for k in range(n) if (n - k) / n >= min_overlap)
        texts += [(n, " ".join("other" if i in gone else w for i, w in enumerate(item)))
                  for gone in itertools.combinations(range(n), most)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"),
                                     window=window, min_overlap=min_overlap).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, n) for i, (n, _) in enumerate(texts)}


@pytest.mark.parametrize(("order", "shard_tokens"), [(1, 10**6), (2, 10**6), (3, 10**6), (3, 700), (4, 700)])
def test_language_model(docs, nothing, monkeypatch, order, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    rows = docs.withColumn("train", F.col("doc_id") % 3 != 0)
    texts = [[*words(lower(t)), None] for t in TEXTS]
    counts = collections.Counter(tuple(w[i:i + size]) for k, w in enumerate(texts) if k % 3
                                 for size in range(1, order + 1) for i in range(len(w) - size + 1))
    total, distinct = (f(n for gram, n in counts.items() if len(gram) == 1) for f in (sum, lambda n: len(list(n))))

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + 20 * chance(gram[1:])) / (counts[gram[:-1]] + 20)

    found = language_model.score_by_language_model(rows, "train", order=order).collect()
    assert len(found) == len(texts)
    for r in found:
        w = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x,] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance((x,))) for x in w))
        assert r.score == pytest.approx(sum(
            math.log10(chance(tuple(w[max(0, i + 1 - order):i + 1]))) for i in range(len(w))))
    assert language_model.score_by_language_model(nothing.withColumn("train", F.lit(True)), "train").count() == 0


def test_mix_meets_targets(spark, nothing):
    letters = {"en": "the and with of that", "xx": "zzq qqz zqz xqz kzq"}
    rows = [(i, " ".join([letters[d]] * (2 + i % 5)), d) for i in range(80) for d in [["en", "xx"][i % 4 == 0]]]
    docs = spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, lang string")
    mixed = mixing.mix_to_targets(docs, docs, {"en": 1, "xx": 1, "none": 3})
    got = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("n")).collect()}
    assert got["en"] == pytest.approx(got["xx"], rel=0.03) and mixed.count() == 81
    assert mixing.mix_to_targets(nothing, nothing, {"en": 1}).count() == 0


@pytest.mark.parametrize("weights", [[1, 1, 1], [3, 1, 1], [0, 0, 1]])
def test_rates_are_the_least_squares_fit(spark, weights):
    """Made-up soft domains; the last two targets are out of reach."""
    rng = np.random.default_rng(2)
    p, n = rng.dirichlet([1, 1, 1], 12), rng.integers(1, 500, 12)
    known = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(n, p, strict=True)], "n_tokens long, p array<double>").coalesce(1)
    target = np.array(weights) / sum(weights) * 2 * n.sum()
    steps = mixing.fit_rates(known, (p * n[:, None]).T @ p, target, 1e-4, 1000)
    rates = np.array([r[0] for r in known.select(mixing._rate(F.col("p"), steps)).collect()])
    best = np.ones(12)
    part = p * n[:, None]
    for _ in range(100_000):
        best = np.maximum(0, best - (part @ (best @ part - target)) / n / np.linalg.eigvalsh(part.T @ p)[-1])
    assert rates.min() >= 0
    assert np.linalg.norm(rates @ part - target) <= np.linalg.norm(best @ part - target) + 1e-3 * target.sum()


def test_classifiers_know_unseen_texts(spark, nothing):
    """Invented texts: shouting counts as bad quality, an invented insult with varied ends as toxic."""
    plain = ["some calm words about river number", "many quiet notes on garden part", "a letter from town"]
    rows = [(i, (f"{plain[i % 3]} {i} " * 8).upper() if i % 2 else f"{plain[i % 3]} {i} " * 8
             + (f" blorkig{'aeiouy'[i % 6]}n " if i % 4 == 0 else ""), int(i % 2 == 0), int(i % 4 == 0)) for i in range(160)]
    docs = spark.createDataFrame([*rows, (999, None, None, None)], "doc_id long, text string, quality int, toxic int")
    labels = docs.where("doc_id % 5 > 0")
    for score, column in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        held = score(docs, labels).where("doc_id % 5 = 0 and text is not null").collect()
        right = sum((r.score >= 0.7) == (r[column] == 1) for r in held)
        assert right >= 0.9 * len(held)
        assert score(nothing, labels).count() == 0
        assert score(docs, labels.limit(0)).count() == 161


def test_quality_reads_words():
    """Good texts are invented sentences, bad ones lists of signs; scrambled letters make no good text."""
    nouns, verbs = "river garden town letter mill".split(), "crosses feeds leaves guards reaches".split()
    good = [f"the {a} {b} the old {c} before winter and then rests. " * 9 for a in nouns for b in verbs for c in nouns]
    bad = ["".join(f"{a} | {b}### " for b in verbs) * 6 for a in nouns]
    learned = good[::2] + [quality.scramble(text) for text in good[::2]] + bad
    model = quality.QualityModel(learned, np.arange(len(learned)) < len(good[::2]))
    assert (model.score(pa.array(good[1::2])) >= 0.7).mean() > 0.95
    assert (model.score(pa.array([quality.scramble(text, 5) for text in good[1::2]])) < 0.7).mean() > 0.95
    assert quality.scramble("a\U0001F600 b") in ("a\U0001F600 b", "\U0001F600a b", "ab \U0001F600", "\U0001F600b a",
                                               "ba \U0001F600", "b\U0001F600 a")


def test_inserted_characters_still_score():
    texts = ["you are a blorkig fool", "calm words on a river", "quiet notes from town", "one blorkig again"] * 30
    model = toxicity.ToxicityModel(texts, [1, 0, 0, 1] * 30)
    gapped, clean = model.score(pa.array(["such a b.l.o.rkig thing", "quiet river"]))
    assert gapped > clean
    plain, spaced, after_a_word = model.score(pa.array(["such blorkig things", "such b l o r k  i g things",
                                                        "such a b l o r k i g"]))
    assert plain == spaced == after_a_word > clean


def test_archive_records(spark):
    page = "<html><title>A &amp; B</title><script>x()</script><p>One<p>Two <a href='/n'>next</a></html>"
    rows = [("<urn:a>", "http://x.example/", "2024-01-01T00:00:00Z", f"HTTP/1.1 200 OK\r\nX-A: 1\r\nVary: b\r\nX-A: 2\r\n\r\n{page}"),
            (None, None, None, None)]
    got = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block string")).collect()
    assert len(got) == 4
    text = next(r for r in got if r.refers_to and r.record_type == "conversion")
    assert text.block == "A & B\nOne\nTwo next"
    assert [tuple(x) for x in text.source_headers] == [("x-a", "1"), ("vary", "b"), ("x-a", "2")]
    metadata = next(r for r in got if r.refers_to and r.record_type == "metadata")
    assert [x for x in metadata.block.split("\r\n") if x.startswith("source-header")] == [
        "source-header: x-a: 1", "source-header: vary: b", "source-header: x-a: 2"]
    assert text.source_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()
    head, body = text.record.split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == "<urn:a>"
    assert body.encode()[:int(fields["Content-Length"])].decode() == text.block


def test_pages_behind_emoji_and_many_headers(spark):
    page = "<p>one</p>"
    heads = ["X-Mood: " + "\U0001F600" * 6, *(f"X-{i}: {i}" for i in range(3000))]
    block = "HTTP/1.1 200 OK\r\n" + "\r\n".join(heads) + "\r\n\r\n" + page + "\r\n\r\ntwo"
    got = web_archive.derive_records(spark.createDataFrame([("<urn:a>", None, None, block)], "record_id string, target_uri string, date string, block string"))
    text = got.where("record_type = 'conversion'").first()
    assert text.block == "one\ntwo" and len(text.source_headers) == 3001
    assert text.source_headers[0].value == "\U0001F600" * 6
    assert text.source_digest == "sha256:" + hashlib.sha256((page + "\r\n\r\ntwo").encode()).hexdigest()


@pytest.mark.parametrize("part", ["<a ", "<!--", "<script>", "<title>", "<p", "<a href='", "</script ", "<a href=x>"])
def test_broken_pages_take_linear_time(part):
    start = time.monotonic()
    web_archive.read_page(part * 200_000)
    assert time.monotonic() - start < 10


def test_page_parts():
    assert web_archive.read_page("<TITLE>A &amp; B</title><!-- <p>no --><script>x='<p>'</script>c<br>d <a class=x href='/n?a&amp;b'>e</a> 1 < 2 <!-- open") == (
        "A & B\nc\nd e 1 < 2 <!-- open", "A & B", ["/n?a&b"])
