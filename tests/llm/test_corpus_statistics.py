"""Quality limits, phrases and source differences against plain Python over the same small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventloom.llm import divergence, phrases, quality

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_text_order(items, key):
    return sorted(items, key=lambda x: (*key(x)[:-1], key(x)[-1].encode()))


@pytest.fixture
def mixed_texts():
    """Made-up texts of few words, so that phrases repeat, with odd ones between them."""
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "ÉTÉ", "été", "b2b", "x\x1cy", "es", "en"]
    line = lambda: " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))
    texts = ["".join(line() + rng.choice([". ", ", ", "\n", "\t", "  ", "!?", "\r\n", "\x0b"]) for _ in range(12)) for _ in range(120)]
    return [*texts, None, "", " \n\t ", "12 34", "...", texts[0], texts[0], "new york " * 400]


def cycle(values, n):
    return [values[i % len(values)] for i in range(n)]


def test_text_statistics(documents, mixed_texts):
    texts = [*mixed_texts, "a b c a b c", "a a a a", "one #two\n one #two\none #two\n\n\n $", "z" * 50_000 + " end"]
    found = {r.doc_id: r for r in quality.text_statistics(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({k + j for k, w in enumerate(windows) if w in often for j in range(3)}),
        }
        assert {k: found[i][k] for k in want} == want, text


def test_sketches_merge_and_find_quantiles(spark):
    rng = np.random.default_rng(8)
    values = [0.0] * 50 + np.exp(rng.normal(0, 3, 3000)).tolist()
    rows = spark.createDataFrame([(i % 7 % 3, i % 7, v) for i, v in enumerate(values)], "lang int, source int, v double")
    sketches = quality.sketch(rows, ["lang", "source"], {"v": F.col("v")})
    merged = quality.merge(sketches, ["lang"])
    whole = quality.sketch(rows, ["lang"], {"v": F.col("v")})
    assert sorted(merged.collect()) == sorted(whole.select(merged.columns).collect())
    for r in quality.quantiles(merged, ["lang"], {"q1": 0.25, "median": 0.5, "q99": 0.99}).collect():
        own = np.array([v for i, v in enumerate(values) if i % 7 % 3 == r.lang])
        assert r.size == len(own)
        for found, share in ((r.q1, 0.25), (r["median"], 0.5), (r.q99, 0.99)):
            exact = np.quantile(own, share, method="inverted_cdf")
            assert abs(found - exact) <= 0.0101 * exact + quality.LOWEST


def test_limits_follow_the_source(documents):
    """The texts are made up: prose, code with many symbols, and a source too small for limits of its own."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(3, 8)))
    text = lambda mark: " ".join(word() + mark * (rng.random() < 0.9) for _ in range(80))
    texts = [text("") for _ in range(60)] + [text("%$") for _ in range(60)] + [text(""), text("%$")] * 2
    sources = ["prose"] * 60 + ["code"] * 60 + ["prose", "prose", "few", "few"]
    langs = ["en"] * 60 + ["x"] * 60 + ["en"] * 4
    texts, sources, langs = [*texts, "too short", None, "same words here " * 40], [*sources, None, "prose", "prose"], [*langs, None, "en", "en"]
    found = {r.doc_id: r for r in quality.filter_quality(documents(texts, langs, sources), min_documents=20).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [121, 123, 124, 125, 126]
    assert [found[i].base_failed for i in (121, 123, 124, 125, 126)] == [False, False, True, True, True]
    assert "symbols_per_word" in found[121].outside and found[126].outside == []


def plain_phrases(rows, support, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= support}
        found = []
        for p, a in often.items():
            longer = [q for q in often if len(q) > len(p) and 100 * often[q] >= 80 * a and p in zip(*[q[i:] for i in range(len(p))])]
            if not longer:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                found.append((" ".join(p), a, n[p[:k]], n[p[k:]], total[lang], score))
        for rank, row in enumerate(by_text_order(found, lambda r: (-r[5], -r[1], r[0]))[:top], 1):
            yield (lang, rank, *row)


@pytest.mark.parametrize("support, top", [(30, 2000), (3, 40)])
def test_phrases_equal_plain_counts(documents, mixed_texts, support, top):
    langs = cycle(["en", "es", "en", None], len(mixed_texts))
    docs = documents(mixed_texts, langs).withColumn("phrase", F.lit("x")).repartition(5)
    found = sorted(tuple(r) for r in phrases.phrase_scores(docs, support, top).collect())
    want = sorted(plain_phrases(zip(langs, mixed_texts), support, top))
    assert found == want and len(want) > 30


def test_long_texts_are_cut_at_stops(monkeypatch, mixed_texts):
    text = " ".join(t for t in mixed_texts if t) + " endless" * 300
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    whole = [p for _, p in phrases.find_phrases(iter([batch]))]
    monkeypatch.setattr(phrases, "_PIECE", 200)
    parts = [p for _, p in phrases.find_phrases(iter([batch]))]
    assert len(whole) == 1 and len(parts) > 20
    assert Counter(whole[0].key.tolist()) == sum((Counter(p.key.tolist()) for p in parts), Counter())


def plain_divergence(rows, min_documents, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = term.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        of = {s: [n[t] for t in kept] for (x, s), n in counts.items() if x == lang}
        share = lambda ns: [1 + 10**9 * (n + 5) // (sum(ns) + 5 * len(kept)) for n in ns]
        shares, whole = {s: share(ns) for s, ns in of.items()}, share([sum(ns) for ns in zip(*of.values())])
        for s, own in shares.items():
            pairs = [(o, sum(abs(a - b) for a, b in zip(own, shares[o]))) for o in shares if o != s]
            terms = [(t, a - b) for t, n, a, b in zip(kept, of[s], own, whole) if n and a > b]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                for rank, (item, value) in enumerate(by_text_order(items, lambda r: (-r[1], r[0]))[:last], 1):
                    yield lang, s, part, item, value, rank


def test_source_divergence_equals_plain_counts(documents, mixed_texts):
    texts = [*mixed_texts, "only here", "12 34"]
    langs, sources = cycle(["en", "es", "en", None], len(texts) - 2) + ["xx", "xx"], cycle(["a", "b", "B", None, "é"], len(texts) - 1) + ["other"]
    docs = documents(texts, langs, sources).withColumn("term", F.lit("x")).repartition(4)
    found = sorted(tuple(r) for r in divergence.source_divergence(docs, min_documents=9, top=4).collect())
    assert found == sorted(plain_divergence(zip(langs, sources, texts), 9, 4))
    assert ("xx", "other", "pair", sources[-2] or "", 0, 1) in found


def test_terms_of_long_texts(monkeypatch):
    text = "One two-two ÉÉ3é, three! ".encode() * 50
    whole = divergence.term_counts(text)
    monkeypatch.setattr(divergence, "_STEP", 7)
    assert divergence.term_counts(text) == whole == {b"one": 50, b"two": 100, "ÉÉ".encode(): 50, "é".encode(): 50, b"three": 50}
