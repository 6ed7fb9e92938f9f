"""Near-copies, repeated passages and benchmark passages against plain comparisons of all texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from eventloom.llm import decontamination, repeats, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, linked):
    """Smallest id that each can reach, by repeated search."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_simhash_groups_equal_those_of_all_pairs(documents, words):
    base = words("base", 300)
    texts = ["", None, "One two", "one TWO", "a", base, base.upper()]
    for k in range(40):
        copy = base.split()
        for _ in range(k % 8):
            copy[random.Random(k).randrange(300)] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [words(k, 60) for k in range(60)]
    found = {r.doc_id: r for r in simhash.simhash_groups(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    linked = [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == reachable(prints, linked)
    assert found[1].component_id == 0 and found[6].component_id == 5


@pytest.mark.parametrize("max_bits", [1, 3])
def test_fingerprints_meet_whatever_bits_differ(spark, monkeypatch, max_bits):
    """Many fingerprints near one another, in groups that are cut into parts."""
    monkeypatch.setattr(simhash, "PART", 16)
    rng = np.random.default_rng(3)
    prints = [int(p) for p in rng.integers(0, 2**63, 30)]
    prints += [prints[i % 3] ^ sum(1 << int(b) for b in rng.choice(63, 1 + i % 5, replace=False)) for i in range(170)]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(dict.fromkeys(prints))], "first long, print long")
    linked = [(r.a, r.b) for r in simhash._links(rows, max_bits).collect()]
    all_rows = rows.collect()
    true = [(a.first, b.first) for a in all_rows for b in all_rows if a.first < b.first and (a.print ^ b.print).bit_count() <= max_bits]
    ids = [r.first for r in all_rows]
    assert true and reachable(ids, linked) == reachable(ids, true)


def plain_removal(texts, length):
    first, out = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - length + 1):
            if first.setdefault(tuple(words[at : at + length]), i) < i:
                gone.update(range(at, at + length))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def test_repeats_equal_those_of_all_windows(documents, words):
    rng = random.Random(7)
    passages = [words(f"p{k}", rng.randrange(4, 40)) for k in range(12)]
    texts = [" ".join(rng.choice([words(rng.random(), rng.randrange(9)), *rng.sample(passages, 3)]) for _ in range(rng.randrange(9))) for _ in range(150)]
    texts += ["", None, texts[3], texts[3] + " more", "same " * 60, "same " * 35, "tab\tand\x0bother\x1fsigns stay " * 5]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(documents(texts), length=10).collect()}
    assert found == plain_removal(texts, 10)
    assert sum(n for _, n, _ in found.values()) > 500


def test_repeats_are_maximal_spans(documents, words):
    shared = words("shared", 30)
    docs = documents([shared, f"{words('x', 5)} {shared} {words('y', 7)}"])
    found = repeats.find_repeats(docs, length=10).collect()
    assert [(r.id, [tuple(s) for s in r.repeats]) for r in found] == [(1, [(5, 35)])]


def test_tiles_are_marked_longest_first_and_never_overlap():
    item = list("abcdefghijklmnop")
    doc = list("--klmnop--abcdefghij")
    seeds = lambda text: (np.arange(len(text) - 2), np.array([hash(tuple(text[i : i + 3])) for i in range(len(text) - 2)]).view(np.uint64))
    tiles = decontamination.tile(*seeds(doc), *seeds(item), 3)
    assert tiles == [(10, 0, 10), (2, 10, 6)]
    same = np.arange(50_000), np.ones(50_000, np.uint64)
    assert decontamination.tile(*same, *same, 3) == [(0, 0, 50_002)]


def test_reordered_benchmark_passages_are_found(spark, documents, words):
    item = [f"item{k}" for k in range(24)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, words("other", 20)), (3, "too short"), (None, "x"), (4, None)], "item_id long, text string")
    turned = " ".join([*item[12:], "between", *item[:12]])
    docs = documents([words(0, 100), f"{words(1, 50)} {turned.upper()}", "; ".join(item[:10]), None, "", " ".join(item)])
    found = decontamination.benchmark_overlap(docs, benchmark, 0.5).collect()
    assert {(r.doc_id, r.item_id, r.item_words, r.covered_words) for r in found} == {(1, 1, 24, 24), (5, 1, 24, 24)}
    assert len(next(r.tiles for r in found if r.doc_id == 1)) == 2
    assert {r.doc_id for r in decontamination.benchmark_overlap(docs, benchmark, 0.4).collect()} == {1, 2, 5}
