"""Mixing, pseudonyms, languages and vectors on small rows made for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventloom.llm import languages, mixing, pseudonyms, vector_groups


@pytest.mark.parametrize(
    "weights", [[900, 50, 30, 20], [1, 1, 1], [7], [500, 499, 1], list(range(1, 30)), [n**0.7 for n in range(1, 21)], [0.5, 0.3, 0.17] + [0.0001] * 300]
)
def test_every_source_stays_within_a_block_of_its_weight(weights):
    share = np.array(weights) / sum(weights)
    order, full = mixing.schedule(weights, np.ceil(share * 50_000).astype(int).tolist())
    assert full >= 49_000
    slots = np.arange(1, full + 1)
    for i, w in enumerate(share):
        assert np.abs(np.cumsum(order[:full] == i) - slots * w).max() < 1 + 1e-6


def test_mix_goes_on_when_sources_run_out():
    order, full = mixing.schedule([1.0, 1.0, 2.0, 0.0, None], [2, 50, 100, 3, 1])
    assert np.bincount(order).tolist() == [2, 50, 100, 3, 1] and 8 <= full <= 12
    assert abs((order[full : full + 60] == 2).sum() - 40) <= 2 and set(order[:full]) == {0, 1, 2}


def test_mix_places_every_document_by_its_source(spark, documents):
    docs = documents(["x" * 10] * 600, sources=["big"] * 400 + ["small"] * 150 + [None] * 50)
    found = mixing.mix_sources(docs, F.lit(1.0), block_size=50).collect()
    assert sorted(r.doc_id for r in found) == list(range(600))
    slots = {(r.source, r.mix_block): r.mix_position for r in found}
    assert len(set(slots.values())) == len(slots) and {r.source for r in found} == {"big", "small", None}
    end = min(r.mix_position for r in found if not r.mix_balanced)
    counts = [sum(p < end // 3 * 3 for (s, _), p in slots.items() if s == source) for source in ("big", "small", None)]
    assert end > 15 and max(counts) - min(counts) <= 3  # equal weights


def test_blocks_of_a_source_hold_equal_lengths_of_text(spark, documents):
    lengths = [1 + n * 37 % 100 for n in range(3000)]
    docs = documents(["x" * n for n in lengths], sources=["big"] * 2500 + ["small"] * 500)
    found = mixing.mix_sources(docs, F.col("size"), block_size=500).collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    for source in ("big", "small"):
        rows = [r for r in found if r.source == source]
        text = np.bincount([r.mix_block for r in rows], [lengths[r.doc_id] for r in rows])
        assert np.abs(np.cumsum(text)[:-1] - 500 * np.arange(1, len(text))).max() <= 100


def test_blocks_grow_where_there_would_be_too_many(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 20)
    docs = documents(["x" * 10] * 2000, sources=["big"] * 1500 + ["small"] * 500)
    found = mixing.mix_sources(docs, F.lit(1.0), block_size=50).collect()
    text = {}
    for r in found:
        text[r.source, r.mix_block] = text.get((r.source, r.mix_block), 0) + 10
    assert len(found) == 2000 and set(text.values()) == {1000} and len(text) == 20


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark, documents):
    """The people, numbers and addresses here are made up."""
    text = "tel +1 (988) 555-2485 or 988-555-2485, card 4337166598464399 or 4337 1665 9846 4399, ip 70.123.182.155, on 2024-02-29; Ann.b7@mail.example.com."
    kept = "card 4337166598464398, ip 270.1.1.1, on 2023-02-29, version 2.0, 12345, tel 188-155-2485"
    a, b, c, d, e = (r.text for r in pseudonyms.pseudonymise(documents([text, text, kept, None, ""]), "key").orderBy("doc_id").collect())
    assert a == b and (c, d, e) == (kept, None, "")
    shape = lambda s: "".join("9" if x.isdigit() else "A" if x.isupper() else "a" if x.islower() else x for x in s)
    assert [shape(part) for part in a.split(", ") if "ip" not in part] == [shape(part) for part in text.split(", ") if "ip" not in part]
    assert a.endswith("@mail.example.com.")
    new = a.split("card ")[1].split(", ip")[0].split(" or ")
    assert new[0] == new[1].replace(" ", "") != "4337166598464399" and luhn(new[0])
    assert a.split("tel ")[1].split(" or ")[0][4:7] == a.split(" or ")[1][:3]
    other = pseudonyms.pseudonymise(documents([text]), "another key").first().text
    assert other != a


def test_marked_telephone_numbers_change_whatever_their_area_code(spark, documents):
    """The numbers here are made up."""
    texts = ["+1 (017) 555-7713", "(117) 155-7713", "+44 017-055-7713", "017-555-7713"]
    found = [r.text for r in pseudonyms.pseudonymise(documents(texts), "key").orderBy("doc_id").collect()]
    assert [a != b for a, b in zip(texts, found)] == [True, True, True, False]
    assert found[0][:4] == "+1 (" and found[0][4] in "01" and found[0][9] in "23456789"
    codes = spark.range(1000).select(F.format_string("(%03d) 555-7713", "id").alias("v"))
    every = codes.crossJoin(spark.range(10).select(F.col("id").alias("last"))).select(F.concat(F.expr("left(v, 13)"), "last").alias("v"))
    assert every.select(pseudonyms.phone_pseudonym(F.col("v"), "k").alias("n")).where("n IS NOT NULL").distinct().count() == 10_000


def test_cards_are_found_beside_other_numbers(spark, documents):
    """The numbers here are made up."""
    card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"
    plain = card.replace(" ", "")
    texts = [card, f"{card} 123", f"{plain} 12/27", f"2031 {card} 77", f"{card} {other} 123", f"{plain} 2027-12-31", f"{card} 988-555-2485"]
    lists = [" ".join(map(str, range(1, 60))), "4111 1111 1111 1112 123"]
    found = pseudonyms.pseudonymise(documents(texts + lists), "key").orderBy("doc_id").collect()
    new = found[0].text
    assert new != card and luhn(new)
    assert [r.text for r in found[1:4]] == [f"{new} 123", f"{new.replace(' ', '')} 12/27", f"2031 {new} 77"]
    assert found[4].text.startswith(new) and other not in found[4].text and found[4].text.endswith(" 123")
    assert found[5].text.startswith(new.replace(" ", "")) and "2027-12-31" not in found[5].text
    assert found[6].text.startswith(new) and "988-555-2485" not in found[6].text
    assert [r.n_values for r in found] == [1, 1, 1, 1, 2, 2, 2, 0, 0]
    assert [r.text for r in found[7:]] == lists


def test_lists_of_numbers_are_no_cards(spark, documents):
    """The numbers here are made up; one text is a list of card numbers."""
    rng = np.random.default_rng(1)
    fours = lambda n: " ".join(f"{x:04}" for x in rng.integers(0, 10_000, n))
    cards = " ".join(["4111 1111 1111 1111", "5500 0000 0000 0004"] * 20)
    kept = [" ".join(map(str, range(1900, 2030))), "1985 1986 1987 1988 1989 1990 1991 1992 1993", fours(30_000), "1111 1111 1111 1117", "41111 11111 11111 1"]
    found = pseudonyms.pseudonymise(documents([*kept, cards, f"{kept[2]} 4111111111111111"]), "key").orderBy("doc_id").collect()
    assert [r.text for r in found[:5]] == kept and [r.n_values for r in found] == [0] * 5 + [40, 1]
    assert found[6].text.startswith(kept[2]) and found[6].text[-16:-14] == "41" and luhn(found[6].text[-16:])


def test_pseudonyms_are_one_to_one(spark):
    days = spark.range(36525).select(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    found = days.select(pseudonyms.date_pseudonym(F.col("v"), "k").alias("n")).agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (36525, "2000-01-01", "2099-12-31")
    small = spark.range(60).select(F.array((F.col("id") / 12).cast("int"), (F.col("id") / 4 % 3).cast("int"), (F.col("id") % 4).cast("int")).alias("v"))
    sizes = F.array(F.lit(5), F.lit(3), F.lit(4))
    assert small.select(pseudonyms.permute(F.col("v"), sizes, "k", "t").alias("n")).distinct().count() == 60


def test_mixtures_of_languages(spark, documents):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rng = np.random.default_rng(4)
    text = lambda lang, n: " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(n))
    names, likelihood = languages.learn_languages(documents([text(x, 300) for x in letters] + [None, "zz"], [*letters, "aa", None]))
    assert names == ["aa", "bb", "cc"]
    mixed = text("aa", 70) + " " + text("cc", 30)
    asked = [text("bb", 20), mixed.upper(), "", None, "123 456 !?", text("cc", 50) + " 12345" * 50]
    found = languages.identify_languages(documents(asked), names, likelihood).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["bb", "aa", "und", "und", "und", "cc"]
    shares = {x.lang: x.share for x in found[1].languages}
    assert shares.keys() == {"aa", "cc"} and abs(shares["aa"] - 0.7) < 0.05
    assert found[2].score == 0 and found[0].score == 1


def test_distances_of_centres_are_never_too_small():
    centres = np.random.default_rng(3).normal(size=(50, 6))
    centres[1] = centres[0] + 1e-9
    plain = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))
    found = vector_groups.distances(centres)
    assert (found >= plain).all() and np.abs(found - plain).max() < 1e-5


def test_vector_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL", 60)
    monkeypatch.setattr(vector_groups, "BLOCK", 16)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 8))
    vectors = [(base[i % 40] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.09 * (i % 4)).tolist() for i in range(600)]
    vectors[10:13] = [vectors[9]] * 3
    labels = [i % 40 % 3 for i in range(600)]
    odd = [(None, 0), ([0.0] * 8, 0), ([float("nan")] * 8, 0), ([1.0, None] * 4, 0), ([], 0), ([float("inf")] * 8, 1), (vectors[9], None), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    rows = [(i, v, label) for i, (v, label) in enumerate([*zip(vectors, labels), *odd])]
    found = {r.vec_id: r for r in vector_groups.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(600, dtype=bool)
    assert near.sum() > 1000 and [found[i].n_links for i in range(600)] == near.sum(1).tolist()
    reach = np.arange(600)
    for _ in range(600):
        reach = np.minimum(reach, np.where(near, reach[None, :], 600).min(1))
    assert [found[i].component_id for i in range(600)] == reach.tolist()
    assert [found[i].n_links for i in range(600, 609)] == [0] * 7 + [1, 1] and found[608].component_id == 607
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
