"""Every operator on empty tables, nulls, repeated rows and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventloom.llm import decontamination, divergence, languages, mixing, packed_ids, phrases, pseudonyms, quality, repeats, simhash, token_counts, trie_model, vector_groups
from eventloom.sources.workspace import run_folder


def tokens(docs, read):
    folder = run_folder(docs.sparkSession, "test-ids")
    return packed_ids.read_documents(packed_ids.write_ids(docs, folder, read("word_bpe_49k.json"), 2, separator="0"), folder)


def scores(docs, read):
    return trie_model.score_texts(docs, trie_model.fit_model(docs, run_folder(docs.sparkSession, "test-trie")))


OPERATORS = {
    "mixing": lambda docs, read: mixing.mix_sources(docs, F.col("size")),
    "leaks": lambda docs, read: decontamination.benchmark_overlap(docs, docs.select(F.col("doc_id").alias("item_id"), "text"), 0.5),
    "pseudonyms": lambda docs, read: pseudonyms.pseudonymise(docs, "key"),
    "languages": lambda docs, read: languages.identify_languages(docs, *languages.learn_languages(docs)),
    "repeats": lambda docs, read: repeats.remove_repeats(docs, 5),
    "tokens": tokens,
    "scores": scores,
    "copies": lambda docs, read: simhash.simhash_groups(docs),
    "counts": lambda docs, read: token_counts.count_tokens(docs, read("byte_bpe_50k.json"), 10),
    "quality": lambda docs, read: quality.filter_quality(docs),
}
STATISTICS = {"phrases": phrases.phrase_scores, "divergence": divergence.source_divergence}
CLASHING = ["id", "key", "at", "row", "kept", "found", "new", "version", "score", "size", "seed", "nth", "component_id", "mix_position", "n_values"]


@pytest.fixture
def odd_documents(documents):
    """Nulls in every column, repeated rows, an empty and a long text."""
    docs = documents(["one two three four five six 7", None, "", "long " * 50_000, "Ünï cödé text", "dup dup dup dup dup dup"], ["en", None, "fr", "en", "de", "en"], ["a", None, "a", "b", "a", "b"])
    nulls = docs.where("doc_id = 0").select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    return docs.union(docs.where("doc_id = 5")).union(nulls)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(odd_documents, tokenizer_file, name):
    more = odd_documents.select("*", *[F.lit(1.5).alias(c) for c in CLASHING])
    found = OPERATORS[name](more, tokenizer_file).collect()
    ids = [r["doc_id"] for r in found]
    if name == "leaks":
        assert set(ids) == {0, 3, 5}
    else:
        missing = -1 if name == "tokens" else None
        assert sorted(ids, key=str) == sorted([0, 1, 2, 3, 4, 5, 5, missing], key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd_documents, tokenizer_file, name):
    assert OPERATORS[name](odd_documents.where("doc_id < 0"), tokenizer_file).count() == 0


@pytest.mark.parametrize("name", STATISTICS)
def test_statistics_of_odd_and_of_no_rows(odd_documents, name):
    more = odd_documents.select("*", *[F.lit(1.5).alias(c) for c in [*CLASHING, "n", "term", "words", "phrase", "number"]])
    found = STATISTICS[name](more).collect()
    assert {r.lang for r in found} == {"en"}
    assert STATISTICS[name](more.where("doc_id < 0")).count() == 0


def test_empty_table_of_vectors(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, first int, cell int")
    assert vector_groups.group_vectors(rows).count() == 0


def test_stages_keep_clean_documents_and_drop_the_rest(spark, documents, words, scratch_dir, tokenizer_file):
    item = words("item", 30, 9000)
    texts = [words(k, 80, 9000) for k in range(30)]
    docs = documents([*texts, texts[3], texts[4].upper(), f"{texts[5]} {item}", "1 2 3", None, ""], langs=["en"] * 30 + [None] * 6)
    docs = docs.withColumns({"row": F.lit(1), "score": F.lit(2)}).union(docs.where("doc_id = 2").selectExpr("*", "1", "2"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{k}")
        docs = spark.read.parquet(f"{scratch_dir}/{k}")
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert k == 4 or docs.columns == columns
    assert left == [sorted([*range(33), 2]), [*range(30), 32], [*range(30)], [*range(30)], [*range(30)]]
    order = [r.doc_id for r in docs.orderBy("start").collect()]
    assert order != sorted(order)
    mixed = spark.read.parquet(f"{scratch_dir}/3").orderBy("_metadata.file_name", "_metadata.row_index")
    assert order == [r.doc_id for r in mixed.collect()]


def test_stages_over_an_empty_table(spark, documents, scratch_dir, tokenizer_file):
    documents(["x"]).where("doc_id < 0").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_documents_without_language_labels_stay(spark, documents):
    docs = documents(["some words", "другие слова", "12 34", "", None], langs=[None] * 5)
    found = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(0, None), (1, None)]


def test_wrong_and_missing_language_labels_become_the_one_found(spark, documents):
    """The texts and their labels, one of them wrong, are made up."""
    one, other = "abc bca cab acb " * 20, "xyz yzx zxy xzy " * 20
    docs = documents([one] * 5 + [other] * 5 + [one, other], langs=["aa"] * 5 + ["bb"] * 5 + ["bb", None])
    found = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.lang for r in found] == ["aa"] * 5 + ["bb"] * 5 + ["aa", "bb"]
