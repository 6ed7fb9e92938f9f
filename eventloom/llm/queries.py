"""The corpus operators applied to whole stored tables, with production settings: ``(spark, tables) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import (
    decontamination,
    divergence,
    languages,
    mixing,
    packed_ids,
    phrases,
    pseudonyms,
    quality,
    repeats,
    simhash,
    token_counts,
    trie_model,
    vector_groups,
)
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder

#: A document holds a benchmark item if its words cover this share of the item.
LEAK_COVERAGE = 0.5


def source_weight() -> Column:
    """Target weight of a source: its size to the power 0.7, so large sources count for less than their size."""
    return F.pow("size", F.lit(0.7))


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file as text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a mix of all sources."""
    return mixing.mix_sources(read_table(spark, tables, "documents"), source_weight())


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item and where it stands."""
    return decontamination.benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), LEAK_COVERAGE)


def pseudonymised_documents(spark: SparkSession, tables: str, key: str = "corpus-1") -> DataFrame:
    """Every document with its personal values replaced by pseudonyms under ``key``; give a secret one in earnest."""
    return pseudonyms.pseudonymise(read_table(spark, tables, "documents"), key, keep=["doc_id"])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    names, likelihood = languages.learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = languages.identify_languages(docs, names, likelihood)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat earlier ones in passages of 50 words or more, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as packed files, in order of doc_id, and reads them back."""
    folder = run_folder(spark, "token_ids")
    files = packed_ids.write_ids(
        read_table(spark, tables, "documents"), folder, tokenizer("word_bpe_49k.json", tokenizers), end_id=2, separator="0"
    )
    return packed_ids.read_documents(files, folder)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.simhash_groups(read_table(spark, tables, "documents"), shingle=3, max_bits=3)


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 1024."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer("byte_bpe_50k.json", tokenizers), limit=1024)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a word-pair model learned from all outside fold 2 of 7."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    model = trie_model.fit_model(docs.where(fold("doc_id", 7) != 2), run_folder(spark, "trie"))
    scored = trie_model.score_texts(docs, model)
    return scored.select("*", (fold("doc_id", 7) == 2).alias("held_out"), F.lit(model.tokens).cast("long").alias("train_tokens"))


def vector_groups_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with equal labels linked by a cosine of 0.98 or more."""
    return vector_groups.group_vectors(read_table(spark, tables, "embeddings"), cosine=0.98)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it is kept under the limits of its source."""
    return quality.filter_quality(read_table(spark, tables, "documents"))


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together, of those that occur 30 times or more."""
    return phrases.phrase_scores(read_table(spark, tables, "documents"), support=30, top=2000)


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the 50 words that mark each of them."""
    return divergence.source_divergence(read_table(spark, tables, "documents"), min_documents=30, top=50)
