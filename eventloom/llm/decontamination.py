"""Benchmark passages inside documents, found by greedy string tiling.

Seeds are runs of ``seed`` words, compared by a rolling hash (Karp-Rabin).
Documents and benchmark items meet on shared seeds; longer matches are found by
hashes of runs of seeds. Tiling marks the longest match whose words are all
unmarked, again and again, until no match of seed length is left. The marked
share of an item says how much of it a document holds, in whatever order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.filters import key_bitmap, may_hold
from eventloom.llm.text import LOWER, PUNCTUATION, find_words, hash_runs, hash_words, owner, pieces, text_bytes


def tile(doc_at: np.ndarray, doc_seeds: np.ndarray, item_at: np.ndarray, item_seeds: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of one document and one item from the seeds of each, given by first word (ascending) and hash.

    Returns tiles (first word in the document, first word in the item, words),
    longest first; of equal ones the first in the document, then in the item.
    Repeated seeds are never paired with each other, so the work for a tile grows
    with the number of seeds, however often one repeats.
    """
    tiles = []
    while True:
        low, high, best = 1, min(len(doc_at), len(item_at)), None
        while low <= high:
            n = (low + high) // 2
            doc_start, doc_hash = _runs(doc_at, doc_seeds, n)
            item_start, item_hash = _runs(item_at, item_seeds, n)
            common = np.flatnonzero(np.isin(doc_hash, item_hash))
            if len(common):
                item = np.flatnonzero(item_hash == doc_hash[common[0]])[0]
                best, low = (int(doc_start[common[0]]), int(item_start[item]), n + seed - 1), n + 1
            else:
                high = n - 1
        if best is None:
            return tiles
        tiles.append(best)
        a, b, n = best
        free = (doc_at + seed <= a) | (doc_at >= a + n)
        doc_at, doc_seeds = doc_at[free], doc_seeds[free]
        free = (item_at + seed <= b) | (item_at >= b + n)
        item_at, item_seeds = item_at[free], item_seeds[free]


def _runs(at: np.ndarray, seeds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` seeds that follow each other word by word."""
    first = np.flatnonzero(at[n - 1 :] - at[: len(at) - n + 1] == n - 1)
    return at[first], hash_runs(seeds, first, first + n)


def find_seeds(texts: DataFrame, id_column: str, text_column: str, seed: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """Per run of ``seed`` words of each text: ``id``, ``seed`` (its hash), ``at`` (its first word) and ``words`` (of the text).

    Words are runs of letters and digits after lower-casing A-Z, so punctuation
    and line breaks do not matter. With a ``bitmap`` only seeds that it may hold
    are returned.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, at = text_bytes(batch["text"])
            data = LOWER[data]
            starts, ends, first = find_words(data, at, PUNCTUATION)
            text, number = owner(first), np.arange(len(starts))
            begin = number[number + seed <= first[text + 1]]
            hashes = hash_runs(hash_words(data, starts, ends), begin, begin + seed)
            if shared.value is not None:
                keep = may_hold(shared.value, hashes)
                begin, hashes = begin[keep], hashes[keep]
            text = text[begin]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(begin - first[text]), pa.array(np.diff(first)[text])],
                ["id", "seed", "at", "words"],
            )

    kind = texts.schema[id_column].dataType.simpleString()
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    return rows.mapInArrow(scan, f"id {kind}, seed long, at long, words long")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, coverage: float, seed: int = 5,
    id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``coverage``.

    Columns: the two ids, ``item_words``, ``covered_words``, ``coverage`` and
    ``tiles`` (first word in the document and in the item, length). Rows with a
    null id or text are left out, repeated rows count once, and items shorter
    than a seed match nothing. Other columns are not read.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("item IS NOT NULL").distinct()
    items = items.withColumn("key", F.struct("item", F.xxhash64("text").alias("version")))
    wanted = find_seeds(items, "key", "text", seed).withColumnRenamed("id", "key")
    whole = wanted.groupBy("key").agg(F.first("words").alias("item_words"), F.array_sort(F.collect_list(F.struct("at", "seed"))).alias("item_seeds"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    texts = texts.select(F.struct("id", F.xxhash64("text").alias("version")).alias("id"), "text")
    found = find_seeds(texts, "id", "text", seed, key_bitmap(wanted, "seed")).drop("words")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = []
            for pair in zip(batch["doc_seeds"], batch["item_seeds"]):
                (doc_at, doc_seeds), (item_at, item_seeds) = ([x.values.field(c).to_numpy() for c in ("at", "seed")] for x in pair)
                tiles.append(tile(doc_at, doc_seeds.view(np.uint64), item_at, item_seeds.view(np.uint64), seed))
            shaped = [[{"doc_at": a, "item_at": b, "words": n} for a, b, n in t] for t in tiles]
            kind = pa.list_(pa.struct({"doc_at": pa.int64(), "item_at": pa.int64(), "words": pa.int64()}))
            covered = pa.array([sum(n for _, _, n in t) for t in tiles], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["item"], batch["item_words"], covered, pa.array(shaped, kind)],
                                             ["id", "item", "item_words", "covered_words", "tiles"])

    hits = found.distinct().join(wanted.select("seed", "key").distinct(), "seed")
    hits = hits.groupBy("id", "key").agg(F.array_sort(F.collect_list(F.struct("at", "seed"))).alias("doc_seeds")).join(whole, "key")
    hits = hits.where(F.size("doc_seeds") * seed >= coverage * F.col("item_words"))  # a seed covers that many words at most
    kinds = [hits.selectExpr("id.id", "key.item").schema[c].dataType.simpleString() for c in ("id", "item")]
    tiled = hits.select(F.col("id.id").alias("id"), F.col("key.item").alias("item"), "item_words", "doc_seeds", "item_seeds").mapInArrow(
        cover, f"id {kinds[0]}, item {kinds[1]}, item_words long, covered_words long, tiles array<struct<doc_at: long, item_at: long, words: long>>"
    )
    share = F.col("covered_words") / F.col("item_words")
    return tiled.where(share >= coverage).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "item_words", "covered_words", share.alias("coverage"), "tiles"
    )
