"""Long passages that repeat an earlier document, found by seeds that are extended both ways.

Seeds are winnowed anchors: in every window of ``length`` words the run of half
that many words with the smallest hash is chosen, by the window's content alone.
Equal windows therefore hold equal anchors, and documents are joined on anchors
only. An anchor stands for a row of neighbouring windows that chose it, its
*stretch*. Extension goes to the whole stretch first: one that also occurs in an
earlier document is covered at once. What is left of anchors that several
documents share is extended window by window. Both steps compare hashes by
grouped minima instead of pairing documents, so thousands of copies cost no more
rows than they have. Overlapping repeats merge into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.filters import key_bitmap, may_hold, place_bits
from eventloom.llm.text import find_words, hash_runs, hash_words, owner, pieces, text_bytes
from eventloom.sources.workspace import run_folder


def stretches(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all texts: anchor hash, stretch hash, first and last window of the stretch (as word numbers)."""
    half = length // 2
    begin = np.arange(len(hashes))
    starts = begin[begin + length <= first[owner(first) + 1]]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts
    anchors = hash_runs(hashes, begin[: len(hashes) - half + 1], begin[: len(hashes) - half + 1] + half)
    chosen = starts + sliding_window_view(anchors, length - half + 1)[starts].argmin(1)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(starts) != 1))))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return anchors[chosen[new]], hash_runs(hashes, low, high + length), low, high


def find_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text that has any: ``id``, ``version`` (a hash of the text) and its maximal ``repeats`` (start and end in words).

    A window of ``length`` words is a repeat if its words also stand in a text
    with a smaller id; windows that overlap or touch are merged. Null ids and
    texts take no part. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_column, text_column).where("id IS NOT NULL AND text IS NOT NULL")
    texts = texts.withColumn("mark", F.xxhash64("id", "version"))
    kind = texts.schema["id"].dataType.simpleString()
    bits = place_bits(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)

    anchors = texts.select("id", "text").mapInArrow(lambda batches: _anchors(batches, length), f"id {kind}, anchor long")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    wanted = spark.sparkContext.broadcast(key_bitmap(shared, "anchor", bits))
    found = texts.mapInArrow(
        lambda batches: _stretches(batches, length, wanted.value), f"id {kind}, version long, mark long, anchor long, stretch long, low int, high int"
    )
    folder = run_folder(spark, "repeats")
    found.write.parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    earliest = found.groupBy("stretch").agg(F.min("id").alias("earliest"))
    repeated = found.join(earliest, "stretch").where("earliest < id")

    # The first copy of a stretch stands for all. Its windows need a closer look where its anchor has other stretches too.
    several = found.groupBy("anchor").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a <> b")
    first = found.join(earliest, "stretch").where("earliest = id").join(several.select("anchor"), "anchor")
    opened = spark.sparkContext.broadcast(key_bitmap(first.select(F.col("stretch").bitwiseXOR(F.col("mark")).alias("key")), "key", bits))
    windows = texts.mapInArrow(
        lambda batches: _windows(batches, length, opened.value), f"id {kind}, version long, window long, start int"
    )
    copied = windows.groupBy("window").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    extended = windows.join(copied, "window").where("earliest < id")

    spans = repeated.select("id", "version", F.col("low").alias("start"), (F.col("high") + length).alias("end")).union(
        extended.select("id", "version", "start", (F.col("start") + length).alias("end"))
    )
    return spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans")).mapInArrow(
        _merged, f"id {kind}, version long, repeats array<struct<start: int, end: int>>"
    )


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_removed``, ``repeats`` and ``kept``, the words left, joined by one space.

    Words are runs of anything but white space. A null text has no words; a row
    with a null id keeps all of its words; repeated rows are each returned and
    are no repeats of one another, as their ids are equal.
    """
    texts = _texts(docs, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    found = find_repeats(docs, length, id_column, text_column)
    out = texts.join(found, ["id", "version"], "left").select("id", "text", "repeats").mapInArrow(
        _remove, f"id {kind}, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept string"
    )
    return out.withColumnRenamed("id", id_column)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.withColumn("version", F.xxhash64("text"))


def _batch_stretches(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Word hashes, first word of each text, and what :func:`stretches` returns."""
    data, at = text_bytes(batch["text"])
    starts, ends, first = find_words(data, at)
    hashes = hash_words(data, starts, ends)
    return hashes, first, *stretches(hashes, first, length)


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        _, first, anchor, _, low, _ = _batch_stretches(batch, length)
        text = np.searchsorted(first, low, "right") - 1
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text)), pa.array(anchor.view(np.int64))], ["id", "anchor"])


def _stretches(batches: Iterator[pa.RecordBatch], length: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stretches whose anchors several documents may share."""
    for batch in pieces(batches):
        _, first, anchor, stretch, low, high = _batch_stretches(batch, length)
        keep = may_hold(wanted, anchor)
        anchor, stretch, low, high = anchor[keep], stretch[keep], low[keep], high[keep]
        text = np.searchsorted(first, low, "right") - 1
        own = [batch[c].take(pa.array(text)) for c in ("id", "version", "mark")]
        numbers = [pa.array((x - first[text]).astype(np.int32)) for x in (low, high)]
        yield pa.RecordBatch.from_arrays(
            [*own, pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), *numbers],
            ["id", "version", "mark", "anchor", "stretch", "low", "high"],
        )


def _windows(batches: Iterator[pa.RecordBatch], length: int, opened: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every window of the stretches that need a closer look."""
    for batch in pieces(batches):
        hashes, first, _, stretch, low, high = _batch_stretches(batch, length)
        text = np.searchsorted(first, low, "right") - 1
        keep = may_hold(opened, stretch ^ batch["mark"].to_numpy().view(np.uint64)[text])
        low, text, n = low[keep], text[keep], (high - low + 1)[keep]
        at = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        text = np.repeat(text, n)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].take(pa.array(text)) for c in ("id", "version")),
             pa.array(hash_runs(hashes, at, at + length).view(np.int64)), pa.array((at - first[text]).astype(np.int32))],
            ["id", "version", "window", "start"],
        )


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch become one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], start[1:] > reach[:-1]))
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        merged = []
        for spans in batch["spans"]:
            start, end = merge_spans(spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy())
            merged.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
        yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], pa.array(merged, kind)], ["id", "version", "repeats"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        total, removed, kept = [], [], []
        for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
            words = (text or "").encode().split()
            total.append(len(words))
            for span in reversed(repeats or []):
                del words[span["start"] : span["end"]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), batch["repeats"], pa.array(kept, pa.string())],
            ["id", "n_words", "n_removed", "repeats", "kept"],
        )
