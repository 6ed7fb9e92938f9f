"""Near-copies by SimHash, compared through tables of distances to pivots.

Each text becomes one 64-bit fingerprint; texts whose fingerprints differ in at
most ``max_bits`` bits are linked. For every fingerprint the Hamming distances
to fixed pivot fingerprints are worked out once. By the triangle inequality two
fingerprints within ``max_bits`` of each other differ by no more than that in
any of these distances, so a pair that differs by more in one is discarded, and
only the survivors are compared bit by bit.

Distances of unrelated fingerprints to one pivot spread over only a few bits,
too little to find partners by. So fingerprints first meet on shared blocks:
of ``n`` blocks at least ``n - max_bits`` are equal in a linked pair, and each
choice of that many blocks is a join key. Nothing linked is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import local_components, pieces
from eventloom.operators.components import connected_components
from eventloom.sources.workspace import ensure_checkpoint_dir

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 12, dtype=np.uint64)
#: Fingerprints of one group that are compared in one go; larger groups are cut into parts that meet pairwise.
PART = 1024


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of one text: bit i is set where over half of its shingles' XXH64 hashes have it set.

    Words are runs of non-space bytes after lower-casing A-Z. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links. Null and empty
    texts share fingerprint zero and are linked like any others. Repeated rows
    are all returned. A null id never names a component unless all ids of the
    fingerprint are null. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(lambda batches: _fingerprints(batches, shingle), f"id {docs.schema[id_column].dataType.simpleString()}, print long")
        .checkpoint()
    )
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    linked = connected_components(_links(classes.where("first IS NOT NULL"), max_bits), "a", "b")
    named = classes.join(linked, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        prints = np.array([fingerprint(x, shingle) for x in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "print"])


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ids that connect all fingerprints within ``max_bits`` of each other, directly or over others."""
    keys = classes.select("first", "print", F.explode(_shared_blocks(classes.count(), max_bits)).alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    return (
        keys.join(sizes, "key")
        .select("key", "first", "print", F.explode(meets).alias("pair"))
        .groupBy("key", "pair")
        .agg(F.collect_list("print").alias("prints"), F.collect_list("first").alias("ids"))
        .select("prints", "ids")
        .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long")
        .distinct()
    )


def _shared_blocks(n: int, max_bits: int):
    """Per fingerprint its join keys: for each choice of blocks that a linked pair may share, their bits.

    There are as many blocks as make unrelated fingerprints share a key rarely.
    """
    blocks = max_bits + 1
    while 64 * (blocks - max_bits) / blocks < log2(max(n, 2)) - 2 and blocks < 2 * max_bits + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), F.col("print").bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            sizes = np.diff(part["prints"].offsets.to_numpy())
            prints = part["prints"].flatten().to_numpy().view(np.uint64)
            ids = part["ids"].flatten().to_numpy()
            a, b = close_pairs(prints, np.repeat(np.arange(len(sizes)), sizes), max_bits)
            root = local_components(len(prints), a, b)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])


def close_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one group (numbers in ascending order) that differ in at most ``max_bits`` bits."""
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    found_a, found_b = [], []
    left = np.arange(len(prints))
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        a = left
        for distances in table:
            a = a[np.abs(distances[a] - distances[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        found_a.append(a)
        found_b.append(a + step)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)
