"""Phrases whose words belong together, mined shard by shard and then counted over all documents.

A phrase with enough occurrences in the whole corpus has a proportional part of
them in at least one shard. So each shard is mined completely at that lowered
support; the phrases found in any shard are the candidates, and a second pass
counts those over all documents. Rare phrases, nearly all of them, thus never
travel as text. Shards are many tasks wide, so their number, and with it the
local support, stays the same however large the corpus is.

The first pass handles phrases as 40-bit keys and hands on a bitmap of places
that candidates fall on. A rare phrase on the same place is counted as well and
then fails the exact support, so the bitmap never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.llm.text import LOWER, find_words, hash_words, mix, pieces, text_bytes
from eventloom.sources.workspace import ensure_checkpoint_dir

LONGEST = 4
SHARDS = 8
#: Phrases do not go on beyond these bytes: ``.,;:!?`` and line ends.
STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
#: Words end at these, at a space and at a tab.
SEPARATORS = STOPS | np.isin(np.arange(256), [32, 9])
#: Bytes of text in a task's working arrays at a time.
_PIECE = 3 << 20
_KEY_BYTES = 5
#: The bitmap of candidates has at most 2**30 places, 128 MB.
_MOST_BITS = 30
#: The first pass has at most 2**14 groups of keys; from 60 GB of text on they grow.
_MOST_PARTS = 14


class Phrases(NamedTuple):
    """All phrases of some texts: the number of the first word, how many words, and a 64-bit key made with the language."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray
    size: np.ndarray
    key: np.ndarray


def find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Phrases]]:
    """Languages of texts with all phrases of 1 to 4 words in them; very long texts come in parts cut at a stop."""
    for batch in pieces(batches, limit=_PIECE):
        data, at = text_bytes(batch["text"])
        langs = batch["lang"]
        for low in range(0, max(len(data), 1), 2 * _PIECE):
            if len(data) <= 2 * _PIECE:
                yield langs, _phrases(LOWER[data], at, langs)
                break
            begin, end = (_next_stop(data, b) if b else 0 for b in (low, low + 2 * _PIECE))
            if begin < end:  # a batch as long as this is one text
                yield langs, _phrases(LOWER[data[begin:end]], np.array([0, end - begin]), langs)


def _next_stop(data: np.ndarray, at: int) -> int:
    while at < len(data):
        stops = np.flatnonzero(STOPS[data[at : at + _PIECE]])
        if len(stops):
            return at + int(stops[0])
        at += _PIECE
    return len(data)


def _phrases(data: np.ndarray, at: np.ndarray, langs: pa.Array) -> Phrases:
    starts, ends, first = find_words(data, at, SEPARATORS)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(first))
    encoded = langs.dictionary_encode()
    salt, salt_at = text_bytes(encoded.dictionary)
    # Mixed once more, as a language can have the name of a word.
    salt = mix(~hash_words(salt, salt_at[:-1], salt_at[1:]))[encoded.indices.to_numpy()] if len(langs) else np.zeros(0, np.uint64)
    word = mix(hash_words(data, starts, ends) ^ salt[text])
    stops = np.cumsum(STOPS[data], dtype=np.int32)
    unit = (stops[starts] if len(starts) else starts) + text  # both only rise, so a change in either shows
    found, key = [], word
    for size in range(1, LONGEST + 1):
        if size > 1:
            key = mix(key[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[size - 1 :]) if len(key) else key
        whole = np.flatnonzero(unit[: len(key)] == unit[size - 1 :]).astype(np.int32) if len(key) else np.zeros(0, np.int32)
        found.append((whole, np.full(len(whole), size, np.int8), key[whole]))
    return Phrases(data, starts, ends, text, *(np.concatenate(x) for x in zip(*found)))


def phrase_scores(
    docs: DataFrame, support: int = 30, top: int = 2000, contained: float = 0.8, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of every language by how closely their words belong together.

    A phrase needs ``support`` occurrences (``a``) in its language; they may
    overlap. Cut in two parts with ``l`` and ``r`` occurrences it scores
    floor(2000000 a / (l + r)); its lowest cut counts. Phrases that stand
    inside a longer one for a share of ``contained`` of their occurrences are
    left out. ``n`` is the number of words in the language, ``rank`` goes by
    score, then ``a``, both descending, then phrase.

    A null text is empty, a null language ``und``. Repeated rows count as
    often as they occur. Languages without such phrases have no rows, as an
    empty table has none; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = count_candidates(rows, mine_shards(rows, support)).where((F.col("n") >= support) | (F.col("words") == 0)).checkpoint()
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    kept = _not_contained(phrases, round(contained * 100))
    totals = counts.where("words = 0").select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = _lowest_cut(kept, counts.where("words BETWEEN 1 AND 3")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_shards(rows: DataFrame, support: int) -> np.ndarray:
    """A bitmap of the keys of all phrases that are frequent in at least one shard."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = min(max(int(size // 4).bit_length(), 16), _MOST_BITS)
    parts = min(max(int(size >> 22).bit_length(), 3), _MOST_PARTS)  # two to the power of this many groups of 2 to 4 MB of text
    local = -(-support // SHARDS)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for _, phrases in find_phrases(batches):
            key, n = np.unique(phrases.key >> np.uint64(64 - 8 * _KEY_BYTES), return_counts=True)
            group = np.arange(1 << parts, dtype=np.uint64)
            cut = np.append(np.searchsorted(key, group << np.uint64(8 * _KEY_BYTES - parts)), len(key))
            packed = key.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
            n = np.minimum(n, 255).astype(np.uint8)
            arrays = [[x[a:b].tobytes() for a, b in zip(cut, cut[1:])] for x in (packed, n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.astype(np.int64)), pa.array(np.full(len(group), shard, np.int32)), *(pa.array(x, pa.binary()) for x in arrays)],
                ["part", "shard", "keys", "counts"],
            )

    def frequent(part: pa.Table) -> pa.Table:
        places = np.zeros(1 << (bits - parts), bool)
        for shard in range(SHARDS):
            chosen = part.filter(pc.equal(part["shard"], shard))
            packed = np.frombuffer(b"".join(chosen["keys"].to_pylist()), np.uint8).reshape(-1, _KEY_BYTES)
            both = np.zeros((len(packed), 8), np.uint8)  # the count below the key
            both[:, 0] = np.frombuffer(b"".join(chosen["counts"].to_pylist()), np.uint8)
            both[:, 1 : _KEY_BYTES + 1] = packed
            both = both.view("<u8")[:, 0]
            both.sort()
            key = both >> np.uint64(8)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            often = key[first][np.add.reduceat(both & np.uint64(255), first) >= local] if len(key) else key
            places[(often >> np.uint64(8 * _KEY_BYTES - bits)) & np.uint64(len(places) - 1)] = True
        return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(places).tobytes()], pa.binary())})

    packed = rows.mapInArrow(keys, "part long, shard int, keys binary, counts binary")
    found = packed.groupBy("part").applyInArrow(frequent, "part long, bits binary").toArrow()
    bitmap = np.zeros((1 << parts, 1 << (bits - parts - 3)), np.uint8)
    for part, places in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        bitmap[part] = np.frombuffer(places, np.uint8)
    return bitmap.reshape(-1)


def count_candidates(rows: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Occurrences ``n`` of each phrase on a place of the bitmap, per language, with its number of ``words``; 0 words: all words."""
    bitmap = rows.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        shift = np.uint64(64 - (8 * len(bits)).bit_length() + 1)
        for langs, p in find_phrases(batches):
            place = p.key >> shift
            chosen = np.flatnonzero(bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1)
            _, at, n = np.unique(p.key[chosen], return_index=True, return_counts=True)
            first, size = p.first[chosen[at]], p.size[chosen[at]]
            data, begin, end = p.data.tobytes(), p.starts[first].tolist(), p.ends[first + size - 1].tolist()
            texts = [b" ".join(data[a:b].split()) for a, b in zip(begin, end)]
            words = np.bincount(p.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([langs.take(pa.array(p.text[first])), langs]),
                    pa.concat_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array([""] * len(langs), pa.string())]),
                    pa.array(np.concatenate((size, np.zeros(len(langs), np.int8))).astype(np.int32)),
                    pa.array(np.concatenate((n, words)).astype(np.int64)),
                ],
                ["lang", "phrase", "words", "n"],
            )

    found = rows.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _part(first: int | Column, size: int | Column) -> Column:
    """``size`` words of the phrase, from word number ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _not_contained(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer one holds for ``percent`` of their occurrences."""
    words = F.col("words")
    inner = [F.when((words > size) & (words >= at + size), _part(at + 1, size)) for size in range(2, LONGEST) for at in range(LONGEST - size + 1)]
    holders = phrases.where(words > 2).select("lang", F.explode(F.array_compact(F.array(*inner))).alias("phrase"), F.col("a").alias("held"))
    most = holders.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    return phrases.join(most, ["lang", "phrase"], "left").where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * percent)).drop("held")


def _lowest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of the cut in two that scores lowest, the first of equal ones."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    above = F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", above, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
