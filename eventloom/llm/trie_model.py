"""A word-pair language model in memory-mapped trie files, and the probability of whole texts under it.

The trie holds words, and below each word the words seen before it. Words are
ascending hashes in Elias-Fano code, found by successor search; ascending
pointers, also in Elias-Fano code, lead to the range of a word's contexts, and
the search goes on within that range. Each pair has its smoothed probability as
one byte that numbers a level of a code book.

Smoothing takes the share of a word among all words as prior for what follows a
context: P(w | c) = (n(c w) + prior * P(w)) / (n(c) + prior), where P(w) gives
up a discount per word for words never seen, which count as one word. In
logarithms this is a part that needs only the word and its pair count, plus
log(prior / (n(c) + prior)), which needs only the count of c. A text's score is
thus a sum of terms that each need a single word's branch of the trie.

So the trie is dealt over many files by word, and neither the model nor a text
is ever needed in one place. The branches of very frequent words are dealt by
pair. What tasks exchange are sorted arrays of hashes rather than rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.elias_fano import EliasFano
from eventloom.llm.text import LOWER, find_words, hash_words, mix, owner, pieces, text_bytes

#: Stands for the end of a text, and as context for its start.
END = np.uint64(0x454E44)
#: Tokens that a task gathers before it sends them on, and bytes of text per trie file, about.
CHUNK, SHARD_BYTES = 3_000_000, 30_000_000
#: Words with at least this share of all tokens are dealt by pair; there can be no more than its inverse.
FREQUENT = 1 / 20_000


@dataclass
class Model:
    """What all tasks know of a model; the rest is in its files."""

    folder: str
    shards: int
    prior: float
    tokens: int = 0
    words: int = 0
    discount: float = 0.5
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    frequent_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """P(w) of words by their counts; 0 stands for all unknown words together."""
        unseen = max(self.discount * self.words, 1e-9)
        return np.where(counts > 0, counts - self.discount, unseen) / max(self.tokens, 1)

    def is_frequent(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is a frequent one, and its number among them."""
        if not len(self.frequent):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return self.frequent[at] == words, at


def _pack(**arrays: np.ndarray) -> bytes:
    """Arrays as bytes, each in the smallest unsigned type that holds it; floats stay."""
    small = {k: a if a.dtype.kind == "f" else a.astype(np.min_scalar_type(int(a.max(initial=0)))) for k, a in arrays.items()}
    return pickle.dumps(small, protocol=5)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, tokens, their contexts and the number of each one's text, for some millions of tokens at a time."""
    ids, words, contexts, texts, n_texts, n_words = [], [], [], [], 0, 0
    for batch in pieces(batches):
        data, at = text_bytes(batch["text"])
        data = LOWER[data]
        starts, ends, first = find_words(data, at)
        last = first[1:] + np.arange(len(batch))
        tokens = np.insert(hash_words(data, starts, ends), first[1:], END)
        words.append(tokens)
        contexts.append(np.concatenate(([END], tokens[:-1])))
        texts.append(n_texts + owner(np.concatenate(([0], last + 1))))
        ids.append(batch["id"])
        n_texts, n_words = n_texts + len(batch), n_words + len(tokens)
        if n_words >= CHUNK:
            yield pa.concat_arrays(ids), *map(np.concatenate, (words, contexts, texts))
            ids, words, contexts, texts, n_texts, n_words = [], [], [], [], 0, 0
    if ids:
        yield pa.concat_arrays(ids), *map(np.concatenate, (words, contexts, texts))


def _deal(words: np.ndarray, contexts: np.ndarray, texts: np.ndarray | None, model: Model) -> Iterator[tuple[int, bytes]]:
    """Distinct pairs by shard: ascending words, contexts per word, contexts, uses per pair, and the texts of each use."""
    own, number = np.unique(words, return_inverse=True)
    key = (number.astype(np.uint64) << np.uint64(32)) | (contexts >> np.uint64(32))
    if texts is None:
        key.sort()
    else:
        order = np.argsort(key, kind="stable")
        key, texts = key[order], texts[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    uses, key = np.diff(np.append(first, len(key))), key[first]
    number = (key >> np.uint64(32)).astype(np.int64)
    often, _ = model.is_frequent(own)
    route = np.where(often[number], mix(own[number] ^ (key & np.uint64(0xFFFFFFFF))), own[number])
    shard = (route % np.uint64(model.shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cut = np.searchsorted(shard[order], np.arange(model.shards + 1))
    for s in np.flatnonzero(np.diff(cut)):
        part = order[cut[s] : cut[s + 1]]
        new = np.flatnonzero(np.concatenate(([True], np.diff(number[part]) != 0)))
        arrays = {
            "words": own[number[part[new]]], "fan": np.diff(np.append(new, len(part))),
            "contexts": key[part] & np.uint64(0xFFFFFFFF), "uses": uses[part],
        }
        if texts is not None:
            n = uses[part]
            arrays["texts"] = texts[np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        yield int(s), _pack(**arrays)


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))


def fit_model(docs: DataFrame, folder: str, prior: float = 5.0, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learns from every text of ``docs`` and writes the trie to new files in ``folder``, which all executors share.

    A null text counts as empty: its end is still a token. Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length(text_column).cast("long"))).first()[0] or 0
    model = Model(folder, max(1, ceil(size / SHARD_BYTES)), prior)
    rows = _rows(docs, id_column, text_column)
    _count_words(rows, model)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, contexts, _ in _chunks(batches):
            for shard, data in _deal(words, contexts, None, model):
                yield pa.RecordBatch.from_pydict({"shard": [shard], "data": [data]})

    def build(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        pairs = _build_shard([pickle.loads(x.as_py()) for x in group["data"]], model)
        return pa.table({"shard": pa.array([shard], pa.int64()), "pairs": pa.array([_save(model, shard, pairs)], pa.int64())})

    built = rows.mapInArrow(send, "shard long, data binary").groupBy("shard").applyInArrow(build, "shard long, pairs long")
    built.write.parquet(f"{folder}/shards")
    return model


def _count_words(rows: DataFrame, model: Model) -> None:
    """Sets the model's totals and frequent words, from exact counts of all words."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _, _ in _chunks(batches):
            own, counts = np.unique(words, return_counts=True)
            shard = own % np.uint64(model.shards)
            order = np.argsort(shard, kind="stable")
            cut = np.searchsorted(shard[order], np.arange(model.shards + 1))
            for s in np.flatnonzero(np.diff(cut)):
                part = order[cut[s] : cut[s + 1]]
                yield pa.RecordBatch.from_pydict({"shard": [int(s)], "data": [_pack(words=own[part], counts=counts[part])]})

    def add(group: pa.Table) -> pa.Table:
        parts = [pickle.loads(x.as_py()) for x in group["data"]]
        words, number = np.unique(np.concatenate([p["words"] for p in parts]).astype(np.uint64), return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, number, np.concatenate([p["counts"] for p in parts]).astype(np.int64))
        often = np.flatnonzero(counts >= FREQUENT * counts.sum())  # of this shard, so of all tokens at most this many times the shards
        most = [{"word": w, "count": c} for w, c in zip(words[often].view(np.int64).tolist(), counts[often].tolist())]
        kind = pa.list_(pa.struct({"word": pa.int64(), "count": pa.int64()}))
        totals = {"tokens": counts.sum(), "words": len(words), "once": (counts == 1).sum(), "twice": (counts == 2).sum()}
        return pa.table({k: pa.array([int(v)], pa.int64()) for k, v in totals.items()} | {"most": pa.array([most], kind)})

    schema = "tokens long, words long, once long, twice long, most array<struct<word: long, count: long>>"
    counted = rows.mapInArrow(send, "shard long, data binary").groupBy("shard").applyInArrow(add, schema)
    counted.write.parquet(f"{model.folder}/words")
    counted = rows.sparkSession.read.schema(schema).parquet(f"{model.folder}/words")
    total = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once", "twice"))).first()
    model.tokens, model.words = total[0], total[1]
    model.discount = (total[2] + 0.5) / (total[2] + 2 * total[3] + 1)  # above 0 and below 1 whatever the counts
    most = counted.select(F.explode("most").alias("m")).select("m.*").where(F.col("count") >= FREQUENT * model.tokens).toArrow()
    words, counts = most["word"].to_numpy().view(np.uint64), most["count"].to_numpy()
    order = np.argsort(words)
    model.frequent, model.frequent_counts = words[order], counts[order]


def _build_shard(parts: list[dict[str, np.ndarray]], model: Model) -> dict[str, np.ndarray]:
    """The arrays of one trie file from the pairs that tasks have counted."""
    each = np.concatenate([p["words"].astype(np.uint64) for p in parts])
    fan = np.concatenate([p["fan"].astype(np.int64) for p in parts])
    words, number = np.unique(each, return_inverse=True)
    key = (np.repeat(number, fan).astype(np.uint64) << np.uint64(32)) | np.concatenate([p["contexts"] for p in parts]).astype(np.uint64)
    uses = np.concatenate([p["uses"] for p in parts]).astype(np.int64)
    order = np.argsort(key, kind="stable")
    key, uses = key[order], uses[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    key, uses = key[first], np.add.reduceat(uses, first)
    number = (key >> np.uint64(32)).astype(np.int64)
    counts = np.bincount(number, uses, len(words)).astype(np.int64)
    often, at = model.is_frequent(words)
    counts[often] = model.frequent_counts[at[often]]
    value = np.log10(uses / model.prior + model.shares(counts)[number])
    book = np.linspace(value.min(), value.max(), 256)
    pointers = np.searchsorted(number, np.arange(len(words) + 1))
    return {
        **{f"words_{k}": v for k, v in EliasFano.encode(words).items()},
        **{f"pointers_{k}": v for k, v in EliasFano.encode(pointers).items()},
        "counts": counts, "contexts": (key & np.uint64(0xFFFFFFFF)).astype(np.uint32), "book": book,
        "codes": np.searchsorted((book[1:] + book[:-1]) / 2, value).astype(np.uint8),
    }


def _save(model: Model, shard: int, arrays: dict[str, np.ndarray]) -> int:
    """Writes one trie file under a private name and moves it into place; returns its number of pairs."""
    store, root = fs.FileSystem.from_uri(model.folder)
    store.create_dir(f"{root}/trie", recursive=True)
    private = f"{root}/trie/.{shard}.{TaskContext.get().taskAttemptId()}"
    row = pa.record_batch([pa.LargeListArray.from_arrays([0, len(a)], pa.array(a)) for a in arrays.values()], names=list(arrays))
    with store.open_output_stream(private) as out, pa.ipc.new_file(out, row.schema) as file:
        file.write_batch(row)
    store.move(private, f"{root}/trie/{shard}")
    return len(arrays["codes"])


class TrieShard:
    """One trie file, mapped into memory where the store is a file system of this machine."""

    def __init__(self, model: Model, shard: int):
        self._model = model
        store, root = fs.FileSystem.from_uri(model.folder)
        path = f"{root}/trie/{shard}"
        self.empty = store.get_file_info(path).type == fs.FileType.NotFound
        if self.empty:
            return
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        row = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: row[name].flatten().to_numpy() for name in row.schema.names}
        self._words, self._pointers = (
            EliasFano({k: arrays[f"{level}_{k}"] for k in ("meta", "low", "high")}) for level in ("words", "pointers")
        )
        self._counts, self._contexts, self._codes, self._book = (arrays[k] for k in ("counts", "contexts", "codes", "book"))

    def look_up(self, words: np.ndarray, fan: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ascending ``words``, and per pair its part of log10 P(word | context) that the context's count has no part in."""
        counts = np.zeros(len(words), np.int64)
        start, end = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        if not self.empty:
            at = self._words.successor(words)
            known = at < self._words.n
            known[known] = self._words.get(at[known]) == words[known]
            counts[known] = self._counts[at[known]]
            start[known], end[known] = self._pointers.get(at[known]), self._pointers.get(at[known] + 1)
        often, number = self._model.is_frequent(words)
        counts[often] = self._model.frequent_counts[number[often]]
        value = np.repeat(np.log10(self._model.shares(counts)), fan)
        start, end = np.repeat(start, fan), np.repeat(end, fan)
        stop = end.copy()
        while len(at := np.flatnonzero(start < end)):
            middle = (start[at] + end[at]) // 2
            below = self._contexts[middle] < contexts[at]
            start[at] = np.where(below, middle + 1, start[at])
            end[at] = np.where(below, end[at], middle)
        found = np.flatnonzero(start < stop)
        found = found[self._contexts[start[found]] == contexts[found]]
        value[found] = self._book[self._codes[start[found]]]
        return counts, value


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is log10 of the text's probability, its end included; ``base_score``
    the same under single words with one added to each count, unknown words
    counting as one more word; ``n_known`` the tokens seen in learning. A null
    text counts as empty. Other columns are not read.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, (ids, words, contexts, texts) in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 24) + k
            sizes = np.bincount(texts, minlength=len(ids))
            yield _message(-1, chunk, pickle.dumps((ids, sizes)))
            for shard, data in _deal(words, contexts, texts, model):
                yield _message(shard, chunk, data)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, opened = None, -1
        for shard, chunk, data in ((row["shard"], row["chunk"], row["data"]) for batch in batches for row in batch.to_pylist()):
            if shard >= 0:
                if shard != opened:
                    trie, opened = TrieShard(model, shard), shard
                data = _answer(trie, pickle.loads(data), model)
            yield _message(shard, chunk, data)

    asked = _rows(docs, id_column, text_column).mapInArrow(ask, "shard long, chunk long, data binary")
    part = F.when(F.col("shard") < 0, F.col("chunk")).otherwise(F.pmod("chunk", F.lit(7)))  # the texts' ids go to no file
    answered = asked.repartition("shard", part).sortWithinPartitions("shard").mapInArrow(answer, "shard long, chunk long, data binary")
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, base_score double, score double"
    return answered.groupBy("chunk").applyInArrow(_add_up(model), schema).withColumnRenamed("id", id_column)


def _message(shard: int, chunk: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([chunk], pa.int64()), pa.array([data], pa.binary())], ["shard", "chunk", "data"])


def _answer(trie: TrieShard, asked: dict[str, np.ndarray], model: Model) -> bytes:
    """Sums over the pairs that were asked for, by text."""
    fan, uses, texts = (asked[k].astype(np.int64) for k in ("fan", "uses", "texts"))
    counts, value = trie.look_up(asked["words"].astype(np.uint64), fan, asked["contexts"].astype(np.uint32))
    score = value + np.repeat(np.log10(model.prior / (counts + model.prior)), fan)
    per_use = lambda of_pair: np.repeat(of_pair, uses)
    own, number = np.unique(texts, return_inverse=True)
    sums = {
        "score": np.bincount(number, per_use(score)), "base": np.bincount(number, per_use(np.repeat(np.log10(counts + 1), fan))),
        "known": np.bincount(number, per_use(np.repeat(counts > 0, fan))).astype(np.int64),
    }
    return _pack(texts=own, **sums)


def _add_up(model: Model) -> Callable[[pa.Table], pa.Table]:
    def add(group: pa.Table) -> pa.Table:
        shards, data = group["shard"].to_pylist(), group["data"]
        ids, sizes = pickle.loads(data[shards.index(-1)].as_py())
        sums = {k: np.zeros(len(ids)) for k in ("known", "base", "score")}
        for at in sorted(range(len(shards)), key=shards.__getitem__)[1:]:
            part = pickle.loads(data[at].as_py())
            for k, total in sums.items():
                total[part["texts"]] += part[k]
        base = sums["base"] - sizes * np.log10(model.tokens + model.words + 1)
        return pa.table([ids, pa.array(sizes), pa.array(sums["known"].astype(np.int64)), pa.array(base), pa.array(sums["score"])],
                        names=["id", "n_tokens", "n_known", "base_score", "score"])

    return add
