"""Token ids as bit-packed files.

Each id takes the fewest bits that hold every id of the vocabulary. A file has

* 8 bytes of magic,
* blocks of ``BLOCK`` ids (the last may be shorter), packed from the lowest bit up and padded to whole bytes,
* the byte offset of each block and of their end (uint64), the document ids (int64),
  and the number of the first id of each document with the total last (uint64),
* a trailer of four uint64: bits an id, number of blocks, number of documents, offset of the first table.

Any range of ids is read by its blocks alone and unpacked by numpy. Files are
written under a private name and then moved, so a task that is run again
replaces its file by the same bytes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.text import pieces

MAGIC = b"BITIDS01"
BLOCK = 1 << 16
#: Words that a worker process remembers before it starts anew.
_REMEMBER = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    each = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of a packed block."""
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    whole = np.zeros((n, 32), np.uint8)
    whole[:, :bits] = each
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class IdFileWriter:
    """Writes one file, document by document."""

    def __init__(self, stream, bits: int):
        self._out, self._bits, self._at = stream, bits, len(MAGIC)
        self._waiting, self._n_waiting = [], 0
        self._offsets, self._docs, self._first = [self._at], [], [0]
        stream.write(MAGIC)

    def add(self, doc_ids: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Adds documents whose ids stand end to end in ``ids``."""
        self._docs += doc_ids
        self._first += (self._first[-1] + np.cumsum(lengths)).tolist()
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= BLOCK:
            self._write(self._n_waiting // BLOCK * BLOCK)

    def close(self) -> tuple[int, int]:
        """Writes the rest and the tables; returns the numbers of documents and ids."""
        self._write(self._n_waiting)
        for table, kind in ((self._offsets, "<u8"), (self._docs, "<i8"), (self._first, "<u8")):
            self._out.write(np.array(table, kind).tobytes())
        self._out.write(np.array([self._bits, len(self._offsets) - 1, len(self._docs), self._at], "<u8").tobytes())
        self._out.close()
        return len(self._docs), self._first[-1]

    def _write(self, n: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, np.uint32)
        for at in range(0, n, BLOCK):
            data = pack(ids[at : min(at + BLOCK, n)], self._bits)
            self._out.write(data)
            self._at += len(data)
            self._offsets.append(self._at)
        self._waiting, self._n_waiting = [ids[n:]], len(ids) - n


class IdFile:
    """Random access to one file, given as a seekable stream."""

    def __init__(self, stream):
        self._in = stream
        end = stream.size() if callable(getattr(stream, "size", None)) else stream.seek(0, 2)
        self.bits, n_blocks, n_docs, tables = (int(x) for x in np.frombuffer(self._range(end - 32, end), "<u8"))
        data = self._range(tables, end - 32)
        self._offsets = np.frombuffer(data, "<u8", n_blocks + 1).astype(np.int64)
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, 8 * (n_blocks + 1))
        self.first = np.frombuffer(data, "<u8", n_docs + 1, 8 * (n_blocks + 1 + n_docs)).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids numbered ``start`` up to ``end``, from the blocks that hold them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        a, b = start // BLOCK, (end - 1) // BLOCK
        data = self._range(self._offsets[a], self._offsets[b + 1])
        cut = self._offsets[a : b + 2] - self._offsets[a]
        total = int(self.first[-1])
        got = [unpack(data[x:y], min(BLOCK, total - k * BLOCK), self.bits) for k, x, y in zip(range(a, b + 1), cut, cut[1:])]
        return np.concatenate(got)[start - a * BLOCK : end - a * BLOCK]

    def _range(self, start: int, end: int) -> bytes:
        self._in.seek(int(start))
        return self._in.read(int(end - start))


class TextEncoder:
    """Encodes texts with the tokenizers library, without special tokens added.

    ``separator`` may be given for a tokenizer that drops white space: a letter
    or digit that is always a token of its own, whatever stands beside it. Each
    distinct word is then encoded once and remembered; new words are encoded
    many at a time, with the separator between them.
    """

    def __init__(self, tokenizer_json: str, separator: str | None):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = separator
        self._separator_id = self._tokenizer.encode(separator, add_special_tokens=False).ids[0] if separator else None
        self.bits = max(1, (self._tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        self._forget()

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, each text followed by ``end_id``, and how many each text has."""
        if not self._separator:
            found = [e.ids + [end_id] for e in self._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])
        if len(self._number) > _REMEMBER:
            self._forget()
        words = [(t or "").encode().split() for t in texts]
        new = list(set().union(*words).difference(self._number))
        if new:
            new, ids, lengths = self._encode_words(new)
            self._number.update(zip(new, range(len(self._lengths), len(self._lengths) + len(new))))
            self._lengths = np.append(self._lengths, lengths)
            self._ids = np.append(self._ids, ids)
            self._starts = np.cumsum(self._lengths) - self._lengths
        for text in words:
            text.append(b"")  # numbered 0, stands for the end id
        n_words = np.array([len(w) for w in words])
        used = np.fromiter(map(self._number.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
        lengths = self._lengths[used]
        before = np.cumsum(lengths) - lengths
        ids = self._ids[np.repeat(self._starts[used] - before, lengths) + np.arange(lengths.sum())]
        last = np.cumsum(n_words) - 1
        ids[before[last]] = end_id
        return ids, np.add.reduceat(lengths, last - n_words + 1) if len(texts) else np.zeros(0, np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words in another order, all their ids end to end, and how many each word has."""
        sign = self._separator.encode()
        plain = [w for w in words if sign not in w]
        others = [w for w in words if sign in w]
        joined = [sign.join([*plain[i : i + 100], b""]).decode() for i in range(0, len(plain), 100)]
        found = [e.ids for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.flatnonzero(ids == self._separator_id)
        lengths = np.diff(ends, prepend=-1) - 1
        single = [e.ids for e in self._tokenizer.encode_batch([w.decode() for w in others], add_special_tokens=False)]
        return (
            plain + others,
            np.concatenate((np.delete(ids, ends), np.array([i for x in single for i in x], np.uint32))),
            np.concatenate((lengths, np.array([len(x) for x in single], np.int64))),
        )

    def _forget(self) -> None:
        self._number = {b"": 0}
        self._lengths, self._starts, self._ids = np.ones(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint32)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, separator: str | None) -> TextEncoder:
    """One encoder for all tasks of a worker process, which then share its remembered words."""
    return TextEncoder(tokenizer_json, separator)


def write_ids(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, order: list[Column] | None = None,
    id_column: str = "doc_id", text_column: str = "text", separator: str | None = None,
) -> DataFrame:
    """Encodes every text and writes the ids to new files in ``folder``, in ascending order of ``order`` (default: the id).

    Returns the list of files, also kept in ``folder``: ``file``, ``n_docs``,
    ``n_ids`` and ``start``, the number of ids in all files before. Null texts
    count as empty and hold the end id alone; a null id is written as -1. Other
    columns are not read. ``folder`` is a path or URI that executors can write to.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in pieces(batches):
            if writer is None:
                task = TaskContext.get()
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"ids-{task.partitionId():06d}.bin"
                private = f"{root}/.{name}.{task.taskAttemptId()}"
                encoder = _encoder(spec.value, separator)
                writer = IdFileWriter(store.open_output_stream(private), encoder.bits)
            ids, lengths = encoder.encode(batch["text"].to_pylist(), end_id)
            writer.add([-1 if i is None else i for i in batch["id"].to_pylist()], ids, lengths)
        if writer:
            n_docs, n_ids = writer.close()
            store.move(private, f"{root}/{name}")
            yield pa.RecordBatch.from_pylist([{"file": name, "n_docs": n_docs, "n_ids": n_ids}])

    keys = {f"k{i}": key for i, key in enumerate(order or [F.col(id_column)])}
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *[c.alias(k) for k, c in keys.items()])
    files = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "id", "text").select("id", "text").mapInArrow(
        write, "file string, n_docs long, n_ids long"
    )
    files.write.parquet(f"{folder}/files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(files.schema).parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Reads the files of :func:`write_ids` back: per document ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['file']}") as stream:
                file = IdFile(stream)
                at = 0
                while at < len(file.doc_ids):
                    end = max(at + 1, int(np.searchsorted(file.first, file.first[at] + 16 * BLOCK, "right")) - 1)
                    first = file.first[at : end + 1]
                    ids = file.ids(int(first[0]), int(first[-1])).astype("<u4")
                    cut = (first - first[0]).tolist()
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(cut, cut[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:end]), pa.array(row["start"] + first[:-1]), pa.array(np.diff(first)), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    at = end

    n = max(1, files.count())
    return files.select("file", "start").repartition(n, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
