"""Token counts, packed id files and the trie model against the libraries and plain sums."""

from __future__ import annotations

import io
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventloom.llm import packed_ids, token_counts, trie_model
from eventloom.llm.elias_fano import EliasFano
from eventloom.sources.workspace import run_folder

#: Made-up texts with odd white space, marks, signs and the tokenizers' own special strings.
ODD = [
    "", None, "  lead\t\ttail \n", "aaaaaaaaaaaaa aaa", "I'll don't WE'VE", "x\x1fy \x85z w", "é é ́x 漢字 🎉🎉", "12 305,60 0a0 ́0 !!! ...", "0",
    "<|endoftext|>in<|endoftext|> <|startoftext|>", "İstanbul ΣΑΣ ß", "word " * 3000, "w" * 3000, "end   　",
]


def test_merged_counts_equal_the_library(documents, tokenizer_file, words):
    spec = tokenizer_file("byte_bpe_50k.json")
    texts = ODD + [words(k, 80, 5000).replace("w", "anther") for k in range(5)]
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents(texts), spec, limit=100).collect()}
    library = Tokenizer.from_str(spec)
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert found == {i: (len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, counts))}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint32)
    data = packed_ids.pack(ids, bits)
    assert len(data) == math.ceil(1001 * bits / 8) and (packed_ids.unpack(data, 1001, bits) == ids).all()


def test_any_range_of_a_file_can_be_read(monkeypatch):
    monkeypatch.setattr(packed_ids, "BLOCK", 64)
    rng = np.random.default_rng(1)
    ids, lengths = rng.integers(0, 2**13, 1000, dtype=np.uint32), np.array([0, 300, 1, 0, 699])
    stream = io.BytesIO()
    stream.close = lambda: None
    writer = packed_ids.IdFileWriter(stream, 13)
    writer.add([5, 6], ids[:300], lengths[:2])
    writer.add([7, 8, 9], ids[300:], lengths[2:])
    assert writer.close() == (5, 1000)
    file = packed_ids.IdFile(stream)
    assert file.doc_ids.tolist() == [5, 6, 7, 8, 9] and file.first.tolist() == [0, 0, 300, 301, 301, 1000]
    for start, end in ((0, 1000), (63, 65), (64, 128), (999, 1000), (10, 10)):
        assert (file.ids(start, end) == ids[start:end]).all()


@pytest.mark.parametrize("separator", ["0", None])
def test_written_ids_equal_the_library(spark, documents, tokenizer_file, words, separator):
    spec = tokenizer_file("word_bpe_49k.json")
    texts = ODD + [words(k, 300) for k in range(20)]
    folder = run_folder(spark, "test-ids")
    files = packed_ids.write_ids(documents(texts).repartition(5), folder, spec, end_id=2, separator=separator)
    found = packed_ids.read_documents(files, folder).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(spec), 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("values", [[0], [2**64 - 1], range(70), [3] * 40 + [2**40], np.random.default_rng(2).integers(0, 2**64, 3000, dtype=np.uint64)])
def test_elias_fano_access_and_successor(values):
    values = np.sort(np.array(values, np.uint64))
    stored = EliasFano(EliasFano.encode(values))
    asked = np.concatenate((values, values + np.uint64(1), np.arange(90, dtype=np.uint64), [np.uint64(2**63)]))
    assert (stored.get(np.arange(len(values))) == values).all()
    assert (stored.successor(asked) == np.searchsorted(values, asked)).all()


def test_scores_equal_plain_sums(spark, documents, words, monkeypatch):
    monkeypatch.setattr(trie_model, "SHARD_BYTES", 4000)
    monkeypatch.setattr(trie_model, "CHUNK", 900)
    monkeypatch.setattr(trie_model, "FREQUENT", 1 / 150)
    texts = [("The " if k % 3 else "the unseen ") + words(k % 30, 60 + k, 40 + k) for k in range(90)] + ["", None, "unseen"]
    docs = documents(texts)
    model = trie_model.fit_model(docs.where("doc_id % 3 > 0"), run_folder(spark, "test-trie"))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 3]
    n, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([None, *t], t))
    total, discount = n.total(), model.discount
    assert (model.tokens, model.words) == (total, len(n)) and len(model.frequent) and model.shards > 3

    def share(word):
        return (n[word] - discount if n[word] else discount * len(n)) / total

    assert math.isclose(sum(map(share, [*n, b"never seen"])), 1)
    for row in trie_model.score_texts(docs, model).collect():
        text = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(text), sum(n[w] > 0 for w in text))
        assert math.isclose(row.base_score, sum(math.log10((n[w] + 1) / (total + len(n) + 1)) for w in text), abs_tol=1e-8)
        score = sum(math.log10((pairs[c, w] + 5 * share(w)) / (n[c] + 5)) for c, w in zip([None, *text], text))
        assert abs(row.score - score) < 0.01 * len(text)
