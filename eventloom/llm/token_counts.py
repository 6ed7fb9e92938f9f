"""Token counts of byte-level BPE by merging numpy arrays, all pre-tokens at once.

The distinct pre-tokens of a batch are laid end to end as one array of symbols.
In each pass every sequence merges its pair of lowest rank, wherever it stands
in that sequence; sequences without a known pair are done. The symbols that
survive are the tokens. Counts of pre-tokens are remembered between batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import pieces

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_NONE = np.int32(2**31 - 1)
#: Pre-tokens that a worker process remembers before it starts anew.
_REMEMBER = 1_000_000


class MergeCounter:
    """Counts the tokens of texts for one byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self._width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._bytes = np.array([vocab[c] for c in _byte_letters()], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null has none. An added token written in a text counts as one."""
        cut, extra = [], []
        for text in texts:
            parts = self._special.split(text or "") if self._special else [text or ""]
            cut.append([t for part in parts for t in PRE_TOKENS.findall(part)])
            extra.append(len(parts) - 1)
        if len(self._known) > _REMEMBER:
            self._known.clear()
        new = list(set().union(*cut).difference(self._known))
        if new:
            self._known.update(zip(new, self.merge([t.encode() for t in new]).tolist()))
        known = self._known.__getitem__
        return [sum(map(known, tokens)) + n for tokens, n in zip(cut, extra)]

    def merge(self, sequences: list[bytes]) -> np.ndarray:
        """Symbols that are left of each byte sequence (none empty) after all merges."""
        left = np.array([len(s) for s in sequences])
        symbols = self._bytes[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), left)
        rank = self._rank(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            active = lowest != _NONE
            if not active.all():
                symbols, owner, rank, lowest = symbols[active], owner[active], rank[active], lowest[active]
                if not len(symbols):
                    break
            at = _apart(np.flatnonzero(rank == lowest))
            symbols[at] = self._made[rank[at]]
            np.subtract.at(left, owner[at], 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = place[at]
            changed = np.unique(np.concatenate((changed, changed[changed > 0] - 1)))
            rank[changed] = self._rank(symbols, owner, changed)
        return left

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol at ``at`` with the next one of its sequence."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self._width + symbols[after]
        found = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        fits = (self._keys[found] == pair) & (owner[at] == owner[after]) & (after != at)
        return np.where(fits, self._ranks[found], _NONE)


def _apart(at: np.ndarray) -> np.ndarray:
    """Of ascending positions: in each run of neighbours the first, third, fifth and so on, as overlapping pairs can't both merge."""
    start = np.concatenate(([True], np.diff(at) != 1))
    run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run) % 2 == 0]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> MergeCounter:
    """One counter for all tasks of a worker process, which then share its remembered counts."""
    return MergeCounter(tokenizer_json)


def count_tokens(
    docs: DataFrame, tokenizer_json: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of UTF-8, ``n_tokens`` and whether they are ``over_limit``.

    A null text counts as empty. Every row is returned, repeated ones too;
    other columns are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(counter.count(batch["text"].to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return (
        docs.select(F.col(id_column).alias("id"), size.alias("n_bytes"), F.col(text_column).alias("text"))
        .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
