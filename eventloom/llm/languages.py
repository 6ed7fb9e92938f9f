"""Language of a text as a mixture of known languages.

Learning counts letter trigrams per language over all labelled texts. A text is
then taken as grams drawn from a mixture of these languages, and expectation
maximisation estimates its proportions. The likelihood is penalised for each
language in use: every round takes a few grams off each language's share, so a
language that explains next to nothing falls to zero and leaves the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import pieces, text_bytes

#: Trigrams are numbered by a hash below this.
BUCKETS = 1 << 16
UNKNOWN = "und"
#: Letters stay, everything else in ASCII is a space.
_LETTERS = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint32)


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and count of the trigrams with a letter in the middle, by text; case does not matter."""
    data, at = text_bytes(pa.array([f" {text.lower()} " if text else "" for text in texts], pa.large_string()))
    letters = _LETTERS[data]
    if len(letters) < 3:
        return (np.zeros(0, np.int64),) * 3
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(at))[1:-1]
    key = np.sort(((row << np.uint64(16)) | bucket)[letters[1:-1] != 32])
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    return (key[first] >> np.uint64(16)).astype(np.int64), (key[first] & np.uint64(0xFFFF)).astype(np.int64), np.diff(np.append(first, len(key)))


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled`` and each one's log-likelihood of every trigram number.

    Rows with a null text or language teach nothing. All rows are counted; what
    comes to the driver is at most ``BUCKETS`` numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches):
            row, bucket, n = _grams(batch["text"].to_pylist())
            languages, number = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
            for i, language in enumerate(languages.tolist()):
                own = number[row] == i
                totals.setdefault(language, np.zeros(BUCKETS, np.int64))
                totals[language] += np.bincount(bucket[own], n[own], BUCKETS).astype(np.int64)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    number = {language: i for i, language in enumerate(languages)}
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[number[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def mixture(rows: np.ndarray, likelihood: np.ndarray, counts: np.ndarray, n: int, penalty: float, rounds: int = 60) -> np.ndarray:
    """Per text its language proportions.

    ``rows`` (ascending), ``likelihood`` (a row per language) and ``counts``
    describe the distinct grams of ``n`` texts. ``penalty`` is how many grams a
    language loses each round, times the logarithm of the text's grams. Texts
    without grams get zeros.
    """
    share = np.zeros((len(likelihood), n), np.float32)
    texts, first = np.unique(rows, return_index=True)
    total = np.add.reduceat(counts, first).astype(np.float32) if len(texts) else np.zeros(0, np.float32)
    counts = counts.astype(np.float32)
    now = np.full((len(likelihood), len(texts)), 1 / max(1, len(likelihood)), np.float32)
    for _ in range(rounds):
        if not len(texts):
            break
        sizes = np.diff(np.append(first, len(counts)))
        part = np.repeat(now, sizes, axis=1) * likelihood
        part *= counts / part.sum(0)
        grams = np.add.reduceat(part, first, axis=1)
        new = np.maximum(grams - np.minimum(penalty * np.log1p(total), total / (2 * len(likelihood))), 0)
        new /= new.sum(0)
        done = (np.abs(new - now).max(0) < 1e-3) | ((new > 0).sum(0) == 1)
        share[:, texts[done]] = new[:, done]
        if done.any():
            keep = np.repeat(~done, sizes)
            likelihood, counts, texts, total, now = likelihood[:, keep], counts[keep], texts[~done], total[~done], new[:, ~done]
            first = np.cumsum(sizes[~done]) - sizes[~done]
        else:
            now = new
    share[:, texts] = now
    return share


def _with_text(batch: pa.RecordBatch, text_column: str) -> pa.RecordBatch:
    return batch if "text" in batch.schema.names else batch.append_column("text", pc.struct_field(batch["kept"], text_column))


def identify_languages(
    docs: DataFrame, languages: list[str], log_likelihood: np.ndarray, penalty: float = 1.0,
    text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` is the language of the largest share (the first by name of
    equal ones), ``score`` that share, ``languages`` every language in use with
    its share. A text that is null or has no letter is ``und`` with score 0, as
    is every text if no language was learned. Whole texts are read; repeated
    rows are each returned.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, np.exp(log_likelihood)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, chance = model.value
        for batch in (part for whole in batches for part in pieces([_with_text(whole, text_column)])):
            row, bucket, n = _grams([text if lettered else None for text, lettered in zip(batch["text"].to_pylist(), batch["lettered"].to_pylist())])
            share = mixture(row, chance[:, bucket], n, len(batch), penalty) if names else np.zeros((1, len(batch)), np.float32)
            best, top = share.argmax(0), share.max(0)
            used = [[{"lang": names[i], "share": float(share[i, k])} for i in np.flatnonzero(share[:, k])] for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array([names[i] if t > 0 else UNKNOWN for i, t in zip(best, top)], pa.string()), pa.array(top.astype(float)),
                 pa.array(used, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})))],
                ["kept", "lang_pred", "score", "languages"],
            )

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    text = [] if text_column in keep else [F.col(text_column).alias("text")]  # large texts are not sent twice
    rows = docs.select(F.struct(*keep).alias("kept"), lettered, *text)
    kind = rows.schema["kept"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"kept {kind}, lang_pred string, score double, languages array<struct<lang: string, share: double>>")
    return out.select("kept.*", "lang_pred", "score", "languages")
