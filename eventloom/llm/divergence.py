"""How far the sources of a language differ in their words, and which words set each source apart.

Each text is taken as bytes: one ``translate`` lowers A-Z and blanks every
separator, ``split`` cuts the terms, and a counter per document gives the
terms it holds and how often. These sparse counts are added up by Spark. Only
terms that enough documents hold take part; a source gives each of them a
smoothed share in parts per billion, also those that it never uses.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.llm.text import pieces
from eventloom.sources.workspace import ensure_checkpoint_dir

#: Lowers A-Z and turns all other ASCII but a-z into blanks; bytes of other letters stay.
FOLD = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Shares are whole parts of this.
PARTS = 1_000_000_000
#: Occurrences added to every term of every source.
SMOOTHING = 5
#: Bytes of a text that are split at once.
_STEP = 1 << 20
#: Rows of term vectors that are compared at once.
_ROWS = 4096


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text."""
    folded, counts, at = text.translate(FOLD), Counter(), 0
    while at < len(folded):
        end = folded.find(b" ", at + _STEP)
        end = len(folded) if end < 0 else end
        counts.update(folded[at:end].split())
        at = end
    return counts


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document a row for each of its terms, and one without a term."""
    for batch in pieces(batches):
        found = [term_counts(text) for text in batch["text"].cast(pa.large_binary()).to_pylist()]
        owner = np.repeat(np.arange(len(found)), [len(c) + 1 for c in found])
        terms = pa.array(chain.from_iterable((None, *c) for c in found), pa.binary()).cast(pa.string())
        counts = pa.array(chain.from_iterable((0, *c.values()) for c in found), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["lang"].take(owner), batch["source"].take(owner), terms, counts], ["lang", "source", "term", "n"])


def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    top: int = 50,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms it uses more than its language does.

    Rows of part ``pair`` name the other source in ``item``; ``value`` is the
    difference of shares summed over all terms that at least ``min_documents``
    documents of the language hold. Rows of part ``term`` name a term, with
    how far its share exceeds that of the whole language, for the ``top``
    ones. ``rank`` counts from 1 by value descending, then by item.

    Null texts, languages and sources count as empty strings. Repeated rows
    count as often as they occur. A source without any term still has its
    pairs. An empty table gives an empty result; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = {"text": text_column, "lang": lang_column, "source": source_column}
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    counted = (
        rows.mapInArrow(_sparse_counts, "lang string, source string, term string, n long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("documents"))
    )
    term = Window.partitionBy("lang", "term")
    counted = counted.withColumns({"lang_n": F.sum("n").over(term), "documents": F.sum("documents").over(term)})
    counted = counted.where(F.col("term").isNull() | (F.col("documents") >= min_documents)).drop("documents").checkpoint()

    languages = counted.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = counted.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = sources.withColumns({"number": number, "unused": _share(F.lit(0), "total")}).checkpoint()
    shares = counted.where("term IS NOT NULL").join(sources, ["lang", "source"])
    shares = shares.select("lang", "source", "number", "term", _share(F.col("n"), "total").alias("p"), _share(F.col("lang_n"), "lang_total").alias("q"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return _distances(shares, sources).select("*", ranked).union(terms.select("*", ranked).where(F.col("rank") <= top))


def _share(n: Column, total: str) -> Column:
    """The smoothed share of a term with ``n`` occurrences, exact; null without any terms."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    below = F.nullif(F.col(total) + SMOOTHING * F.col("terms"), F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """All pairs of sources of a language with their summed difference of shares."""
    unused = sources.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "unused"))), lambda s: s["unused"]).alias("unused"))
    used = shares.groupBy("lang", "term").agg(F.collect_list("number").alias("number"), F.collect_list("p").alias("p"))
    parts = used.join(unused, "lang").select("lang", "number", "p", "unused").mapInArrow(_add_differences, "lang string, number int, other int, value long")
    sums = parts.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = sources.select("lang", "source", "number").join(others, "lang").where("number <> other")
    value = F.coalesce("value", F.lit(0)).cast("long").alias("value")
    return pairs.join(sums, ["lang", "number", "other"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value)


def _add_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of differences between all sources over the terms of a task; a row of a batch is a term."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs):
            rows = np.flatnonzero(langs == lang)
            for at in range(0, len(rows), _ROWS):
                part = batch.take(pa.array(rows[at : at + _ROWS]))
                unused = np.array(part["unused"][0].as_py())
                shares = np.tile(unused, (len(part), 1))
                term = np.repeat(np.arange(len(part)), part["number"].value_lengths().to_numpy())
                shares[term, part["number"].flatten().to_numpy()] = part["p"].flatten().to_numpy()
                total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
                for i in range(len(unused)):
                    total[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
    for lang, total in sums.items():
        one, other = np.indices(total.shape).reshape(2, -1)
        arrays = [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array(total.reshape(-1))]
        yield pa.RecordBatch.from_arrays(arrays, ["lang", "number", "other", "value"])
