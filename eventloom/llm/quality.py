"""Quality filter whose limits come from the corpus: a document goes if it is far from what its own source is like.

Fixed limits fail where sources differ, as code has many symbols and chat has
short words. Here every measure of every (language, source) group is summed up
in a quantile sketch: counts of values in logarithmic buckets, each one percent
wide. Sketches merge by adding counts, in any order and with the same result,
so a hot source is counted where its rows lie, and a source with few documents
is judged by the merged sketch of its language. The limits then join back to
the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.sources.workspace import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

#: Values up to this one share the lowest bucket.
LOWEST = 1e-4
#: Each bucket ends at this many times the end of the one before.
GROWTH = 1.02


class Measure(NamedTuple):
    """A measure of a document, and the smallest spread between the quartiles of a group that its limits assume."""

    value: Column
    spread: float


def measures() -> dict[str, Measure]:
    """What is compared within a group. The spreads keep groups of very even documents from rejecting ordinary ones."""
    words = F.col("n_words")
    return {
        "word_length": Measure(F.col("word_chars") / words, 0.4),
        "symbols_per_word": Measure(F.col("n_symbols") / words, 0.1),
        "repeated_lines": Measure(F.col("n_dup_lines") / F.col("n_lines"), 0.15),
        "repeated_words": Measure(F.col("n_repeat_words") / words, 0.15),
    }


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with counts of its texts instead of the text column; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one)
    and ``n_repeat_words`` (words in runs of three that the text has twice or
    more).
    """
    others = [c for c in docs.columns if c != text_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    inner = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.select(
        *others,
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACES)).alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return cut.select(*others, *[c.cast("long").alias(name) for name, c in counts.items()])


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more: sorting puts equal windows side by side."""
    return _let(words, lambda w: _let(_sorted_windows(w), lambda windows: _let(_repeated(windows), _covered)))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sorted_windows(words: Column) -> Column:
    hashed = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, *[F.get(words, at + k) for k in range(1, WINDOW)]).alias("hash"), at.alias("at")),
    )
    return F.sort_array(hashed)


def _repeated(windows: Column) -> Column:
    """Where the windows start that have an equal one, in order."""

    def has_equal(window: Column, i: Column) -> Column:
        beside = [F.get(windows, i + step)["hash"].eqNullSafe(window["hash"]) for step in (-1, 1)]
        return beside[0] | beside[1]

    return F.sort_array(F.transform(F.filter(windows, has_equal), lambda window: window["at"]))


def _covered(starts: Column) -> Column:
    new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(new, F.lit(0), lambda total, n: total + n)


def sketch(rows: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """Quantile sketches of several values per group: ``keys``, ``measure``, ``bucket`` and ``n``, the count in it."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), _bucket(v).alias("bucket")) for name, v in values.items()]))
    return rows.select(*keys, each.alias("value")).groupBy(*keys, "value.measure", "value.bucket").agg(F.count(F.lit(1)).alias("n"))


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """The sketches of finer groups added up to those of ``keys``."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def quantiles(sketches: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """Per group and measure: ``size``, its number of values, and the quantile at each share, within one percent."""
    group = Window.partitionBy(*keys, "measure")
    below = sketches.withColumns({"upto": F.sum("n").over(group.orderBy("bucket")), "size": F.sum("n").over(group)})
    found = [_value(F.min(F.when(F.col("upto") >= F.col("size") * share, F.col("bucket")))).alias(name) for name, share in shares.items()]
    return below.groupBy(*keys, "measure").agg(F.max("size").alias("size"), *found)


def _bucket(value: Column) -> Column:
    return F.when(value > LOWEST, F.ceil(F.log(value / LOWEST) / math.log(GROWTH))).otherwise(F.lit(0)).cast("int")


def _value(bucket: Column) -> Column:
    middle = 2 * LOWEST / (1 + GROWTH)
    return F.when(bucket > 0, F.pow(F.lit(GROWTH), bucket) * middle).otherwise(F.lit(0.0))


def filter_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated: float = 0.5,
    distance: float = 3.0,
    min_documents: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Judges every document; returns its id, the counts of :func:`text_statistics`, ``base_failed``, ``kept`` and ``outside``.

    A document fails the base check with fewer than ``min_words`` words or
    more than a share of ``max_repeated`` of them in repeated runs. Of the
    others, one is dropped if a measure lies more than ``distance`` times the
    spread between the quartiles beyond the nearer quartile of its language
    and source; ``outside`` names such measures. A source with fewer than
    ``min_documents`` of a language takes the limits of the whole language.

    Null languages and sources are groups of their own. Repeated rows are
    judged as often as they occur. An empty table gives an empty result, and
    other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = {"id": id_column, "text": text_column, "lang": lang_column, "source": source_column}
    counted = text_statistics(docs.select(*[F.col(c).alias(name) for name, c in columns.items()]))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeated)
    counted = counted.withColumn("base_failed", failed).checkpoint()  # some numbers a document, read twice

    values = {name: m.value for name, m in measures().items()}
    limits = _limits(sketch(counted.where(~F.col("base_failed")), ["lang", "source"], values), distance, min_documents)
    same = counted["lang"].eqNullSafe(limits["of_lang"]) & counted["source"].eqNullSafe(limits["of_source"])
    outside = [F.when((v < F.col("low")[name]) | (v > F.col("high")[name]), F.lit(name)) for name, v in values.items()]
    outside = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*outside)))
    statistics = [c for c in counted.columns if c not in ("id", "lang", "source")]
    return (
        counted.join(limits, same, "left")
        .select(F.col("id").alias(id_column), *statistics, outside.alias("outside"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
    )


def _limits(sketches: DataFrame, distance: float, min_documents: int) -> DataFrame:
    """Per language and source: maps ``low`` and ``high`` from each measure to its limits."""
    quartiles = {"q1": 0.25, "q3": 0.75}
    own = quantiles(sketches, ["lang", "source"], quartiles)
    whole = quantiles(merge(sketches, ["lang"]), ["lang"], quartiles)
    whole = whole.select(F.col("lang").alias("l"), F.col("measure").alias("m"), F.col("q1").alias("lang_q1"), F.col("q3").alias("lang_q3"))
    both = own.join(whole, own["lang"].eqNullSafe(whole["l"]) & (own["measure"] == whole["m"]))
    few = F.col("size") < min_documents
    q1, q3 = (F.when(few, F.col(f"lang_{q}")).otherwise(F.col(q)) for q in quartiles)
    least = F.create_map(*[F.lit(x) for name, m in measures().items() for x in (name, m.spread)])
    room = F.greatest(q3 - q1, least[F.col("measure")]) * distance
    return (
        both.select("lang", "source", "measure", (q1 - room).alias("low"), (q3 + room).alias("high"))
        .groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"))
        .agg(*[F.map_from_entries(F.collect_list(F.struct("measure", x))).alias(x) for x in ("low", "high")])
    )
