"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's documents. ``tables`` is the
folder of the stored tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm import decontamination, languages, mixing, packed_ids, simhash
from eventloom.llm.queries import LEAK_COVERAGE, source_weight, tokenizer
from eventloom.sources.tables import read_table
from eventloom.sources.workspace import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents in no language, such as empty ones and bare numbers; ``lang`` becomes the one found.

    Languages are learned from the labelled documents. If there are none, every text with a letter stays as it is.
    """
    names, likelihood = languages.learn_languages(docs)
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    numbered = {name: f"c{i}" for i, name in enumerate(docs.columns)}  # so that no column clashes with a result
    rows = docs.toDF(*numbered.values())
    found = languages.identify_languages(rows, names, likelihood, text_column=numbered["text"], keep=tuple(rows.columns))
    found = found.where(F.col("lang_pred") != languages.UNKNOWN).withColumn(numbered["lang"], F.col("lang_pred"))
    return found.select(*[F.col(c).alias(name) for name, c in numbered.items()])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-copies keeps the document with the smallest id, once; rows with a null id stay."""
    groups = simhash.simhash_groups(docs, shingle=3, max_bits=3)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    rows = docs.join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"), "doc_id", first.alias("nth"))
    return rows.where("nth = 1 OR doc_id IS NULL").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold at least half of a benchmark item."""
    leaks = decontamination.benchmark_overlap(docs, read_table(spark, tables, "benchmark"), LEAK_COVERAGE)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Puts the documents in the order of a mix in which every source keeps its target weight."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    placed = mixing.mix_sources(rows, source_weight(), keep=["row"])
    return placed.orderBy("mix_position", F.xxhash64("row.doc_id", "row.text")).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Writes packed token ids in the order that the documents' files have, and lists what the files hold.

    Documents that do not come from Parquet files have no such order and are written by id.
    """
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:
        order = None
    folder = run_folder(spark, "token_ids")
    files = packed_ids.write_ids(docs, folder, tokenizer("word_bpe_49k.json"), end_id=2, order=order, separator="0")
    return packed_ids.read_documents(files, folder)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", order_by_mix),
    ("token-ID output", write_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; what each returns is kept in a new folder of the run."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
