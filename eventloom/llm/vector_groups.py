"""Near-equal vectors with the same label: spherical k-means cells, then blocked cosine products inside them.

Centres are fitted on a bounded sample; every vector is then put into the cell
of its nearest centre. A vector close enough to the border of another cell to
have a partner behind it is also listed there as a guest, so each vector finds
all partners in its own cell and no link is missed. Large cells are cut into
blocks that meet pairwise, and only counts and one edge per linked vector leave
a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.text import local_components
from eventloom.operators.components import connected_components
from eventloom.sources.workspace import ensure_checkpoint_dir

#: Vectors that the centres are fitted on at most.
SAMPLE = 10_000
#: Vectors in a cell, about, and rows of a block at most, about.
CELL, BLOCK = 4096, 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Spherical k-means of unit vectors: directions to which the vectors are assigned by cosine."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def distances(centres: np.ndarray) -> np.ndarray:
    """Distances between all centres, never too small: rounding can only make them a little larger."""
    squares = (centres * centres).sum(1)
    return np.sqrt(np.maximum(squares[:, None] + squares - 2 * (centres @ centres.T), 0) + 1e-12)


def cells_of(vectors: np.ndarray, centres: np.ndarray, gaps: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, cells and whether it is the row's own cell: each vector's cell and those it is a guest of.

    Between two cells lies a plane. Linked vectors are at most ``reach`` apart,
    so one that is farther from the plane has no partner behind it. ``gaps`` are
    the :func:`distances` of the centres.
    """
    reach = sqrt(2 - 2 * cosine) + 1e-9
    products = vectors @ centres.T
    own = products.argmax(1)
    near = products[np.arange(len(own)), own][:, None] - products <= reach * gaps[own]
    near[np.arange(len(own)), own] = True
    rows, cells = np.nonzero(near)
    return rows, cells, own[rows] == cells


def group_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and the cosine between them
    is at least ``cosine``. ``component_id`` is the smallest id reachable over
    links, and the row of that id is ``kept``. Null labels and ids, and vectors
    that are null, empty, zero or not finite throughout, link with nothing, nor
    do vectors of different lengths. Equal vectors are compared once. Ids are
    whole numbers; other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").where(finite & F.exists("v", lambda x: x != 0))
    distinct = usable.groupBy("label", "v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    found = _compare_cells(distinct, cosine).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"), "node", "root")
    named = (
        distinct.join(links, F.col("first") == links["node"], "left")
        .drop("node")
        .join(components, F.col("first") == components["node"], "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("c"))
    )
    out = rows.alias("r").join(named.alias("n"), F.expr("r.label = n.label AND r.v = n.v AND r.id IS NOT NULL"), "left")
    component = F.coalesce("n.c", "r.id")
    return out.select(
        F.col("r.id").alias(id_column), F.coalesce("n.n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("r.id") == component).alias("kept")
    )


def _compare_cells(distinct: DataFrame, cosine: float) -> DataFrame:
    """Per vector and block: how many rows it links with there (``links``), and the smallest id it reaches there (``root``)."""
    sample = distinct.select("v").orderBy(F.xxhash64("first")).limit(SAMPLE).toArrow()["v"].to_pylist()
    cells = max(1, min(ceil(distinct.count() / CELL), len(sample) // 8))
    centres = {n: fit_centres(unit(np.array([v for v in sample if len(v) == n])), cells) for n in {len(v) for v in sample}}
    model = distinct.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = {n: distances(c) for n, c in model.value.items()}
        for batch in batches:
            lengths = np.diff(batch["v"].offsets.to_numpy())
            for n in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == n)))
                own = unit(part["v"].flatten().to_numpy().reshape(-1, n))
                row, cell, home = cells_of(own, model.value.get(int(n), own[:1] * 0), gaps.get(int(n), np.zeros((1, 1))), cosine)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(cell * 65536 + n), pa.array(home)], [*part.schema.names, "cell", "home"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    members = distinct.mapInArrow(assign, f"{kinds}, cell long, home boolean").checkpoint()
    sizes = members.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = members.join(sizes, ["label", "cell"]).withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("first"), "parts").cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    left = placed.where("home").select("*", everywhere).withColumns({"i": F.col("own"), "j": F.col("other"), "asks": F.lit(True)})
    right = placed.select("*", everywhere).withColumns({"i": F.col("other"), "j": F.col("own"), "asks": F.lit(False)})
    blocks = left.union(right).groupBy("label", "cell", "i", "j").agg(F.collect_list(F.struct("asks", "first", "copies", "v")).alias("rows"))
    return blocks.select("rows").mapInArrow(lambda batches: _multiply(batches, cosine), "node long, links long, root long")


def _multiply(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch["rows"]:
            asks, ids, copies, vectors = (rows.values.field(c) for c in ("asks", "first", "copies", "v"))
            asks, ids, copies = asks.to_numpy(zero_copy_only=False), ids.to_numpy(), copies.to_numpy()
            if not asks.any() or asks.all():
                continue
            vectors = unit(vectors.flatten().to_numpy().reshape(len(ids), -1))
            a, b = np.nonzero(vectors[asks] @ vectors[~asks].T >= cosine)
            a, b = np.flatnonzero(asks)[a], np.flatnonzero(~asks)[b]
            other = ids[a] != ids[b]
            a, b = a[other], b[other]
            if not len(a):
                continue
            nodes, number = np.unique(ids, return_inverse=True)
            links = np.bincount(number[a], copies[b], len(nodes)).astype(np.int64)
            root = local_components(len(nodes), number[a], number[b])
            told = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[told]), pa.array(links[told]), pa.array(nodes[root[told]])], ["node", "links", "root"])
