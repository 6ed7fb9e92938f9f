"""Interleaving sources so that each keeps its target weight at every point of the mix.

Each source is dealt into blocks of equal length of text. Blocks are scheduled like
the tasks of a proportionally fair (Pfair) scheduler: of a source with share w
of all slots, block k may not come before slot floor(k / w) and must come before
slot ceil((k + 1) / w), and each slot goes to the waiting block with the earliest
deadline. At any slot every source is then less than one block from its share.

The schedule runs over all blocks, so no rounding adds up. It is worked out from
the table of sources alone; a document's place follows from its source and block
number, without sorting the corpus.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The schedule has about this many blocks at most; in a larger corpus blocks are longer.
MOST_BLOCKS = 1_000_000
#: Tables of sources and blocks up to this many rows are sent to all executors; longer ones are joined by shuffling.
SMALL_TABLE = 2_000_000
#: Shares are whole numbers of about this many parts, so that slots are exact.
PARTS = 1 << 40
#: Each source is put in order in this many separate cells, so that a large one is not sorted in one task.
CELLS = 4096


def schedule(weights: list[float | None], blocks: list[int]) -> tuple[np.ndarray, int]:
    """The source of each slot in turn, by index, and the first slot at which a source that is due has no block left.

    From there on the other sources go on in proportion to their weights. A
    source without a positive weight comes when no other one is waiting.
    """
    known = [w if w and 0 < w < math.inf else 0.0 for w in weights]
    total = math.fsum(known) or 1.0
    shares = [max(1, round(w / total * PARTS)) for w in known]
    parts = sum(shares)
    order = np.empty(sum(blocks), np.int32)
    taken = [0] * len(blocks)
    later: list[tuple[int, int]] = []
    waiting = [(-(-parts // share), i) for i, share in enumerate(shares)]
    heapq.heapify(waiting)
    slot = done = 0
    full = len(order)
    while done < len(order):
        if not waiting:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            i = heapq.heappop(later)[1]
            heapq.heappush(waiting, (-(-(taken[i] + 1) * parts // shares[i]), i))
        i = heapq.heappop(waiting)[1]
        if taken[i] == blocks[i]:
            full = min(full, done)
            continue
        order[done] = i
        taken[i] += 1
        done += 1
        slot += 1
        heapq.heappush(later, (taken[i] * parts // shares[i], i))
    return order, full


def plan_sources(sizes: DataFrame, weight: Column, block_size: int) -> tuple[DataFrame, DataFrame, int]:
    """The sources with their numbers of ``blocks``, the place of every block, and the characters in a block.

    ``sizes`` has ``source`` and ``size``, one row per source. The first table
    has ``of``, the source, its ``number`` and ``blocks``; the second ``number``,
    ``mix_block``, ``mix_position`` and ``mix_balanced``.
    """
    found = sizes.select(F.col("source").alias("of"), "size", weight.cast("double").alias("weight")).orderBy("of").toArrow()
    lengths = found["size"].to_pylist()
    block_size = max(block_size, -(-sum(lengths) // MOST_BLOCKS))
    found = found.append_column("blocks", pa.array([max(1, -(-n // block_size)) for n in lengths], pa.int64()))
    order, full = schedule(found["weight"].to_pylist(), found["blocks"].to_pylist())
    position = np.argsort(order, kind="stable")
    number = order[position]
    first = np.searchsorted(number, np.arange(len(found)))
    plan = pa.table({"number": number, "mix_block": np.arange(len(order)) - first[number], "mix_position": position, "mix_balanced": position < full})
    sources = found.select(["of", "blocks"]).append_column("number", pa.array(np.arange(len(found), dtype=np.int32)))
    return *(_small(sizes.sparkSession.createDataFrame(table), len(table)) for table in (sources, plan)), block_size


def _small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= SMALL_TABLE else table


def mix_sources(
    docs: DataFrame, weight: Column, block_size: int = 100_000,
    source_column: str = "source", id_column: str = "doc_id", text_column: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """Gives every row of ``docs`` its place in the mix.

    ``weight`` is the target weight of a source, an expression over its name
    ``source`` and its ``size`` in characters; weights need not add up to 1.
    Returns the columns ``keep`` (default: id and source) with ``mix_block``,
    the block within the source, ``mix_position``, the slot of the block, and
    ``mix_balanced``, true while every source still has blocks. After that the
    sources that are left go on by their weights. Nothing is dropped or repeated.

    A null source is a source of its own; a null text has size zero. Documents
    stand in the order of a hash and are cut into blocks by the running sum of
    their lengths, so the first k blocks of a source hold k times ``block_size``
    characters, give or take one document. Blocks are longer than that where there
    would be more than ``MOST_BLOCKS`` of them. A document longer than a block leaves
    the next ones empty. Columns of ``docs`` named like a result column are replaced.
    """
    keep = keep or [id_column, source_column]
    keep = [c for c in keep if c not in ("mix_block", "mix_position", "mix_balanced")]
    source, deal = F.col(source_column).alias("source"), F.xxhash64(id_column, text_column)
    size = F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("size")
    rows = docs.select(F.struct(*keep).alias("kept"), source, deal.alias("deal"), F.pmod(deal, F.lit(CELLS)).alias("cell"), size)
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    sources, plan, block_size = plan_sources(cells.groupBy("source").agg(F.sum("size").alias("size")), weight, block_size)

    before = F.sum("size").over(Window.partitionBy("source").orderBy("cell")) - F.col("size")
    starts = cells.select(F.col("source").alias("from"), F.col("cell").alias("part"), before.alias("start"))
    starts = starts.join(sources, F.col("from").eqNullSafe(F.col("of")))
    in_cell = Window.partitionBy("source", "cell").orderBy("deal", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("within", F.sum("size").over(in_cell) - F.col("size"))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("cell") == F.col("part")))
    block = F.floor((F.col("start") + F.col("within")) / block_size)
    placed = placed.withColumn("mix_block", F.least(block, F.col("blocks") - 1))
    return placed.join(plan, ["number", "mix_block"]).select("kept.*", "mix_block", "mix_position", "mix_balanced")
