"""Gives shards new capacities and moves as few bytes as that takes.

A sharded table is a folder of files, ``shard=<i>/block=<k>``, with blocks of a
bounded size. Resharding measures the blocks, solves a minimum-cost flow from the
old shards' sizes to the new capacities (a byte that stays costs nothing), picks
whole blocks for each transfer, and rewrites only these. All other files stay
where they are.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stored import new_folder

BLOCK_BYTES, BLOCKS_PER_SHARD = 128 << 20, 128


def fewest_moves(sizes: list[int], capacities: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old shard to each new one, at the least total cost.

    ``capacities`` must hold all bytes. Without ``cost``, staying is free and any
    move costs 1 a byte. Then every shard keeps what it has room for, and only the
    surplus of the others has to find a way.
    """
    left, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new capacities are too small for the data")
    flow = np.zeros((len(left), len(room)), np.int64)
    if cost is not None:
        return _cheapest_ways(left, room, cost)
    own = np.arange(min(flow.shape))
    flow[own, own] = np.minimum(left[own], room[own])
    left, room = left - flow.sum(axis=1), room - flow.sum(axis=0)
    full, free = np.flatnonzero(left), np.flatnonzero(room)
    flow[np.ix_(full, free)] += _cheapest_ways(left[full], room[free], np.ones((len(full), len(free))))
    return flow


def _cheapest_ways(left: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The flow at the least cost, by successive shortest paths.

    Each round finds the cheapest way from a shard with bytes left to one with
    room, possibly by taking back earlier transfers.
    """
    left, room = left.copy(), room.copy()
    m, n = cost.shape
    flow = np.zeros((m, n), np.int64)
    while left.any():
        reach = np.where(left > 0, 0.0, math.inf)  # cheapest way to each old shard, then to each new one
        there = np.full(n, math.inf)
        came_from, goes_back = np.full(n, -1), np.full(m, -1)
        while True:
            ways = reach[:, None] + cost
            best = ways.argmin(axis=0)
            nearer = ways[best, np.arange(n)] < there - 1e-9
            if not nearer.any():
                break
            there[nearer], came_from[nearer] = ways[best, np.arange(n)][nearer], best[nearer]
            ways = np.where(flow > 0, there - cost, math.inf)
            best = ways.argmin(axis=1)
            nearer = ways[np.arange(m), best] < reach - 1e-9
            reach[nearer], goes_back[nearer] = ways[np.arange(m), best][nearer], best[nearer]
        end = int(np.where(room > 0, there, math.inf).argmin())
        steps, amount, j = [], room[end], end
        while True:
            i = came_from[j]
            steps.append((i, j, 1))
            if goes_back[i] < 0:
                break
            j = goes_back[i]
            steps.append((i, j, -1))
            amount = min(amount, flow[i, j])
        amount = min(amount, left[i])
        for a, b, sign in steps:
            flow[a, b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def _pick_blocks(blocks: list, flow: np.ndarray) -> dict[tuple[int, int], int]:
    """A new shard for each block: the largest blocks first, each to where most bytes are still due."""
    due = {i: [(-int(row[j]), j) for j in range(len(row)) if row[j] > 0] for i, row in enumerate(flow)}
    for heap in due.values():
        heapq.heapify(heap)
    target = {}
    for b in sorted(blocks, key=lambda b: (-b.bytes, b.shard, b.block)):
        waiting, j = heapq.heappop(due[b.shard])
        heapq.heappush(due[b.shard], (waiting + b.bytes, j))
        target[b.shard, b.block] = j
    return target


def text_size(text: str) -> Column:
    """What a row weighs: its text's UTF-8 bytes (NULL: none), and 1 for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, shard: Column, folder: str, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` into ``folder`` as blocks within the shards that ``shard`` (0, 1, ...) names, and return that table.

    Rows spread over a shard's blocks by a hash of id and text. Blocks hold up to
    about ``block_bytes``, and less in small tables, so that a shard has enough
    of them to divide. Columns named ``shard`` or ``block`` are replaced.
    """
    rows = docs.drop("shard", "block").withColumn("shard", shard.cast("int"))
    sizes = {r.shard: r.bytes for r in rows.groupBy("shard").agg(F.sum(text_size(text)).alias("bytes")).collect()}
    size = max(1, min(block_bytes, sum(sizes.values()) // (BLOCKS_PER_SHARD * max(1, len(sizes)))))
    counts = [math.ceil(sizes.get(i, 0) / size) or 1 for i in range(max(sizes, default=0) + 1)]
    blocks = F.get(F.array(*map(F.lit, counts)), F.col("shard"))
    placed = rows.withColumn("block", F.pmod(F.xxhash64(id, text), blocks).cast("int"))
    placed.repartition("shard", "block").write.partitionBy("shard", "block").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def reshard(table: DataFrame, capacities: list[float], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of a sharded ``table``, as ``write_shards`` returns it, in ``len(capacities)`` shards sized in proportion to ``capacities``.

    Adds ``shard`` and ``slot``, the row's place in its shard, gapless from 0.
    Moved blocks are written to a new folder in shared storage; the old files
    stay. An empty table gives no rows. NULL ids and texts and repeated rows are
    rows like any others, and a column ``slot`` is replaced.
    """
    spark, old = table.sparkSession, table.drop("slot")
    blocks = old.groupBy("shard", "block").agg(F.sum(text_size(text)).alias("bytes"), F.count("*").alias("rows")).collect()
    total, shards = sum(b.bytes for b in blocks), len(capacities)
    sizes = [0] * (1 + max((b.shard for b in blocks), default=0))
    for b in blocks:
        sizes[b.shard] += b.bytes
    room = [math.ceil(total * c / sum(capacities)) for c in capacities]
    target = _pick_blocks(blocks, fewest_moves(sizes, room))

    first, filled = [], [0] * shards  # each block's first slot
    for b in sorted(blocks, key=lambda b: (b.shard, b.block)):
        new = target[b.shard, b.block]
        first.append((b.shard, b.block, new, filled[new]))
        filled[new] += b.rows
    plan = F.broadcast(spark.createDataFrame(first, "shard int, block int, new_shard int, first_slot long"))

    moved = new_folder(spark, "moved-blocks")
    leaving = old.join(plan.where("shard <> new_shard"), ["shard", "block"])
    leaving.repartition("shard", "block").write.partitionBy("new_shard").parquet(moved)
    staying = old.join(plan.where("shard = new_shard"), ["shard", "block"])
    rows = staying
    if any(s != n for s, _, n, _ in first):
        rows = staying.unionByName(spark.read.schema(leaving.schema).parquet(moved))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(id, F.xxhash64(text)))
    slots = rows.withColumn("slot", F.col("first_slot") + place - 1)
    return slots.drop("shard", "block", "first_slot").withColumnRenamed("new_shard", "shard")
