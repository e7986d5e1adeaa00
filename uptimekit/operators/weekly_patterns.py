"""Machines with nearly the same weekly pattern, found by sorting random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.operators.fleet_trends import HOURS_PER_WEEK, SECONDS_PER_HOUR, week_sums
from uptimekit.session import reliable_checkpoint

MIN_SIMILARITY = 0.8
# Each order of the machines puts those with like patterns side by side in another way.
ORDERS = 16
SIGNATURE_BITS = 32
BLOCK = 1024
SEED = 11


def active_seconds(sums: list[dict]) -> np.ndarray:
    """Active seconds of each hour of the week from one machine's ``slot, weeks, rest, n``."""
    weeks, rest, n = np.zeros((3, HOURS_PER_WEEK), np.int64)
    for s in sums:
        weeks[s["slot"]], rest[s["slot"]], n[s["slot"]] = s["weeks"], s["rest"], s["n"]
    later = n[::-1].cumsum()[::-1] - n
    return (weeks.sum() + later) * SECONDS_PER_HOUR + rest


def sign_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each machine's pattern with its place in every order; equal patterns have no place of their own."""
    planes = np.random.default_rng(SEED).standard_normal((HOURS_PER_WEEK, ORDERS * SIGNATURE_BITS))
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK):
            part = batch.slice(lo, BLOCK)
            patterns = np.array([active_seconds(s) for s in part.column(1).to_pylist()])
            flat = patterns.min(axis=1) == patterns.max(axis=1)
            bits = (patterns - patterns.mean(axis=1, keepdims=True)) @ planes > 0
            places = np.packbits(bits.reshape(len(bits), ORDERS, SIGNATURE_BITS), axis=2).view(">u4")[:, :, 0].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([p.tobytes() for p in patterns], pa.binary()), pa.array([[] if f else p.tolist() for f, p in zip(flat, places)], pa.list_(pa.int64()))],
                names=["node_id", "pattern", "places"],
            )


def best_in_blocks(min_similarity: float, block: int):
    """A function that compares each block of consecutive machines and yields every machine's best partner in it."""

    def compare(nodes: np.ndarray, patterns: list[bytes]) -> pa.RecordBatch:
        v = np.frombuffer(b"".join(patterns), np.int64).reshape(len(nodes), HOURS_PER_WEEK).astype(float)
        v -= v.mean(axis=1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        similarity = v @ v.T
        np.fill_diagonal(similarity, -1)
        best = similarity.argmax(axis=1)
        value = np.minimum(similarity[np.arange(len(nodes)), best], 1)
        found = value >= min_similarity
        return pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(nodes[best[found]]), pa.array(value[found])], names=["node_id", "stand_in", "similarity"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, nodes, patterns = None, [], []
        for batch in batches:
            for this, node, pattern in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if nodes and (this != order or len(nodes) == block):
                    yield compare(np.array(nodes), patterns)
                    nodes, patterns = [], []
                order = this
                nodes.append(node)
                patterns.append(pattern)
        if nodes:
            yield compare(np.array(nodes), patterns)

    return search


def stand_in_machines(intervals: DataFrame, min_similarity: float = MIN_SIMILARITY, block: int = BLOCK) -> DataFrame:
    """For each machine, another with nearly the same active seconds in each hour of the week.

    ``node_id, stand_in, similarity``: the similarity is the correlation of
    both patterns, and null, like the stand-in, if no other machine of
    ``min_similarity`` was found. A pattern that is the same in every hour is
    like no other.

    Signs of random projections agree more often the more alike two patterns
    are. Machines are sorted by 32 such signs, in 16 orders with projections of
    their own, and compared within blocks of neighbours. So the work grows
    with the number of machines, and however many share one pattern, they are
    spread over blocks and tasks. A machine with few like it can miss them all.
    """
    sums = F.collect_list(F.struct("slot", "weeks", "rest", "n"))  # at most one per hour of the week
    machines = week_sums(intervals, "node_id").groupBy("node_id").agg(sums.alias("sums"))
    signed = reliable_checkpoint(machines.mapInArrow(sign_patterns, "node_id long, pattern binary, places array<long>"))
    placed = signed.select("node_id", "pattern", F.posexplode("places").alias("order", "place"))
    # The hash parts machines at the same place, so no range is too large for a task.
    ordering = ["order", "place", F.xxhash64("node_id", "order")]
    dealt = placed.repartitionByRange(*ordering).sortWithinPartitions(*ordering).select("order", "node_id", "pattern")
    pairs = dealt.mapInArrow(best_in_blocks(min_similarity, block), "node_id long, stand_in long, similarity double")
    best = pairs.groupBy("node_id").agg(F.max(F.struct("similarity", "stand_in")).alias("best"))
    return signed.select("node_id").join(best, "node_id", "left").select("node_id", "best.stand_in", "best.similarity")
