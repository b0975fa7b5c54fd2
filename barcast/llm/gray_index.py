"""Hamming-distance similarity join on 64-bit codes, using a Gray-ordered hierarchical index.

Codes that are adjacent in Gray order share many bits (Tang et al., EDBT 2015). Each node of a tree
over the sorted codes stores the bits common to all its descendants as two masks, ``ones`` and
``zeros``. The number of conflicting bits between two nodes is a lower bound on the distance between
their codes. The bound never decreases with depth, so node pairs above the threshold are pruned.

The upper levels of the tree are DataFrames traversed with joins. The lower levels are built inside
tasks from segments whose size is bounded regardless of skew. With ``2**p`` segments of uniformly
distributed codes, each segment is compared with on the order of ``p**distance`` others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    floor,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from barcast.llm.components import union_sets
from barcast.sources.scratch import materialize

SEGMENT_CODES = 16_384

_FANOUT_BITS = 4
_PAIRS_PER_BATCH = 1 << 14
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def gray_rank(code: Column) -> Column:
    """Return the index of a code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def find_spanning_edges(
    codes: DataFrame, max_distance: int, segment_size: int = SEGMENT_CODES
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the graph of ``code`` pairs within ``max_distance`` bits.

    Each segment pair emits a spanning forest, which preserves the connected components without
    materializing every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"the distance must be from 0 to 63 bits, not {max_distance}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segments in batch["segments"]:
                arrays = [
                    segment.values.to_numpy().view(np.uint64) for segment in segments
                ]
                yield _build_spanning_forest(arrays, max_distance)

    segments, n_bits = _build_segments(codes, segment_size)
    pairs = _find_candidate_segment_pairs(segments, n_bits, max_distance)
    probe_segments = segments.select(
        col("node").alias("from"), col("codes").alias("visitors")
    )
    candidate_codes = F.filter(
        "visitors",
        lambda code: _min_hamming_distance(_bit_pattern(code), col("b"))
        <= max_distance,
    )
    probes = pairs.join(probe_segments, col("a.node") == col("from")).select(
        "b.node", when(col("from") != col("b.node"), candidate_codes).alias("visitors")
    )
    joined = probes.join(segments, "node").select(
        array_compact(array("codes", "visitors"))
    )
    return joined.toDF("segments").mapInArrow(find_edges, "a long, b long")


def _bit_pattern(code: Column) -> Column:
    return struct(code.alias("ones"), bitwise_not(code).alias("zeros"))


def _common_bit_pattern() -> list[Column]:
    return [bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")]


def _min_hamming_distance(a: Column, b: Column) -> Column:
    return bit_count(
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )


def _build_segments(codes: DataFrame, segment_size: int) -> tuple[DataFrame, int]:
    """Return materialized segments of distinct codes in Gray order, and their ID width in bits."""
    ranked = codes.select("code").distinct().withColumn("rank", gray_rank(col("code")))
    position = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    partitioned = (
        ranked.repartitionByRange("rank")
        .sortWithinPartitions("rank")
        .withColumns(
            {"task": spark_partition_id(), "run": floor(position / segment_size)}
        )
        .withColumns({"ones": col("code"), "zeros": bitwise_not("code")})
    )
    sorted_codes = sort_array(collect_list(struct("rank", "code")))["code"].alias(
        "codes"
    )
    segments = materialize(
        partitioned.groupBy("task", "run").agg(*_common_bit_pattern(), sorted_codes)
    )

    max_ids = segments.agg(F.max("task"), F.max("run")).first()
    task_bits, run_bits = ((max_id or 0).bit_length() for max_id in max_ids)
    node_id = shiftleft(col("task").cast("long"), run_bits) + col("run")
    return (
        segments.select(node_id.alias("node"), "ones", "zeros", "codes"),
        task_bits + run_bits,
    )


def _find_candidate_segment_pairs(
    segments: DataFrame, n_bits: int, max_distance: int
) -> DataFrame:
    """Traverse the tree to find segment pairs ``a <= b`` whose bit patterns allow a match."""
    root = struct(col("id").alias("node"))
    pairs = segments.sparkSession.range(1, numPartitions=1).select(
        root.alias("a"), root.alias("b")
    )
    for shift in reversed(range(0, max(n_bits, 1), _FANOUT_BITS)):
        nodes = segments.groupBy(shiftright("node", shift).alias("node")).agg(
            *_common_bit_pattern()
        )
        children = nodes.select(shiftright("node", _FANOUT_BITS), struct("*"))
        pairs = (
            pairs.select(col("a.node").alias("above_a"), col("b.node").alias("above_b"))
            .join(children.toDF("above_a", "a"), "above_a")
            .join(children.toDF("above_b", "b"), "above_b")
            .filter(col("a.node") <= col("b.node"))
            .filter(_min_hamming_distance(col("a"), col("b")) <= max_distance)
        )
    return pairs.select("a", "b")


def _build_spanning_forest(
    segments: list[np.ndarray], max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of the matching code pairs within one segment or between two."""
    width = 1 << (max(map(len, segments)) - 1).bit_length()
    # Padding leaves set all bits in both masks, so they are neutral under AND and match no code.
    ones, zeros = np.full((2, len(segments), width), ~np.uint64(0))
    for i, segment in enumerate(segments):
        ones[i, : len(segment)], zeros[i, : len(segment)] = segment, ~segment

    levels = [(ones.ravel(), zeros.ravel())]
    while len(levels[-1][0]) > len(segments):
        levels.append(tuple(bits[0::2] & bits[1::2] for bits in levels[-1]))
    roots = np.arange(ones.size)
    for left, right in _iter_candidate_leaf_pairs(levels, max_distance):
        union_sets(roots, left, right)

    codes = ones.ravel().view(np.int64)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": codes[roots[non_roots]], "b": codes[non_roots]})


def _iter_candidate_leaf_pairs(
    levels: list[tuple], max_distance: int
) -> Iterator[tuple]:
    """Yield matching leaf pairs in bounded batches, depth-first from the first and last roots."""
    stack = [(len(levels) - 1, np.array([0]), np.array([len(levels[-1][0]) - 1]))]
    while stack:
        level, left, right = stack.pop()
        ones, zeros = levels[level]
        min_distances = np.bitwise_count(
            ones[left] & zeros[right] | zeros[left] & ones[right]
        )
        candidates = np.flatnonzero((min_distances <= max_distance) & (left <= right))
        if level == 0:
            yield left[candidates], right[candidates]
            continue
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH]
            a, b = 2 * left[batch], 2 * right[batch]
            stack.append(
                (level - 1, np.r_[a, a, a + 1, a + 1], np.r_[b, b + 1, b, b + 1])
            )
