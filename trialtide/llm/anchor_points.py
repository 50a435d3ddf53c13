"""Hamming-distance similarity join on 64-bit fingerprints using the anchor-point method (Afrati et al., 2014).

Anchors are the codewords of a covering code. Each fingerprint is assigned a home anchor within the covering radius
and is replicated to every anchor within that radius plus the distance threshold. By the triangle inequality, these
include the home anchor of every near duplicate, so each anchor only has to compare its home fingerprints against
the fingerprints replicated to it.

A code over all 64 bits would need a replication factor of about 10,000. However, fingerprints within distance 3
differ by at most 1 bit in one of their halves, so each half is covered separately by a Hamming code with radius 1
and threshold 1, for a replication factor of 17.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.batches import (
    group_bounds,
    concat_ranges,
    slices_by_weight,
    rebatch_by_group,
)
from trialtide.llm.components import EDGE_SCHEMA, to_star_edges
from trialtide.llm.expressions import constant_array
from trialtide.llm.pigeonhole import split_cells
from trialtide.operators.frames import union_all
from trialtide.operators.joins import lookup_join
from trialtide.runtime import stored

HALF_BITS = 32
SYNDROME_BITS = 5
COVERING_RADIUS = 1
CELL_SIZE = 5_000
PAIRS_PER_CHUNK = 500_000


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges that connect distinct `fingerprint` values within Hamming distance `max_distance`.

    Each task emits only a spanning forest of the pairs it finds, which yields the same connected components as
    emitting every pair. Cells with more than `max_cell_size` fingerprints are split first, without losing matches.
    """
    cells_df = _split_oversized_cells(
        _assign_to_anchors(fingerprints_df, max_distance // 2),
        max_distance,
        max_cell_size,
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_forest(batch, max_distance)
            for batch in rebatch_by_group(batches, "cell")
        )

    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
    )


def anchor_masks_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, return the XOR masks of up to `radius` bits that map a half to an anchor, fewest bits first.

    The syndrome of a 32-bit half is the XOR of the positions of its set bits. Anchors are the values with syndrome 0.
    """
    masks = [[] for _ in range(1 << SYNDROME_BITS)]
    for num_flips in range(radius + 1):
        for bits in combinations(range(HALF_BITS), num_flips):
            masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return masks


def _syndrome(half: Column) -> Column:
    parity_masks = (
        reduce(or_, (1 << bit for bit in range(HALF_BITS) if bit >> row & 1))
        for row in range(SYNDROME_BITS)
    )
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * (1 << row)
        for row, mask in enumerate(parity_masks)
    )


def _assign_to_anchors(fingerprints_df: DataFrame, threshold: int) -> DataFrame:
    """Return one row per fingerprint, half and anchor. The `cell` key encodes the half and the anchor."""
    halves_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(F.lit(0), F.lit(HALF_BITS))).alias("shift")
    )
    half = F.expr("shiftrightunsigned(fingerprint, shift)").bitwiseAND(
        (1 << HALF_BITS) - 1
    )
    masks = F.get(
        constant_array(
            anchor_masks_by_syndrome(COVERING_RADIUS + threshold), "array<bigint>"
        ),
        _syndrome(half),
    )
    other_half_offset = HALF_BITS - F.col("shift")
    return halves_df.select("*", F.posexplode(masks).alias("rank", "mask")).select(
        (F.shiftleft(half.bitwiseXOR(F.col("mask")), 8) + F.col("shift")).alias("cell"),
        "fingerprint",
        (F.col("rank") == 0).alias("home"),
        F.sequence(other_half_offset, other_half_offset + HALF_BITS - 1).alias("open"),
    )


def _split_oversized_cells(
    members_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Split cells larger than `max_cell_size` on the bits of the other half.

    Splitting stops early when so few bits remain that a cell cannot hold many distinct fingerprints.
    """
    columns = ("cell", "fingerprint", "home")
    finished_dfs = []
    remaining_bits = HALF_BITS
    while remaining_bits > max_distance:
        cell_sizes_df = members_df.groupBy("cell").agg(
            F.count("*").alias("size"), F.max("home").alias("inhabited")
        )
        oversized_df = stored(cell_sizes_df.filter(F.col("size") > max_cell_size))
        if oversized_df.isEmpty():
            break
        joined_df = lookup_join(members_df, oversized_df, ["cell"], "left")
        finished_dfs.append(joined_df.filter(F.isnull("size")).select(*columns))
        to_split_df = joined_df.filter("inhabited").select(*columns, "open")
        subcells_df = split_cells(
            to_split_df, lambda bit: F.getbit("fingerprint", bit), F.lit(max_distance)
        )
        members_df = stored(subcells_df.drop("values"))
        remaining_bits -= remaining_bits // (max_distance + 1)
    return union_all([*finished_dfs, members_df.select(*columns)])


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each `home` row with every row in its cell and return a spanning forest of the matches."""
    fingerprints = batch["fingerprint"].to_numpy()
    bounds = group_bounds(batch["cell"].to_numpy())
    home_indices = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
    cell_indices = np.searchsorted(bounds, home_indices, "right") - 1
    starts = bounds[cell_indices]
    sizes = np.diff(bounds)[cell_indices]

    node = root = np.empty(0, np.int64)
    for chunk in slices_by_weight(sizes, PAIRS_PER_CHUNK):
        left = np.repeat(fingerprints[home_indices[chunk]], sizes[chunk])
        right = fingerprints[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        node, root = to_star_edges(
            np.concatenate([node, left[is_match]]),
            np.concatenate([root, right[is_match]]),
        )
    return pa.record_batch({"node": node, "root": root})
