"""Exact similarity join that finds the links between components missed by star-shaped candidates.

With shingles ordered rarest first, two similar sets must share a shingle in their prefixes (the
prefix and positional filters of Xiao et al., 2008). Shared boilerplate sorts last, so it only
produces candidates for texts that are almost entirely boilerplate. The few cross-component
candidates are compared in tiles of bounded size, which emit component links rather than set pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.llm.arrays import flatten_list_array, offsets_to_row_indices
from gangway.llm.frames import salted_join, stored, with_group_aggregates
from gangway.session import create_local_df

_LINK_SCHEMA = "node bigint, root bigint"

# Any fixed shingle order gives the same links, so counter collisions do not affect correctness.
_NUM_COUNTERS = 2**20

# Target shingles per block (a tile compares two blocks), and the minimum weight of a small set.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 2**17, 2**10


def is_similar(overlap, total_size, threshold: Fraction):
    """Check Jaccard similarity >= `threshold` with integer arithmetic, on columns or arrays."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def find_residual_links(
    sets: DataFrame, threshold: Fraction, storage_dir: str
) -> DataFrame:
    """Return enough links to connect all components that contain similar sets.

    `sets` has a unique `key`, its `shingles` and its current `component`.
    """
    sets = stored(sets, storage_dir)
    frequencies = _estimate_shingle_frequencies(sets)
    if not frequencies.any():
        return create_local_df(sets.sparkSession, [], _LINK_SCHEMA)

    postings = _select_prefix_shingles(sets, frequencies, threshold)
    postings = with_group_aggregates(
        postings, "shingle", spread_by="key", smallest=F.min("size")
    )
    is_candidate = is_similar(
        F.col("remaining"), F.col("size") + F.col("smallest"), threshold
    )
    postings = stored(
        postings.filter(is_candidate).select("shingle", "key", "component", "size"),
        storage_dir,
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    tiles = _assign_tiles(postings).join(sets, "key").drop("key")
    return tiles.groupBy("shingle", "low", "high").applyInArrow(link_tile, _LINK_SCHEMA)


def _estimate_shingle_frequencies(sets: DataFrame) -> np.ndarray:
    shingles = sets.select(F.explode("shingles").alias("shingle"))
    bucket_counts = shingles.groupBy(F.pmod("shingle", _NUM_COUNTERS)).count().toArrow()
    frequencies = np.zeros(_NUM_COUNTERS, np.float32)
    frequencies[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return frequencies


def _select_prefix_shingles(
    sets: DataFrame, frequencies: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix: the shingles that could be its first match with a similar set.

    `remaining` counts the set's shingles from that position on, an upper bound on the overlap.
    """

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = flatten_list_array(batch["shingles"])
            rows = offsets_to_row_indices(offsets)
            frequency = frequencies[shingles % _NUM_COUNTERS]
            order = np.lexsort((shingles, frequency, rows))
            sizes = np.diff(offsets)[rows]
            remaining = offsets[rows + 1] - np.arange(len(rows))
            in_prefix = is_similar(remaining, sizes + remaining, threshold) & (
                frequency[order] > 1
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[in_prefix]),
                    "component": batch["component"].take(rows[in_prefix]),
                    "shingle": shingles[order[in_prefix]],
                    "size": sizes[in_prefix],
                    "remaining": remaining[in_prefix],
                }
            )

    schema = sets.select("key", "component").schema
    for name in ("shingle", "size", "remaining"):
        schema = schema.add(name, "long")
    return sets.mapInArrow(select_prefixes, schema)


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Assign the sets that share a shingle to tiles, one per (`low`, `high`) pair of blocks.

    Sets in the heaviest component get separate blocks, which need not be compared with each other.
    Shingles that group exactly the same sets are deduplicated.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        F.sum(F.greatest("size", F.lit(_LEAST_SHINGLES))).alias("weight"),
        F.bit_xor(F.xxhash64("key")).alias("membership"),
    )
    other_blocks = F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES)
    shingle_groups = component_stats.groupBy("shingle").agg(
        F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
        F.ceil(F.max("weight") / _BLOCK_SHINGLES).alias("heaviest_blocks"),
        other_blocks.alias("other_blocks"),
        F.bit_xor("membership").alias("membership"),
    )
    shingle_groups = shingle_groups.filter("other_blocks > 0").groupBy("membership")
    shingle_groups = shingle_groups.agg(F.min(F.struct("*")).alias("meeting")).select(
        "meeting.*"
    )

    is_other = F.col("component") != F.col("heaviest")
    num_other = F.col("other_blocks")
    num_heaviest = F.col("heaviest_blocks")
    key_hash = F.xxhash64("key")
    block = F.when(is_other, F.pmod(key_hash, num_other)).otherwise(
        num_other + F.pmod(key_hash, num_heaviest)
    )
    partners = F.sequence(
        F.lit(0), F.when(is_other, num_other + num_heaviest).otherwise(num_other) - 1
    )
    assignments = salted_join(
        postings, shingle_groups, "shingle", spread_by="key"
    ).select(
        "shingle", "key", block.alias("block"), F.explode(partners).alias("partner")
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    is_centre = F.col("block") == low
    return assignments.select(
        "shingle",
        low.alias("low"),
        high.alias("high"),
        "key",
        is_centre.alias("is_centre"),
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each low-block set with the whole tile and link the components of similar sets.

    Stops early once a single component remains.
    """
    shingles, offsets = flatten_list_array(tile["shingles"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    components = tile["component"].to_numpy().copy()
    links = []
    for centre in np.flatnonzero(tile["is_centre"].to_numpy()):
        root = components[centre]
        if (components == root).all():
            break
        in_centre = np.zeros(len(unique_shingles), bool)
        in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
        overlap = np.add.reduceat(in_centre[codes], offsets[:-1], dtype=np.int64)
        is_match = is_similar(overlap, sizes + sizes[centre], threshold)
        merged = np.unique(components[is_match & (components != root)])
        links += [(component, root) for component in merged]
        components[np.isin(components, merged)] = root
    nodes, roots = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "root": roots})
