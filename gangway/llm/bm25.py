"""A BM25 inverted index with batched query evaluation using block-max WAND.

Scores are normalised by each entry's score against itself, so one threshold applies to all
entries. Blocks are contiguous ranges of entries. Block maxima first prune most blocks for a query
(Dimopoulos, Nepomnyachiy and Suel, 2013), then serve as upper bounds for WAND pivoting in the
remaining blocks. Pruning is safe: every entry at or above the threshold is returned.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
)

K1, B = 1.2, 0.75

_BLOCK_ENTRIES = 8

# Block maxima are rounded up to multiples of 1 / _QUANTIZATION_STEPS so they fit in a byte.
_QUANTIZATION_STEPS = 254
_BLOCK_MAXIMA_PER_BATCH = 2**22


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class Statistics(NamedTuple):
    """Collection statistics: entry count, mean length and document frequency of each term."""

    entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries_df: DataFrame, entry_filter: Column) -> "Statistics":
        """Aggregate all hashed `words`; collect only terms of entries matching `entry_filter`."""
        num_entries, mean_length = entries_df.agg(
            F.count("*"), F.avg(F.size("words"))
        ).first()
        entry_terms_df = entries_df.withColumn(
            "term", F.explode(F.array_distinct("words"))
        )
        term_counts_df = entry_terms_df.groupBy("term").agg(
            F.count("*").alias("holders"), F.bool_or(entry_filter).alias("wanted")
        )
        term_stats = term_counts_df.filter("wanted").toArrow()
        terms = term_stats["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        return cls(
            num_entries,
            mean_length,
            terms[order],
            term_stats["holders"].to_numpy()[order],
        )

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        doc_freqs = self.holders[np.searchsorted(self.terms, terms)]
        return np.log1p((self.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, stats: Statistics):
        """Index a subset of a collection's non-empty entries, given as hashed words.

        Scores do not depend on which other entries are in the index, but pruning works best when
        adjacent entries have similar lengths.
        """
        self.size = len(offsets) - 1
        lengths = np.diff(offsets)
        self.terms = HashIndex(hashes)
        occurrences = self.terms.find(hashes)[1].astype(
            np.int64
        ) * self.size + offsets_to_row_indices(offsets)
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        terms, entries = np.divmod(postings, self.size)

        idf = stats.rarity(self.terms.keys)[terms]
        length_norm = K1 * (1 - B + B * lengths[entries] / stats.mean_length)
        impacts = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        impacts /= np.bincount(entries, impacts)[entries]

        # Store all posting lists in one array, sorted by term and entry and ending in a sentinel.
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.impacts = np.append(impacts, 0)
        self.block_maxima = np.zeros(
            (len(self.terms), -(-self.size // _BLOCK_ENTRIES)), np.uint8
        )
        quantized_impacts = np.ceil(impacts * _QUANTIZATION_STEPS).astype(np.uint8)
        np.maximum.at(
            self.block_maxima, (terms, entries // _BLOCK_ENTRIES), quantized_impacts
        )

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return all entries scoring at least `threshold` (must be positive) for any query.

        `queries` and `terms` are parallel arrays of sorted, distinct (query id, term id) pairs.
        """
        offsets = np.append(find_run_starts(queries), len(queries))
        hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        terms_per_batch = _BLOCK_MAXIMA_PER_BATCH // self.block_maxima.shape[1]
        batch_offsets = np.append(
            find_run_starts(offsets[:-1] // terms_per_batch), len(offsets) - 1
        )
        for batch_start, batch_end in zip(batch_offsets, batch_offsets[1:]):
            starts = offsets[batch_start:batch_end]
            maxima = self.block_maxima[terms[offsets[batch_start] : offsets[batch_end]]]
            upper_bounds = np.add.reduceat(
                maxima, starts - offsets[batch_start], dtype=np.int32
            )
            query_indices, blocks = np.nonzero(
                upper_bounds >= threshold * _QUANTIZATION_STEPS
            )
            query_lengths = np.diff(offsets)[batch_start + query_indices]
            query_terms = terms[concat_ranges(starts[query_indices], query_lengths)]
            hits += self._wand(
                queries[starts[query_indices]],
                blocks,
                query_terms,
                query_lengths,
                threshold,
            )
        return Hits(*map(np.concatenate, zip(*hits)))

    def _wand(
        self,
        queries: np.ndarray,
        blocks: np.ndarray,
        terms: np.ndarray,
        query_lengths: np.ndarray,
        threshold: float,
    ) -> list[Hits]:
        """Run WAND on all candidate (query, block) pairs in lockstep, with one cursor per term."""
        search_ids = offsets_to_row_indices(lengths_to_offsets(query_lengths))
        maxima = self.block_maxima[terms, blocks[search_ids]]
        search_ids = search_ids[maxima > 0]
        terms = terms[maxima > 0]
        maxima = maxima[maxima > 0]
        block_starts = blocks * _BLOCK_ENTRIES
        block_ends = np.minimum(block_starts + _BLOCK_ENTRIES, self.size)
        targets, hits = block_starts.copy(), []
        while len(search_ids):
            cursors = np.searchsorted(
                self.postings, terms * self.size + targets[search_ids]
            )
            entries = self.postings[cursors] - terms * self.size
            in_block = entries < block_ends[search_ids]
            search_ids = search_ids[in_block]
            terms = terms[in_block]
            maxima = maxima[in_block]
            cursors = cursors[in_block]
            entries = entries[in_block]

            # The pivot is the first entry whose cumulative score upper bound meets the threshold.
            flat_indices = (
                search_ids * _BLOCK_ENTRIES + entries - block_starts[search_ids]
            )
            upper_bounds = np.bincount(
                flat_indices, maxima, len(blocks) * _BLOCK_ENTRIES
            )
            upper_bounds = upper_bounds.reshape(-1, _BLOCK_ENTRIES).cumsum(axis=1)
            has_pivot = upper_bounds[:, -1] >= threshold * _QUANTIZATION_STEPS
            pivots = block_starts + (
                upper_bounds >= threshold * _QUANTIZATION_STEPS
            ).argmax(axis=1)
            is_aligned = has_pivot & (
                pivots == block_starts + (upper_bounds > 0).argmax(axis=1)
            )

            should_score = is_aligned[search_ids] & (entries == pivots[search_ids])
            scores = np.bincount(
                search_ids[should_score],
                self.impacts[cursors[should_score]],
                len(blocks),
            )
            is_hit = scores >= threshold
            hits.append(Hits(queries[is_hit], pivots[is_hit], scores[is_hit]))

            targets = pivots + is_aligned
            is_active = has_pivot[search_ids]
            search_ids = search_ids[is_active]
            terms = terms[is_active]
            maxima = maxima[is_active]
        return hits
