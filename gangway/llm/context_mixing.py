"""Bit-level context-mixing language model based on the PAQ compressors (Mahoney, 2005).

Each bit is predicted once per context order, from the preceding bits of its byte and the last few
bytes. Each predictor uses exact context counts over the whole training corpus. A logistic mixer
combines their log odds with weights gated by the bit position and the class of the previous byte,
and an adaptive probability map (APM) then corrects the sum based on its magnitude. The mixer and
APM learn online, bit by bit: first from all training texts, then further within each scored text.

The counts grow with the corpus, so they stay in a DataFrame. A bounded set of the most frequent
contexts (the head) is broadcast to tasks. The remaining contexts are sharded: each block of texts
sends one batched lookup request per shard, and the resulting log odds are joined back to the block.

Texts are normalized to whitespace-separated words with ASCII letters lowercased, followed by an
end-of-text marker. The probabilities of each bit's two values sum to 1, so scores are true
probabilities of the normalized text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gangway.functions.draws import top_bits
from gangway.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    flatten_list_array,
    offsets_to_row_indices,
    concat_ranges,
    find_run_starts,
    to_struct_array,
)
from gangway.llm.frames import stored
from gangway.llm.text import (
    SPACE,
    as_text,
    iter_chunk_slices,
    drop_bytes,
    sliding_uint64,
    is_whitespace,
    decode_utf8,
    encode_utf8,
)
from gangway.session import get_shuffle_partitions
from gangway.sources.files import temporary_folder

# Maximum number of (context, next byte) pairs broadcast to tasks, at 24 bytes each.
MAX_COMMON_PAIRS = 2**20

_END_OF_TEXT = "\n"
_SCORE_SCHEMA = (
    "n_bytes bigint, bits double, bits_per_byte double, log10_probability double"
)

# The mixer resets to its trained state for each segment, so long texts can be mixed in parallel.
_SEGMENT_BYTES = 1024
_TRAINING_STEPS = 12

# Tile sizes for mixing rows and looking up n-grams, chosen so a step's arrays fit in per-core cache.
_TILE_ROWS, _TILE_GRAMS = 1600, 2**14

# Mixer parameters are summed in fixed point at this resolution, so the sum is order-independent.
_WEIGHT_UNIT = 2.0**-20

_PRIOR_COUNT = 0.4
_STEPS_PER_NAT = 8
_MIXER_RATE, _MAP_RATE = 0.004, 0.01
_MAP_BUCKETS = 8
_ZERO, _ONE, _MIXER_STEP, _MAP_STEP = (
    np.array(value, np.float32)
    for value in (0, 1, _MIXER_RATE / _STEPS_PER_NAT**2, _MAP_RATE)
)
_BLOCK_BYTES = 4 * 2**20
_BUFFERED_GRAMS = 2**20
_LOW_BYTE_MASK = np.uint64(255)

# Sizing of the hash table that caches all orders' log odds for the head's most frequent n-grams.
_READY_GRAMS, _SLOT_BITS = 2**19, 21

# Codes of cached n-grams fit in `_SLOT_BITS`. None equals this sentinel, as there is no fourth gate.
_CACHE_MISS = 2**_SLOT_BITS - 1

# Approximate per-shard limits on the number of pairs and their total occurrences in training.
_SHARD_PAIRS, _SHARD_OCCURRENCES = 2**19, 2**22
_SHARD_PRIME = 1_000_000_007
_LOOKUP_KEY_DTYPE = np.dtype([("pair", "<u8"), ("order", "u1")])

# Number of inverse probabilities multiplied before taking one logarithm; far too few to overflow.
_STEPS_PER_CHUNK = 16

# Gate index by previous byte: 0 after a word boundary, 1 after a letter, 2 after anything else.
_GATES = np.array(
    [1 if byte > 127 or chr(byte).isalpha() else 2 for byte in range(256)]
)
_GATES[[SPACE, ord(_END_OF_TEXT)]] = 0
_GATE_BITS = 2


@dataclass(frozen=True)
class ContextOrders:
    """The context length of each predictor in bytes, at most 7.

    An n-gram is packed into an integer with the current byte highest and the preceding bytes below
    it. A pair holds the context in its high bytes and the next byte in its low byte; a context key
    holds the order in the low byte instead. Keys are not hashed, so contexts never share counts.
    """

    orders: tuple[int, ...] = (1, 3, 4, 5)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram for every byte of the normalized texts, and the per-text offsets."""
        data, offsets = encode_utf8(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
        is_space = is_whitespace(data)
        normalized = np.maximum(data, is_space.view(np.uint8) * np.uint8(SPACE))
        words = decode_utf8(
            *drop_bytes(normalized, offsets, is_space & np.roll(is_space, 1))
        )
        data, offsets = encode_utf8(words, before=7 * _END_OF_TEXT, after=_END_OF_TEXT)
        is_modelled = np.ones(len(data), bool)
        is_modelled[concat_ranges(offsets[1:] - 7, np.full(len(texts), 7))] = False
        unused_bits = np.uint64(8 * (7 - max(self.orders)))
        grams = sliding_uint64(data)[is_modelled]
        grams &= ~np.uint64(0) << unused_bits
        return grams, offsets - 7 * np.arange(len(offsets))

    def pairs(self, grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each order with its (context, next byte) pair for every n-gram."""
        full_pairs = _grams_to_pairs(grams)
        for order in self.orders:
            yield order, _truncate_to_order(full_pairs, order)


class _Segments(NamedTuple):
    """Text segments, defined by their `starts` and `lengths` in the end-padded `codes` array.

    Each byte's code packs a row index into `evidence` above the `_GATE_BITS` of its gate. That row
    holds the predictors' log odds for the observed bits.
    """

    evidence: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class _GateChains:
    """A tile of segments split into per-gate chains, which share no weights and train independently.

    `rows` is a flattened grid of evidence row indices with `width` columns. Each chain runs down a
    column, and `tops` holds the first grid row of each of the chain `tiles`. `cells` holds the
    segments' grid positions at each step.
    """

    def __init__(self, segments: _Segments, tile: np.ndarray, n_gates: int):
        starts = segments.starts[tile]
        lengths = segments.lengths[tile]
        n_segments = len(tile)
        # Transpose a few rows at a time and avoid a power-of-two stride to stay in the CPU cache.
        windows = sliding_window_view(segments.codes, lengths[0] + 1)
        codes = np.empty((lengths[0] + 1, n_segments), np.int32)
        for start in range(0, n_segments, 64):
            codes[:, start : start + 64] = windows[starts[start : start + 64]].T
        chain_ids = codes & 2**_GATE_BITS - 1
        chain_ids *= n_segments
        chain_ids += np.arange(n_segments, dtype=np.int32)
        codes >>= _GATE_BITS
        steps = [
            ids[:n_active]
            for ids, n_active in zip(chain_ids, _count_active_rows(lengths))
        ]

        self.lengths = np.bincount(
            np.concatenate(steps), minlength=n_gates * n_segments
        )
        self.tiles = _tile_by_length(self.lengths)
        self.width = len(self.tiles[0])
        self.tops = lengths_to_offsets([self.lengths[ids[0]] for ids in self.tiles])
        next_cells = np.empty(n_gates * n_segments, np.intp)
        for ids, start_row in zip(self.tiles, self.tops):
            next_cells[ids] = self.width * start_row + np.arange(len(ids))
        self.rows = np.zeros(self.width * self.tops[-1], np.int32)
        self.cells = []
        for ids, rows in zip(steps, codes):
            ids = ids.astype(np.intp)
            self.cells.append(cells := next_cells.take(ids, mode="wrap"))
            self.rows[cells], next_cells[ids] = rows[: len(ids)], cells + self.width


@dataclass(frozen=True)
class Mixer:
    """Mixer `weights` by gate, order and bit position; APM `corrections` by position and bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, predictors: int) -> "Mixer":
        weights = np.full((_GATES.max() + 1, predictors, 8), 1 / predictors, np.float32)
        return cls(weights, np.zeros((8, _MAP_BUCKETS), np.float32))

    def with_values(self, values: np.ndarray) -> "Mixer":
        """Build a mixer of the same shape from a flat array of weights followed by corrections."""
        weights, corrections = np.split(values.astype(np.float32), [self.weights.size])
        return Mixer(weights.reshape(self.weights.shape), corrections.reshape(8, -1))

    def bits(self, segments: _Segments) -> np.ndarray:
        """Return the log loss of each segment in bits."""
        losses = np.empty(len(segments.lengths))
        for tile in _tile_by_length(segments.lengths):
            chains = _GateChains(segments, tile, len(self.weights))
            bits = np.zeros(8 * len(tile))
            self._corrected(
                self._mixed(segments.evidence, chains)[0], chains.cells, bits
            )
            losses[tile] = bits.reshape(-1, 8).sum(1)
        return losses

    def learned(self, segments: _Segments) -> np.ndarray:
        """Train on each segment independently and return one row of final parameters for each."""

        def train_tile(tile: np.ndarray) -> np.ndarray:
            chains = _GateChains(segments, tile, len(self.weights))
            mixed, weights = self._mixed(segments.evidence, chains)
            return np.hstack([weights, self._corrected(mixed, chains.cells)])

        tiles = _tile_by_length(segments.lengths)
        return np.concatenate([train_tile(tile) for tile in tiles])[
            np.argsort(np.concatenate(tiles))
        ]

    def _mixed(
        self, evidence: np.ndarray, chains: _GateChains
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixed log odds of every grid cell and the final weights of each segment."""
        n_gates, n_orders, _ = self.weights.shape
        mixed = _allocate_aligned((len(chains.rows), 8), np.float32)
        n_segments = len(chains.lengths) // n_gates
        weights = (self.weights.swapaxes(0, 1) / _STEPS_PER_NAT).repeat(n_segments, 1)
        rows = chains.rows.reshape(-1, chains.width)
        out = mixed.reshape(-1, 8 * chains.width)
        for tile, start in zip(chains.tiles, chains.tops):
            lengths = chains.lengths[tile]
            weights[:, tile] = _update_mixer_weights(
                weights[:, tile], evidence, rows[start:], lengths, out[start:]
            )
        final_weights = weights.reshape(n_orders, n_gates, n_segments, 8).transpose(
            2, 1, 0, 3
        )
        return mixed, _STEPS_PER_NAT * final_weights.reshape(n_segments, -1)

    def _corrected(
        self,
        log_odds: np.ndarray,
        cells: list[np.ndarray],
        bits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each segment's final APM, adding the loss per bit position to `bits` if given."""
        corrections = np.tile(self.corrections.ravel(), len(cells[0]))
        max_size = 8 * len(cells[0])
        int_buffer = np.full(
            (3, max_size), _MAP_BUCKETS - 1, np.min_scalar_type(len(corrections) - 1)
        )
        int_buffer[0] = _MAP_BUCKETS * np.arange(max_size)
        f32_buffer = _allocate_aligned((5, max_size), np.float32)
        f64_buffer = _allocate_aligned((2, max_size), np.float64)
        flags = np.empty((2, max_size), bool)
        for chunk in _chunk_steps(cells):
            size = 8 * len(chunk[0])
            mixed, error_sign, correction, scratch, inverse_prob = f32_buffer[:, :size]
            bucket_offsets, last_bucket, buckets = int_buffer[:, :size]
            (is_negative, is_positive), (product, factor) = (
                flags[:, :size],
                f64_buffer[:, :size],
            )
            sign = is_negative.view(np.int8)
            other_sign = is_positive.view(np.int8)
            positions = factor.view(np.int64)
            by_segment = mixed.reshape(-1, 8)
            if bits is not None:
                product.fill(1)
            for step_cells, n_active in zip(chunk, map(len, chunk)):
                log_odds.take(step_cells, 0, by_segment[:n_active], "wrap")
                if 8 * n_active < size:
                    # Zero the log odds of finished segments so their corrections are not updated.
                    mixed[8 * n_active :] = 0
                buckets[...] = np.abs(mixed, scratch)
                np.minimum(buckets, last_bucket, out=buckets)
                positions[...] = np.add(buckets, bucket_offsets, buckets)
                corrections.take(positions, 0, correction, "wrap")
                # 1 where the mixer predicted the wrong bit, -1 where it predicted the observed one.
                np.less(mixed, _ZERO, is_negative)
                np.greater(mixed, _ZERO, is_positive)
                error_sign[...] = np.subtract(sign, other_sign, sign)
                np.multiply(error_sign, correction, scratch)
                scratch -= mixed
                np.add(np.exp(scratch, scratch), _ONE, inverse_prob)
                scratch /= inverse_prob
                scratch *= error_sign
                scratch *= _MAP_STEP
                corrections[positions] = np.subtract(correction, scratch, correction)
                if bits is not None:
                    factor[...] = inverse_prob
                    product[: 8 * n_active] *= factor[: 8 * n_active]
            if bits is not None:
                bits[:size] += np.log2(product, product)
        return corrections.reshape(len(cells[0]), -1)


def _update_mixer_weights(
    weights: np.ndarray,
    evidence: np.ndarray,
    rows: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
) -> np.ndarray:
    """Train on a tile of chains and return the updated `weights` by order, chain and bit position.

    `rows` holds the chains' row indices into `evidence` at each step, and their mixed log odds are
    written to `out`. The mixer is an odd function of the log odds, so their sign does not leak the
    observed bit. The bit positions of a byte share no weights and are mixed together.
    """
    n_orders, n_chains, _ = weights.shape
    state = _allocate_aligned((n_orders, 8 * n_chains), np.float32)
    scratch = _allocate_aligned((4, 8 * n_chains), np.float32)
    # NumPy computes the minimum of two arrays much faster than that of an array and a scalar.
    state[...], scratch[2], scratch[3] = weights.reshape(n_orders, -1), -20, 20
    input_buffer = _allocate_aligned((state.size,), np.float32)
    packed = _allocate_aligned((2, n_orders * n_chains), np.int64)
    for chunk in _chunk_steps(list(zip(_count_active_rows(lengths), rows, out))):
        n_chains, size = chunk[0][0], 8 * chunk[0][0]
        mixed, term, clip_min, clip_max = scratch[:, :size]
        inputs = input_buffer[: n_orders * size].reshape(n_orders, size)
        by_chain = packed[0, : n_orders * n_chains].reshape(n_chains, n_orders)
        by_order = packed[1, : n_orders * n_chains].reshape(n_orders, n_chains)
        log_odds = by_order.view(np.int8)
        first_pair, *other_pairs = weight_input_pairs = list(
            zip(state[:, :size], inputs)
        )
        for n_active, step_rows, step_out in chunk:
            # Indices never wrap; "wrap" avoids the output buffering of `take`'s default mode.
            evidence.take(step_rows[:n_chains], 0, by_chain, "wrap")
            if n_active < n_chains:
                # Zero the inputs of finished chains so their weights are not updated.
                by_chain[n_active:] = 0
            by_order[...] = by_chain.T
            inputs[...] = log_odds
            np.multiply(*first_pair, mixed)
            for weight, x in other_pairs:
                mixed += np.multiply(weight, x, term)
            clipped = np.maximum(
                np.minimum(mixed, clip_max, out=mixed), clip_min, out=step_out[:size]
            )
            np.add(np.exp(clipped, mixed), _ONE, mixed)
            error = np.divide(_MIXER_STEP, mixed, mixed)
            for weight, x in weight_input_pairs:
                weight += np.multiply(x, error, x)
    return state.reshape(weights.shape)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model. `counts` is a materialized DataFrame of `context`, `count` and `followers`.

    Each follower packs a next byte and its frequency as `256 * frequency + byte`.
    """

    contexts: ContextOrders
    counts: DataFrame
    mixer: Mixer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        contexts: ContextOrders = ContextOrders(),
        *,
        text_column: str = "text",
        common_pairs: int = MAX_COMMON_PAIRS,
    ) -> "ContextMixingModel":
        """Compute context counts and train the mixer's initial state on all rows.

        The mixer trains on leave-one-out counts, so it learns how reliable each predictor is on
        unseen text. With an empty training set, every byte costs eight bits.
        """
        texts = docs.select(as_text(text_column).alias("text"))
        counts = stored(_count_contexts(texts, contexts))
        predictors, rare = _split_by_frequency(
            counts, contexts, common_pairs, left_out=1
        )

        spark = docs.sparkSession
        mixer = Mixer.untrained(len(contexts.orders))
        texts_with_step = texts.withColumn(
            "step", F.pmod(F.xxhash64("text"), _TRAINING_STEPS)
        )
        with temporary_folder(spark, "contexts") as temp_dir, _broadcast_predictors(
            spark, predictors
        ) as predictors_bc:
            blocks, lookups = _build_blocks(
                texts_with_step, predictors_bc, rare, temp_dir, by=["step"]
            )
            lookups = stored(lookups, temp_dir, by=["step"])
            for (step,) in sorted(blocks.select("step").distinct().collect()):
                step_dfs = (
                    df.filter(F.col("step") == step) for df in (blocks, lookups)
                )
                mixer = _train_mixer(
                    mixer, predictors_bc, *step_dfs, contexts, temp_dir
                )
        return cls(contexts, counts, mixer)

    def score(
        self,
        docs: DataFrame,
        *columns: Column | str,
        text_column: str = "text",
        common_pairs: int = MAX_COMMON_PAIRS,
    ) -> DataFrame:
        """Return `columns`, then `n_bytes`, `bits`, `bits_per_byte` and `log10_probability` per row.

        The end-of-text marker counts as a byte, and is the only byte of a null or blank text. A
        text's score is independent of other rows and of `common_pairs`.
        """
        spark, mixer = docs.sparkSession, self.mixer
        predictors, rare = _split_by_frequency(self.counts, self.contexts, common_pairs)

        def score_rows(rows: pa.Table, lookup_results: _LookupResults) -> pa.Table:
            segments, text_indices, sizes = predictors_bc.value.segments(
                rows["text"].combine_chunks(), lookup_results
            )
            bits = np.bincount(text_indices, mixer.bits(segments))
            scores = {
                "n_bytes": sizes,
                "bits": bits,
                "bits_per_byte": bits / sizes,
                "log10_probability": -np.log10(2) * bits,
            }
            return pa.table({**scores, "others": rows["others"]})

        passthrough = F.struct(*columns) if columns else F.lit(0)
        texts = docs.select(
            as_text(text_column).alias("text"), passthrough.alias("others")
        )
        with temporary_folder(spark, "contexts") as temp_dir, _broadcast_predictors(
            spark, predictors
        ) as predictors_bc:
            texts_with_step = texts.withColumn("step", F.lit(0).cast("bigint"))
            blocks, lookups = _build_blocks(
                texts_with_step, predictors_bc, rare, temp_dir
            )
            schema = StructType.fromDDL(_SCORE_SCHEMA).add(blocks.schema["others"])
            scored = stored(
                _map_blocks(score_rows, blocks, lookups, self.contexts, schema)
            )
        return scored.select(*(["others.*"] if columns else []), *schema.names[:-1])


class _RareCounts(NamedTuple):
    """Counts of the contexts that are not broadcast, and the number of shards they need."""

    counts: DataFrame
    shards: int
    contexts: ContextOrders
    left_out: int


# Maps each order to the sorted pairs that a block requested and their log odds.
_LookupResults = dict[int, tuple[np.ndarray, np.ndarray]]

# N-grams and their occurrence counts.
_GramCounts = tuple[np.ndarray, np.ndarray]


class _CountTable:
    """An in-memory subset of the counts: sorted pairs, cumulative counts and log odds per order.

    `left_out` is subtracted from each observed bit's count, for leave-one-out estimates.
    """

    def __init__(self, rows: pa.Table, contexts: ContextOrders, left_out: int):
        followers, offsets = flatten_list_array(rows["followers"])
        context_keys = rows["context"].to_numpy().repeat(np.diff(offsets))
        pairs = (context_keys & ~255 | followers & 255).view(np.uint64)
        self.pairs = {}
        self.totals = {}
        self.log_odds = {}
        self.left_out = left_out
        for order in contexts.orders:
            indices = np.flatnonzero(context_keys & 255 == order)
            indices = indices[np.argsort(pairs[indices])]
            self.pairs[order], self.totals[order] = pairs[indices], lengths_to_offsets(
                followers[indices] >> 8
            )
            self.log_odds[order] = self._counted(order, self.pairs[order])

    def matching(self, order: int, pairs: np.ndarray, ignored_bits: int) -> np.ndarray:
        """Count the occurrences of each pair, ignoring the lowest `ignored_bits` of its byte."""
        keys = self.pairs[order]
        totals = self.totals[order]
        mask = np.uint64(2**ignored_bits - 1)
        ends = keys.searchsorted(pairs | mask, "right")
        return totals[ends] - totals[keys.searchsorted(pairs & ~mask)]

    def by_prefix(self, order: int, pairs: np.ndarray) -> np.ndarray:
        """Count how often each pair's context was followed by the first 0 to 8 bits of its byte."""
        prefix_counts = np.zeros((9, len(pairs)), np.int64)
        active = np.arange(len(pairs))
        for length, row in enumerate(prefix_counts):
            row[active] = counts = self.matching(order, pairs[active], 8 - length)
            active = active[counts > 0]
        return prefix_counts

    def predict(
        self, order: int, pairs: np.ndarray, *lookup_results: _LookupResults
    ) -> np.ndarray:
        """Look up log odds in this table or `lookup_results`, computing misses from the counts."""
        result = np.empty(len(pairs), np.int64)
        missing = np.arange(len(pairs))
        tables = [
            (self.pairs[order], self.log_odds[order]),
            *(lookup[order] for lookup in lookup_results),
        ]
        for keys, log_odds in tables:
            if len(keys):
                positions = keys[:-1].searchsorted(pairs)
                result[missing], is_missing = (
                    log_odds[positions],
                    keys[positions] != pairs,
                )
                pairs = pairs[is_missing]
                missing = missing[is_missing]
        result[missing] = self._counted(order, pairs)
        return result

    def _counted(self, order: int, pairs: np.ndarray) -> np.ndarray:
        """Compute the log odds of each pair's eight bits, packed into the bytes of one int64."""
        log_odds = []
        for chunk in np.array_split(pairs, 1 + len(pairs) // 2**13):
            counts = self.by_prefix(order, chunk)
            log_odds.append(
                _quantized_log_odds(
                    counts[1:] - self.left_out, counts[:-1] - counts[1:]
                ).T.ravel()
            )
        return np.concatenate(log_odds).view(np.int64)


class _Predictors:
    """Counts of the most frequent contexts, with log odds for their top `grams` cached in `ready`."""

    def __init__(self, contexts: ContextOrders, common_counts: pa.Table, left_out: int):
        self.contexts = contexts
        self.head = _CountTable(common_counts, contexts, left_out)
        max_order = max(contexts.orders)
        top_indices = np.argsort(-np.diff(self.head.totals[max_order]))[:_READY_GRAMS]
        pairs = self.head.pairs[max_order][top_indices]
        grams = pairs >> np.uint64(8) | pairs << np.uint64(56)
        # On a slot collision, cache the most frequent n-gram; the others are looked up like rare ones.
        self.grams = grams[
            np.sort(np.unique(_slots(grams, _SLOT_BITS), return_index=True)[1])
        ]
        # A shorter context is at least as frequent as a longer one, so it is also in the head.
        self.ready = self.evidence(self.grams)

    @cached_property
    def by_slot(self) -> np.ndarray:
        """Hash table whose slots pack an n-gram's remaining hash bits above its code; -1 if empty.

        The hash is bijective, so the slot and the remaining bits uniquely identify an n-gram.
        """
        tags = (_hash_grams(self.grams) << np.uint64(_SLOT_BITS)).view(np.int64)
        table = np.full(2**_SLOT_BITS, -1, np.int64)
        table[_slots(self.grams, _SLOT_BITS)] = tags | _encode_grams(self.grams)
        return table.view(np.uint64)

    def find(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the codes, the n-grams marked `_CACHE_MISS` and the text sizes for each chunk."""
        for rows in iter_chunk_slices(texts, 2**18):
            grams, offsets = self.contexts.grams(texts[rows])
            codes = np.empty(len(grams), np.int32)
            for start in range(0, len(grams), _TILE_GRAMS):
                hashes = _hash_grams(grams[start : start + _TILE_GRAMS])
                entries = self.by_slot.take(top_bits(hashes, _SLOT_BITS), mode="wrap")
                entries ^= np.left_shift(hashes, np.uint64(_SLOT_BITS), out=hashes)
                codes[start : start + _TILE_GRAMS] = np.minimum(
                    entries, _CACHE_MISS, out=entries
                )
            yield codes, grams[codes == _CACHE_MISS], np.diff(offsets)

    def lacking(self, texts: pa.Array) -> np.ndarray:
        """Return a `_LOOKUP_KEY_DTYPE` key for each distinct pair whose context is not in the head."""
        pairs = _grams_to_pairs(
            np.concatenate([misses for _, misses, _ in self.find(texts)])
        )
        lookup_keys = []
        # If a context is in the head, its shorter suffixes are too.
        for order in sorted(set(self.contexts.orders), reverse=True):
            pairs = distinct(_truncate_to_order(pairs, order))
            pairs = pairs[self.head.matching(order, pairs, 8) == 0]
            lookup_keys.append(
                np.rec.fromarrays(
                    [pairs, np.full(len(pairs), order)], _LOOKUP_KEY_DTYPE
                )
            )
        return np.concatenate(lookup_keys)

    def evidence(
        self, grams: np.ndarray, *lookup_results: _LookupResults
    ) -> np.ndarray:
        """Return the eight observed bits' log odds per n-gram and order; 0 for unseen contexts."""
        # Sort by context to improve CPU cache locality during lookups.
        sort_indices = np.argsort(grams << np.uint64(8))
        evidence = np.empty((len(grams), len(self.contexts.orders)), np.int64)
        for column, (order, pairs) in zip(
            evidence.T, self.contexts.pairs(grams[sort_indices])
        ):
            column[sort_indices] = self.head.predict(order, pairs, *lookup_results)
        return evidence

    def segments(
        self, texts: pa.Array, rest: _LookupResults
    ) -> tuple[_Segments, np.ndarray, np.ndarray]:
        """Return the text segments, each segment's text index and each text's size in bytes."""
        codes, misses, sizes = zip(*self.find(texts))
        codes = np.concatenate([*codes, np.zeros(_SEGMENT_BYTES, np.int32)])
        uncached, positions = _approx_deduplicate(np.concatenate(misses))
        codes[codes == _CACHE_MISS] = _encode_grams(uncached, len(self.grams)).take(
            positions
        )
        evidence = _allocate_aligned(
            (len(self.grams) + len(uncached), self.ready.shape[1]), np.int64
        )
        np.concatenate([self.ready, self.evidence(uncached, rest)], out=evidence)

        sizes = np.concatenate(sizes)
        offsets = lengths_to_offsets(sizes)
        segment_counts = -(-sizes // _SEGMENT_BYTES)
        text_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
        starts = offsets[text_indices] + _SEGMENT_BYTES * concat_ranges(
            0, segment_counts
        )
        return (
            _Segments(evidence, codes, starts, np.diff(starts, append=offsets[-1])),
            text_indices,
            sizes,
        )


def _tile_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Split row indices, longest row first, into evenly sized tiles of at most `_TILE_ROWS`."""
    return np.array_split(
        np.argsort(-lengths, kind="stable"), math.ceil(len(lengths) / _TILE_ROWS)
    )


def _count_active_rows(lengths: np.ndarray) -> list[int]:
    """Count the rows of a tile that still have a value at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()


def _chunk_steps(steps: list) -> Iterator[list]:
    return (
        steps[start : start + _STEPS_PER_CHUNK]
        for start in range(0, len(steps), _STEPS_PER_CHUNK)
    )


def _allocate_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized, aligned array so that short rows do not straddle cache lines."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(size + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][:size].view(dtype).reshape(shape)


def _grams_to_pairs(grams: np.ndarray) -> np.ndarray:
    return grams << np.uint64(8) | grams >> np.uint64(56)


def _truncate_to_order(pairs: np.ndarray, order: int) -> np.ndarray:
    return pairs & np.uint64(2**64 - 2 ** (64 - 8 * order) + 255)


def _hash_grams(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint64(0x9E3779B97F4A7C15)


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return top_bits(_hash_grams(grams), bits)


def _approx_deduplicate(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with most duplicates removed, and each input's index in that result.

    Each hash slot holds one n-gram. Others that collide with it keep their duplicates, which is
    cheaper than resolving the collision.
    """
    slots = _slots(grams, 20)
    positions = np.arange(len(grams), dtype=np.int32)
    hash_table = np.empty(2**20, np.int32)
    hash_table[slots] = positions
    canonical_indices = hash_table[slots]
    canonical_indices = np.where(
        grams.take(canonical_indices) == grams, canonical_indices, positions
    )
    retained_indices = np.flatnonzero(canonical_indices == positions)
    positions[retained_indices] = np.arange(len(retained_indices))
    return grams[retained_indices], positions.take(canonical_indices)


def _encode_grams(grams: np.ndarray, first_row: int = 0) -> np.ndarray:
    """Pack each n-gram's gate with its evidence row index, numbered from `first_row`."""
    rows = np.arange(first_row, first_row + len(grams))
    return rows << _GATE_BITS | _GATES[top_bits(grams, 16) & 255]


def _quantized_log_odds(
    observed_counts: np.ndarray, opposite_counts: np.ndarray
) -> np.ndarray:
    nats = np.log((observed_counts + _PRIOR_COUNT) / (opposite_counts + _PRIOR_COUNT))
    return np.rint(_STEPS_PER_NAT * nats).clip(-127, 127).astype(np.int8)


def _merge_gram_counts(partial_counts: Iterable[_GramCounts]) -> Iterator[_GramCounts]:
    """Merge partial counts in a bounded buffer. An n-gram may appear in more than one result."""

    def merge(buffer: list[_GramCounts]) -> _GramCounts:
        grams, counts = map(np.concatenate, zip(*buffer))
        sort_indices = np.argsort(grams, kind="stable")
        run_starts = find_run_starts(grams[sort_indices])
        return grams[sort_indices[run_starts]], np.add.reduceat(
            counts[sort_indices], run_starts
        )

    buffer = []
    for part in partial_counts:
        buffer.append(part)
        if sum(len(grams) for grams, _ in buffer) > 1.5 * _BUFFERED_GRAMS:
            buffer = [merge(buffer)]
            if len(buffer[0][0]) > _BUFFERED_GRAMS:
                yield buffer.pop()
    if buffer:
        yield merge(buffer)


def _count_contexts(texts: DataFrame, contexts: ContextOrders) -> DataFrame:
    """Aggregate n-gram counts into one row per context, with its `count` and `followers`.

    Most n-grams occur in every task, so they are shuffled as one row per shard, not per n-gram.
    """
    n_shards = get_shuffle_partitions(texts)

    def count_grams(chunk: pa.Array) -> _GramCounts:
        grams = contexts.grams(chunk)[0].view(np.int64)
        grams.sort()
        run_starts = find_run_starts(grams)
        return grams[run_starts], np.diff(run_starts, append=len(grams))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[0][rows]
            for batch in batches
            for rows in iter_chunk_slices(batch[0], 2**21)
        )
        for grams, counts in _merge_gram_counts(map(count_grams, chunks)):
            shard_ids, sort_indices, offsets = _group_by_shard(grams, n_shards)
            lists = [
                to_list_array(array[sort_indices], offsets) for array in (grams, counts)
            ]
            yield pa.record_batch([shard_ids, *lists], ["shard", "grams", "counts"])

    def merge_shard_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            (
                flatten_list_array(batch["grams"])[0],
                flatten_list_array(batch["counts"])[0],
            )
            for batch in batches
        )
        return (
            pa.record_batch(list(merged), ["gram", "count"])
            for merged in _merge_gram_counts(parts)
        )

    def build_context_key(order: int) -> Column:
        mask = -(2 ** (64 - 8 * order)) if order else 0
        return F.shiftleft("gram", 8).bitwiseAND(mask).bitwiseOR(order)

    total = F.sum("count").alias("count")
    packed = texts.mapInArrow(
        count_partition, "shard int, grams array<bigint>, counts array<bigint>"
    )
    grams = packed.repartitionById(n_shards, "shard").mapInArrow(
        merge_shard_counts, "gram bigint, count bigint"
    )
    pairs = grams.select(
        F.explode(F.array(*map(build_context_key, set(contexts.orders)))).alias(
            "context"
        ),
        F.shiftrightunsigned("gram", 56).alias("byte"),
        "count",
    )
    followers = F.collect_list(256 * F.col("count") + F.col("byte")).alias("followers")
    return (
        pairs.groupBy("context", "byte")
        .agg(total)
        .groupBy("context")
        .agg(total, followers)
    )


def _split_by_frequency(
    counts: DataFrame, contexts: ContextOrders, max_pairs: int, left_out: int = 0
) -> tuple[_Predictors, _RareCounts]:
    """Split whole contexts into a head of at most `max_pairs` pairs and a strictly rarer tail."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = (
        counts.groupBy(bucket).agg(F.sum(F.size("followers")), F.sum("count")).collect()
    )
    buckets, pair_counts, occurrences = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    cutoff = np.searchsorted(np.cumsum(pair_counts), max_pairs, side="right")
    is_common = bucket >= int(buckets[cutoff - 1]) if cutoff else F.lit(False)
    n_shards = max(
        counts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_counts[cutoff:].sum() / _SHARD_PAIRS),
        math.ceil(occurrences[cutoff:].sum() / _SHARD_OCCURRENCES),
    )
    common, rare = (
        counts.filter(condition).drop("count") for condition in (is_common, ~is_common)
    )
    predictors = _Predictors(contexts, common.toArrow(), left_out)
    return predictors, _RareCounts(rare, n_shards, contexts, left_out)


@contextmanager
def _broadcast_predictors(
    spark: SparkSession, predictors: _Predictors
) -> Iterator[Broadcast]:
    """Broadcast once for all jobs in a `with` block. A closure would leave a copy on disk per job."""
    predictors_bc = spark.sparkContext.broadcast(predictors)
    try:
        yield predictors_bc
    finally:
        predictors_bc.destroy()


def _train_mixer(
    mixer: Mixer,
    predictors_bc: Broadcast,
    blocks: DataFrame,
    rest: DataFrame,
    contexts: ContextOrders,
    temp_dir: str,
) -> Mixer:
    """Train the mixer on each segment and average the final parameters, weighted by length."""

    def train_rows(rows: pa.Table, lookup_results: _LookupResults) -> pa.Table:
        segments, _, _ = predictors_bc.value.segments(
            rows["text"].combine_chunks(), lookup_results
        )
        values = mixer.learned(segments)
        lengths = segments.lengths
        sums = np.append(
            lengths @ np.rint(values / _WEIGHT_UNIT).astype(np.int64), lengths.sum()
        )
        return pa.table({"position": np.arange(len(sums)), "value": sums})

    partial_sums = _map_blocks(
        train_rows, blocks, rest, contexts, "position bigint, value bigint"
    )
    totals = partial_sums.groupBy("position").agg(
        F.sum(F.col("value").cast("decimal(28, 0)"))
    )
    # Materializing the totals releases this step's shuffle data.
    *sums, total_length = (
        float(total) for _, total in sorted(stored(totals, temp_dir).collect())
    )
    return mixer.with_values(_WEIGHT_UNIT * np.array(sums) / total_length)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks of about `_BLOCK_BYTES`, each with a single `step` value."""
    buffers = defaultdict(list)
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        for step in pc.unique(chunk["step"]).to_pylist():
            buffers[step].append(chunk.filter(pc.equal(chunk["step"], step)))
            if sum(buffered.nbytes for buffered in buffers[step]) >= _BLOCK_BYTES:
                yield pa.concat_batches(buffers.pop(step))
    yield from map(pa.concat_batches, buffers.values())


def _build_blocks(
    texts: DataFrame,
    predictors_bc: Broadcast,
    rare: _RareCounts,
    temp_dir: str,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `block` ID, and each block's log odds for rare contexts.

    Lookups are deduplicated within each block. The rows of a block share a `step`, and are written
    partitioned by the `by` columns.
    """
    n_shards = rare.shards

    def add_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(_coalesce_batches(batches)):
            shard_requests = _build_shard_requests(
                predictors_bc.value.lacking(block["text"]), n_shards
            )
            # Distribute the block's requests evenly across its rows.
            row_requests = to_list_array(
                shard_requests,
                np.arange(len(block) + 1) * len(shard_requests) // len(block),
            )
            block_ids = pa.array(np.full(len(block), block_id, np.int64))
            yield block.append_column("block", block_ids).append_column(
                "wanted", row_requests
            )

    extra_fields = StructType.fromDDL(
        "block bigint, wanted array<struct<shard: int, questions: binary>>"
    )
    with_requests = texts.mapInArrow(
        add_requests, StructType([*texts.schema, *extra_fields])
    )
    block_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("block")
    blocks = stored(with_requests.withColumn("block", block_id), temp_dir, by)
    requests = blocks.select("block", "step", F.inline("wanted"))
    return blocks.drop("wanted"), _lookup_log_odds(requests, rare)


def _build_shard_requests(questions: np.ndarray, n_shards: int) -> pa.StructArray:
    """Group the lookup keys by their context's `shard` and pack each group into one binary value."""
    context_keys = (questions["pair"] & ~_LOW_BYTE_MASK | questions["order"]).view(
        np.int64
    )
    shard_ids, sort_indices, offsets = _group_by_shard(context_keys, n_shards)
    packed = [
        keys.tobytes()
        for keys in np.split(questions.take(sort_indices), offsets[:-1])[1:]
    ]
    return to_struct_array(shard=shard_ids, questions=pa.array(packed, pa.binary()))


def _group_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty shard IDs, the indices that sort keys by shard, and the group offsets."""
    shard_ids = (keys % _SHARD_PRIME % n_shards).astype(np.min_scalar_type(n_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    run_starts = find_run_starts(shard_ids[sort_indices])
    return (
        shard_ids[sort_indices[run_starts]].astype(np.int32),
        sort_indices,
        np.append(run_starts, len(keys)),
    )


def _lookup_log_odds(requests: DataFrame, rare: _RareCounts) -> DataFrame:
    """Return the requests with the `log_odds` of their lookup keys.

    Each task loads one shard's counts into memory and streams any number of requests against them.
    """

    def lookup_request(counts: _CountTable, packed: pa.BinaryScalar) -> bytes:
        keys = np.frombuffer(packed.as_py(), _LOOKUP_KEY_DTYPE)
        log_odds = np.empty(len(keys), np.int64)
        for order in counts.pairs:
            mask = keys["order"] == order
            if mask.any():
                log_odds[mask] = counts.predict(order, keys["pair"][mask])
        return log_odds.tobytes()

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_batches, counts = [], None
        for batch in batches:
            # Count rows have a null `block`, so they sort before the requests.
            request_start = batch["block"].null_count
            if counts is None:
                count_batches.append(
                    batch[:request_start].select(["context", "followers"])
                )
            if request_start < len(batch):
                counts = counts or _CountTable(
                    pa.Table.from_batches(count_batches), contexts, left_out
                )
                request_batch = batch[request_start:].select(
                    ["block", "step", "questions"]
                )
                results = pa.array(
                    [
                        lookup_request(counts, packed)
                        for packed in request_batch["questions"]
                    ]
                )
                yield request_batch.append_column("log_odds", results)

    contexts, left_out = rare.contexts, rare.left_out
    shard_id = (F.pmod("context", F.lit(_SHARD_PRIME)) % rare.shards).cast("int")
    return (
        requests.unionByName(
            rare.counts.withColumn("shard", shard_id), allowMissingColumns=True
        )
        .repartitionById(rare.shards, "shard")
        .sortWithinPartitions("block")
        .mapInArrow(
            lookup_partition,
            "block bigint, step bigint, questions binary, log_odds binary",
        )
    )


def _map_blocks(
    function: Callable[[pa.Table, _LookupResults], pa.Table],
    blocks: DataFrame,
    rest: DataFrame,
    contexts: ContextOrders,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block with its lookup results and apply `function` to size-bounded chunks."""

    def process_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
        keys = np.frombuffer(
            b"".join(lookups["questions"].to_pylist()), _LOOKUP_KEY_DTYPE
        )
        log_odds = np.frombuffer(b"".join(lookups["log_odds"].to_pylist()), np.int64)
        sort_indices = np.argsort(keys["pair"])
        lookup_results = {}
        for order in contexts.orders:
            indices = sort_indices[keys["order"][sort_indices] == order]
            lookup_results[order] = keys["pair"][indices], log_odds[indices]
        slices = iter_chunk_slices(block["text"].combine_chunks(), _BLOCK_BYTES)
        return pa.concat_tables(
            [function(block[rows], lookup_results) for rows in slices]
        )

    # Both sides derive from the same DataFrame, and Spark rejects shared columns as ambiguous.
    rest = rest.select(F.col("block").alias("asker"), "questions", "log_odds")
    return (
        blocks.groupBy("block")
        .cogroup(rest.groupBy("asker"))
        .applyInArrow(process_block, schema)
    )
