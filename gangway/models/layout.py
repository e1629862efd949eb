"""Feature vector layout and expansion from the compact encoding.

Rows are encoded as *codes*: one index per categorical column, then one double per numeric feature.
They are expanded to vector slots only where needed, so shuffle and Arrow batch sizes do not grow
with category cardinality.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BLOCK_VALUES = 4_000_000


class FeatureLayout(NamedTuple):
    """One-hot groups of the given sizes, followed by `number_count` numeric features."""

    label_counts: tuple[int, ...]
    number_count: int

    @property
    def first_number_slot(self) -> int:
        return sum(self.label_counts)

    @property
    def width(self) -> int:
        return self.first_number_slot + self.number_count

    @property
    def code_names(self) -> list[str]:
        """Column names for the codes."""
        return [f"code_{i}" for i in range(len(self.label_counts) + self.number_count)]

    def vector(self, codes: Sequence[Column]) -> Column:
        """Return the dense feature vector as an array of doubles."""
        one_hot_groups = map(one_hot, codes, self.label_counts)
        numerics = F.array(*codes[len(self.label_counts) :]).cast("array<double>")
        return F.concat(*one_hot_groups, numerics)

    def entries(self, codes: Sequence[Column]) -> Column:
        """Return one (`slot`, `value`) struct per code; `slot` is null for an unknown category."""
        offsets = accumulate(self.label_counts, initial=0)
        pairs = [
            (F.when(index < count, index + offset), F.lit(1.0))
            for index, count, offset in zip(codes, self.label_counts, offsets)
        ]
        numerics = enumerate(
            codes[len(self.label_counts) :], start=self.first_number_slot
        )
        pairs += [(F.lit(slot), value) for slot, value in numerics]
        return F.array(
            *(
                F.struct(slot.alias("slot"), value.alias("value"))
                for slot, value in pairs
            )
        )

    def blocks(
        self, codes: Sequence[np.ndarray], dtype: type = np.float64
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their size-bounded (row, slot) matrices, for use inside a task."""
        block_size = max(1, MAX_BLOCK_VALUES // max(1, self.width))
        for start in range(0, len(codes[0]), block_size):
            rows = slice(start, start + block_size)
            one_hot_groups = [
                index[rows, None] == np.arange(count)
                for index, count in zip(codes, self.label_counts)
            ]
            numerics = [
                values[rows, None] for values in codes[len(self.label_counts) :]
            ]
            yield rows, np.hstack(
                [*one_hot_groups, *numerics], dtype=dtype, casting="unsafe"
            )


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode `index` as `size` doubles; all zeros if `index` equals `size`.

    Slices a single constant array, so the expression size does not depend on cardinality.
    """
    zeros = F.array_repeat(F.lit(0.0), size)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), size + 1 - index, size)
