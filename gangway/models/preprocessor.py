"""Fitted preprocessor that applies mean imputation and category encoding as SQL expressions."""

import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_scorable
from gangway.functions.values import (
    as_category,
    finite_or_null,
    finite_mean,
    literal_array,
)
from gangway.models.layout import FeatureLayout, one_hot
from gangway.operators.categories import count_categories
from gangway.roles import Roles
from gangway.session import collect_bounded, limit, run_concurrently

SLOT_SCHEMA = "slot int, source_column string, category string, fill_value double"


class FeatureSlot(NamedTuple):
    slot: int
    source_column: str
    category: str | None
    fill_value: float | None


@dataclass(frozen=True)
class Preprocessor:
    """Fitted labels for categorical columns (most frequent first) and means for numeric columns."""

    roles: Roles
    labels: dict[str, list[str]]
    means: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, roles: Roles) -> "Preprocessor":
        """Fit on all rows, regardless of target. Category frequency ties are broken by code point."""
        return cls.fit_per_group(df, roles, F.lit(0), [0])[0]

    @classmethod
    def fit_per_group(
        cls, df: DataFrame, roles: Roles, group_col: Column, group_ids: Sequence[int]
    ) -> dict[int, "Preprocessor"]:
        """Fit a preprocessor for each of a small number of groups, scanning each column once."""
        grouped = df.withColumn("fit_group", group_col)
        labels, means = run_concurrently(
            df.sparkSession,
            [
                partial(
                    _fit_category_labels, grouped, roles.categorical, len(group_ids)
                ),
                partial(_compute_means, grouped, roles.numeric),
            ],
        )
        return {
            group_id: cls(
                roles,
                {column: labels[group_id, column] for column in roles.categorical},
                {column: means[group_id, column] for column in roles.numeric},
            )
            for group_id in group_ids
        }

    @property
    def layout(self) -> FeatureLayout:
        label_counts = tuple(
            len(self.labels[column]) for column in self.roles.categorical
        )
        return FeatureLayout(
            label_counts, len(self.roles.numeric) + len(self.roles.derived)
        )

    def slots(self) -> list[FeatureSlot]:
        """Return metadata for each position in the feature vector."""
        roles = self.roles
        metadata = [
            *(
                (name, label, None)
                for name in roles.categorical
                for label in self.labels[name]
            ),
            *((name, None, self.means[name]) for name in roles.numeric),
            *((name, None, None) for name in roles.derived),
        ]
        return [
            FeatureSlot(position, *fields) for position, fields in enumerate(metadata)
        ]

    def index(self, column: str) -> Column:
        """Return the value's label index, or the label count for a null or unknown value.

        Spark map lookups are linear scans, so labels are hashed into about one small map per label.
        """
        labels = self.labels[column]
        value = as_category(column)
        buckets = [{} for _ in range(len(labels) + 1)]
        for position, label in enumerate(labels):
            buckets[zlib.crc32(label.encode()) % len(buckets)][label] = position
        bucket_idx = (F.crc32(value.cast("binary")) % len(buckets)).cast("int")
        position = literal_array(buckets, "map<string, int>")[bucket_idx][value]
        return F.coalesce(position, F.lit(len(labels)))

    def is_unknown(self, column: str) -> Column:
        """Return whether the value is null or unseen, and therefore encoded as all zeros."""
        return self.index(column) == len(self.labels[column])

    def one_hot(self, column: str) -> Column:
        return one_hot(self.index(column), len(self.labels[column]))

    def imputed(self, column: str) -> Column:
        """Replace null, NaN and infinite values with the training mean."""
        return F.coalesce(finite_or_null(column), F.lit(self.means[column]))

    def codes(self) -> list[Column]:
        """Return the compact feature encoding: category indices, then numeric values."""
        return [
            *map(self.index, self.roles.categorical),
            *map(self.imputed, self.roles.numeric),
            *(F.expr(sql).cast("double") for sql in self.roles.derived.values()),
        ]

    def features(self) -> Column:
        """Return the dense feature vector, or null if the row is missing a required value."""
        return F.when(is_scorable(self.roles), self.layout.vector(self.codes()))


def _fit_category_labels(
    grouped: DataFrame, columns: Sequence[str], group_count: int
) -> dict[tuple[int, str], list[str]]:
    labels = defaultdict(list)
    if columns:
        counts_df = count_categories(grouped, columns, by=["fit_group"]).filter(
            "category IS NOT NULL"
        )
        conf_key = "spark.gangway.maxLabels"
        counts = collect_bounded(
            counts_df, limit(conf_key) * group_count, f"labels; see {conf_key}"
        )
        sort_keys = [("row_count", "descending"), ("category", "ascending")]
        for row in counts.sort_by(sort_keys).to_pylist():
            labels[row["fit_group"], row["feature"]].append(row["category"])
    return labels


def _compute_means(
    grouped: DataFrame, columns: Sequence[str]
) -> dict[tuple[int, str], float]:
    means = defaultdict(float)
    if columns:
        means_df = grouped.groupBy("fit_group").agg(*map(finite_mean, columns))
        for group_id, *values in means_df.collect():
            means.update(
                {(group_id, column): mean for column, mean in zip(columns, values)}
            )
    return means
