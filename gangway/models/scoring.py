"""Model scoring as column expressions for batch and streaming, with no shuffles or joins.

Linear models use plain SQL. Trees are traversed with numpy over Arrow batches, which is faster than
nested CASE expressions: those exceed whole-stage codegen limits for even a small ensemble.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_scorable
from gangway.functions.values import literal_array
from gangway.models.classifier import Classifier, check_model_size
from gangway.models.grids import LOGISTIC_REGRESSION
from gangway.models.layout import FeatureLayout
from gangway.models.preprocessor import Preprocessor
from gangway.operators.metrics import DECISION_THRESHOLD

ClassifierGroup = tuple[FeatureLayout, Sequence[Classifier]]


@dataclass(frozen=True, eq=False)
class Model:
    """A classifier, the preprocessor it was trained with, and its registry metadata."""

    preprocessor: Preprocessor
    classifier: Classifier
    version: int | None = None
    registered_at: datetime | None = None

    def probability(self) -> Column:
        """Return the probability of label 1, or null if the row is missing a required value."""
        layout = self.preprocessor.layout
        codes = self.preprocessor.codes()
        if _is_linear(self.classifier):
            value = linear_probability(F.lit(0), [self.classifier], layout, codes)
        else:
            value = classifier_group_probabilities(
                F.lit(0), codes, {0: (layout, [self.classifier])}
            )[0]
        return F.when(is_scorable(self.preprocessor.roles), value)


def prediction(probability_col: str) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (F.col(probability_col) > DECISION_THRESHOLD).cast("int")


def score(df: DataFrame, model: Model, only: Column | None = None) -> DataFrame:
    """Add `probability`, `prediction` and `prediction_label` columns.

    They are null for rows that cannot be scored or do not satisfy the `only` predicate.
    """
    probability = (
        model.probability() if only is None else F.when(only, model.probability())
    )
    class_names = literal_array(model.preprocessor.roles.class_names, "string")
    return (
        df.withColumn("probability", probability)
        .withColumn("prediction", prediction("probability"))
        .withColumn("prediction_label", class_names[F.col("prediction")])
    )


def routed_probability(route: Column, models: Mapping[int, Model]) -> Column:
    """Return each row's probability from the model keyed by `route`, or null if none matches.

    The models must share the same column roles but may otherwise differ.
    """
    tree_models = {
        key: model for key, model in models.items() if not _is_linear(model.classifier)
    }
    cases = [
        F.when(route == key, models[key].probability())
        for key in models.keys() - tree_models
    ]
    if tree_models:
        roles = next(iter(models.values())).preprocessor.roles
        codes = [
            F.coalesce(
                *(
                    F.when(route == key, code)
                    for key, code in zip(tree_models, model_codes)
                )
            )
            for model_codes in zip(
                *(model.preprocessor.codes() for model in tree_models.values())
            )
        ]
        groups = {
            key: (m.preprocessor.layout, [m.classifier])
            for key, m in tree_models.items()
        }
        use_tree_model = is_scorable(roles) & route.isin(*tree_models)
        cases.append(
            F.when(
                use_tree_model, classifier_group_probabilities(route, codes, groups)[0]
            )
        )
    return F.coalesce(*cases)


def model_version_as_of(timestamp: Column, models: Sequence[Model]) -> Column:
    """Return the latest version registered at or before `timestamp`, or null if there is none.

    Ties on registration time resolve to the highest version.
    """
    newest_first = sorted(
        models, key=lambda model: (model.registered_at, model.version)
    )[::-1]

    def version_if_registered(model):
        registered_at = F.lit(model.registered_at.isoformat()).cast("timestamp_ntz")
        return F.when(timestamp >= registered_at, model.version)

    return F.coalesce(*map(version_if_registered, newest_first)).cast("bigint")


def classifier_group_probabilities(
    route: Column, codes: Sequence[Column], groups: Mapping[int, ClassifierGroup]
) -> Column:
    """Return an array per row with one probability per classifier in the group keyed by `route`.

    All groups must contain the same number of classifiers.
    """
    classifiers = [classifier for _, group in groups.values() for classifier in group]
    # Classifiers derived from the same trees share node arrays, which are serialised only once.
    node_counts = {id(clf.trees.value): len(clf.trees.value) for clf in classifiers}
    check_model_size(
        sum(node_counts.values()) + sum(len(clf.weights) for clf in classifiers)
    )
    group_size = max(len(group) for _, group in groups.values())

    @F.arrow_udf("array<double>")
    def probabilities(routes: pa.Array, *columns: pa.Array) -> pa.Array:
        result = np.full((len(routes), group_size), np.nan)
        row_routes, *values = (
            array.fill_null(0).to_numpy() for array in (routes, *columns)
        )
        for key, (layout, group) in groups.items():
            row_idx = np.flatnonzero(row_routes == key)
            for block, features in layout.blocks(
                [column[row_idx] for column in values]
            ):
                for position, classifier in enumerate(group):
                    result[row_idx[block], position] = classifier.probabilities(
                        features
                    )
        offsets = np.arange(0, result.size + 1, group_size, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return probabilities(route, *codes)


def linear_probability(
    position: Column,
    classifiers: Sequence[Classifier],
    layout: FeatureLayout,
    codes: Sequence[Column],
) -> Column:
    """Return each row's probability from the logistic regression at `position` in `classifiers`.

    Categorical weights are looked up by index, without building a one-hot vector.
    """
    weights = np.array([classifier.weights for classifier in classifiers])
    check_model_size(weights.size)
    *cat_weights, num_weights = np.split(
        weights, np.cumsum(layout.label_counts, dtype=int), axis=1
    )
    logit = literal_array([clf.intercept for clf in classifiers], "double")[position]
    for index, column_weights in zip(codes, cat_weights):
        weights_with_unknown = np.pad(column_weights, [(0, 0), (0, 1)])
        logit += literal_array(weights_with_unknown.tolist(), "array<double>")[
            position
        ][index]
    for value, column_weights in zip(
        codes[len(cat_weights) :], num_weights.T, strict=True
    ):
        logit += literal_array(column_weights.tolist(), "double")[position] * value
    return 1 / (1 + F.exp(-logit))


def _is_linear(classifier: Classifier) -> bool:
    return classifier.family == LOGISTIC_REGRESSION and bool(classifier.weights)
