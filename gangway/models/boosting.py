"""Gradient-boosted trees, fitted with MLlib on cells weighted by their row counts.

Boosting adds trees sequentially, so settings that differ only in the number of rounds share one
fit: the largest ensemble is trained and then truncated for the others.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from gangway.models.classifier import Classifier, Trees
from gangway.models.forests import MIN_GAIN
from gangway.models.grids import BOOSTED_TREES, Setting, max_param_value
from gangway.models.training_set import PARALLEL_FITS, FittedClassifiers, TrainingSet
from gangway.session import checkpoint_reliably, run_concurrently
from gangway.sources.files import temporary_folder
from gangway.sources.mllib_export import build_vector_stages
from gangway.sources.mllib_models import read_trees


def fit_boosted_trees(
    training: TrainingSet, settings: Sequence[Setting], held_out: Sequence[int | None]
) -> FittedClassifiers:
    """Fit one model per fold, depth and step size, concurrently on shared sparse vectors."""
    spark = training.spark
    cells = training.cells
    layout = training.layout
    setting_groups: dict[tuple[int, float], list[Setting]] = {}
    for setting in settings:
        setting_groups.setdefault(
            (setting["max_depth"], setting["step_size"]), []
        ).append(setting)

    # MLlib picks thresholds from a sample of maxBins squared input rows, regardless of weight.
    # This value makes the sample cover every cell; MLlib still keeps at most one bin per value.
    max_bins = max(training.max_bins, math.isqrt(2 * cells.size) + 1)

    encoded_df = cells.by_label()
    for stage in build_vector_stages(spark, layout, layout.code_names):
        encoded_df = stage.transform(encoded_df)
    # With only the vector size in the metadata, MLlib treats one-hot slots as continuous features.
    size_metadata = {"ml_attr": {"num_attrs": layout.width}}
    features = F.col("features").alias("features", metadata=size_metadata)
    # Truncate the lineage: a fit runs hundreds of jobs, and each would ship the upstream plan.
    vectors_df = checkpoint_reliably(
        encoded_df.select(features, "label", "rows", "per_fold")
    )

    def fit_group(group: list[Setting], fold: int | None) -> FittedClassifiers:
        estimator = GBTClassifier(
            maxIter=max_param_value(group, "rounds"),
            maxDepth=group[0]["max_depth"],
            stepSize=group[0]["step_size"],
            minInfoGain=MIN_GAIN,
            maxBins=max_bins,
            weightCol="weight",
            seed=training.seed,
        )
        weight = F.col("rows") - (0 if fold is None else F.col("per_fold")[fold])
        model = estimator.fit(
            vectors_df.withColumn("weight", weight).filter("weight > 0")
        )
        with temporary_folder(spark, "boosted") as temp_dir:
            model.save(f"{temp_dir}/model")
            trees = cells.unbinned(
                read_trees(spark, f"{temp_dir}/model", BOOSTED_TREES)
            )
        return {
            (setting, fold): _truncate_ensemble(trees, setting["rounds"])
            for setting in group
        }

    fit_tasks = [
        partial(fit_group, group, fold)
        for group, fold in product(setting_groups.values(), held_out)
    ]
    results = run_concurrently(spark, fit_tasks, PARALLEL_FITS)
    return {key: classifier for result in results for key, classifier in result.items()}


def _truncate_ensemble(trees: Trees, num_trees: int) -> Classifier:
    truncated = trees._replace(
        roots=trees.roots[:num_trees], weights=trees.weights[:num_trees]
    )
    return Classifier(BOOSTED_TREES, trees=truncated)
