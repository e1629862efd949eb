"""Training data that is encoded once and shared across model fits."""

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_trainable
from gangway.functions.splits import FOLDS, SEED
from gangway.models.bins import MAX_BINS
from gangway.models.cells import Cells
from gangway.models.classifier import Classifier
from gangway.models.grids import Setting
from gangway.models.preprocessor import Preprocessor
from gangway.operators.splitting import assign_folds
from gangway.session import checkpoint_reliably

# Maximum concurrent fits per model family. Each fit runs short jobs with idle time between them.
PARALLEL_FITS = 20

# Classifiers keyed by (setting, held-out fold).
FittedClassifiers = dict[tuple[Setting, int | None], Classifier]


class TrainingSet:
    """Trainable `rows` with `fold_no`, `label` and the preprocessor's encoded features.

    Each fit specifies a held-out fold, or None to train on all rows. Trees split numeric features
    only at bin boundaries, with at most `max_bins` bins per feature.
    """

    def __init__(
        self,
        df: DataFrame,
        preprocessor: Preprocessor,
        folds: int = FOLDS,
        seed: int = SEED,
        max_bins: int = MAX_BINS,
    ):
        roles = preprocessor.roles
        self.spark = df.sparkSession
        self.preprocessor = preprocessor
        self.layout = preprocessor.layout
        self.folds = folds
        self.seed = seed
        self.max_bins = max_bins
        encoded_df = assign_folds(
            df.filter(is_trainable(roles)), roles.key, folds, seed
        ).select(
            "fold_no",
            F.col(roles.label).cast("double").alias("label"),
            *(
                code.alias(name)
                for code, name in zip(preprocessor.codes(), self.layout.code_names)
            ),
        )
        # Without a key, fold assignment needs a shuffle. Checkpoint to avoid repeating it per pass.
        self.rows = encoded_df if roles.key else checkpoint_reliably(encoded_df)
        self._cells: Cells | None = None
        self._counting = Lock()

    @property
    def codes(self) -> list[Column]:
        return [F.col(name) for name in self.layout.code_names]

    @property
    def cells(self) -> Cells:
        """Cell counts for tree models, computed lazily and shared by all fits. Thread-safe."""
        with self._counting:
            if self._cells is None:
                self._cells = Cells.count(
                    self.rows, self.layout, self.folds, self.max_bins
                )
            return self._cells
