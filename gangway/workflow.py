"""Orchestration of the five pipeline stages as a run that can be stopped, reconfigured and resumed.

When a stage completes, its code version, settings and input and output fingerprints are saved as
metadata in the workspace. A later run skips the stage only if that metadata still matches, so
partial, stale or modified output is never treated as complete.
"""

import hashlib
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pkgutil import resolve_name
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from gangway import stages
from gangway.functions.splits import FOLDS, SEED, TRAIN_PERCENT
from gangway.models.bins import MAX_BINS, check_bin_count
from gangway.models.grids import FULL_GRIDS, ParamGrids, expand_grids
from gangway.operators.csv_records import CsvSchema
from gangway.operators.drift import DRIFT_THRESHOLD
from gangway.roles import PASSENGER_ROLES, Roles
from gangway.session import run_concurrently
from gangway.sources.csv_files import MANIFEST_SCHEMA, infer_csv_schema, read_csv_files
from gangway.sources.files import fingerprint, read_json, write_json
from gangway.sources.model_store import load_model
from gangway.sources.run_log import RunCancelled
from gangway.workspace import Workspace

# Stages in execution order, mapped to the functions and modules that determine their output.
_STAGE_CODE = {
    "prepare_data": (
        "stages:prepare functions.csv_fields functions.splits operators.categories "
        "operators.csv_records operators.splitting"
    ),
    "preprocess": "stages:preprocess operators.categories models.preprocessor",
    "train": (
        "stages:train functions.draws functions.splits operators.metrics operators.splitting "
        "models.bins models.boosting models.cells models.forests models.histograms "
        "models.logistic models.quasi_newton models.search models.training_set"
    ),
    "evaluate": (
        "stages:evaluate operators.metrics models.classifier models.evaluation models.scoring"
    ),
    "detect_drift": "stages:check_drift operators.drift",
}
STAGE_NAMES = tuple(_STAGE_CODE)

# IDs in raw files may be missing or duplicated, so folds are assigned from the whole record.
MANIFEST_ROLES = replace(PASSENGER_ROLES, key=())


@dataclass(frozen=True)
class WorkflowConfig:
    """All settings that affect a run's results. The schema is inferred if `csv_schema` is None.

    `releases` sets a manual version per stage, for changes not reflected in its source code.
    """

    csv_schema: CsvSchema | None = MANIFEST_SCHEMA
    roles: Roles = field(default_factory=lambda: MANIFEST_ROLES)
    grids: ParamGrids = field(default_factory=lambda: FULL_GRIDS)
    train_percent: int = TRAIN_PERCENT
    folds: int = FOLDS
    seed: int = SEED
    max_bins: int = MAX_BINS
    drift_threshold: float = DRIFT_THRESHOLD
    releases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < self.train_percent < 100:
            raise ValueError("train_percent must be between 1 and 99")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        check_bin_count(self.max_bins)
        if unknown_stages := self.releases.keys() - set(STAGE_NAMES):
            raise ValueError(f"there is no stage {', '.join(sorted(unknown_stages))}")
        if not expand_grids(self.grids):
            raise ValueError("the grids hold no setting to try")

    def code_version(self, stage: str) -> str:
        """Return a hash of the stage's source code, suffixed with its release."""
        code_objects = (
            resolve_name(f"gangway.{name}") for name in _STAGE_CODE[stage].split()
        )
        digest = hashlib.sha256(
            "".join(map(inspect.getsource, code_objects)).encode()
        ).hexdigest()
        return f"{digest[:16]}+{self.releases.get(stage, '1')}"

    @classmethod
    def from_json(cls, text: str) -> "WorkflowConfig":
        """Parse a JSON object containing any subset of the config fields.

        `csv_schema` is given as a list of [header, column, type] entries.
        """
        overrides = json.loads(text)
        if overrides.get("csv_schema"):
            overrides["csv_schema"] = CsvSchema.of(*overrides["csv_schema"])
        if "roles" in overrides:
            overrides["roles"] = Roles.from_json(json.dumps(overrides["roles"]))
        return cls(**overrides)


class _Stage(NamedTuple):
    action: Callable[[], None]
    inputs: list[str]
    outputs: list[str]
    settings: list[Any]
    asks_itself: bool = False  # True if the action polls `should_stop` itself.


class Workflow:
    """Builds a model, evaluation metrics and a drift report from the CSV files under `raw_path`.

    `should_stop` is called with the stage name before each stage starts or, for `train`, between
    training steps. A stopped stage is rerun on the next run.
    """

    def __init__(
        self,
        raw_path: str,
        workspace: Workspace,
        config: WorkflowConfig | None = None,
        should_stop: Callable[[str], bool] = lambda stage: False,
    ):
        self.spark: SparkSession = workspace.spark
        self.raw_path = raw_path
        self.workspace = workspace
        self.config = config or WorkflowConfig()
        self.should_stop = should_stop

    def run(self, stage_names: Sequence[str] = STAGE_NAMES) -> dict[str, str]:
        """Run the given stages in dependency order, skipping those that are up to date.

        Returns the status of each stage: 'ran', 'skipped', 'stopped' or 'not_reached'.
        """
        statuses = dict.fromkeys(
            sorted(stage_names, key=STAGE_NAMES.index), "not_reached"
        )
        fingerprints: dict[str, str | None] = {}
        for name in statuses:
            try:
                statuses[name] = self._update(name, fingerprints)
            except RunCancelled:
                statuses[name] = "stopped"
                break
        return statuses

    def _update(self, name: str, fingerprints: dict[str, str | None]) -> str:
        stage = self._stages()[name]
        metadata_file = f"{self.workspace.folder}/stages/{name}.json"

        def update_fingerprints(paths):
            results = run_concurrently(
                self.spark, [partial(fingerprint, self.spark, p) for p in paths]
            )
            fingerprints.update(zip(paths, results))

        def build_metadata():
            return {
                "code_version": self.config.code_version(name),
                "settings": json.dumps(stage.settings, default=asdict),
                "inputs": {path: fingerprints[path] for path in stage.inputs},
                "outputs": {path: fingerprints[path] for path in stage.outputs},
            }

        update_fingerprints(
            [path for path in stage.inputs + stage.outputs if path not in fingerprints]
        )
        if read_json(self.spark, metadata_file) == build_metadata():
            return "skipped"
        if not stage.asks_itself and self.should_stop(name):
            raise RunCancelled
        stage.action()
        update_fingerprints(stage.outputs)
        write_json(self.spark, metadata_file, build_metadata())
        return "ran"

    def _stages(self) -> dict[str, _Stage]:
        workspace = self.workspace
        config = self.config
        roles = self.config.roles
        train_path = workspace.split_folder("train")
        test_path = workspace.split_folder("test")
        preprocessor_path = f"{workspace.model}/preprocessor"
        classifier_path = f"{workspace.model}/classifier"
        return {
            "prepare_data": _Stage(
                self._prepare_data,
                inputs=[self.raw_path],
                outputs=[train_path, test_path, workspace.modes_file],
                settings=[
                    config.csv_schema,
                    roles.mode_filled,
                    config.train_percent,
                    config.seed,
                ],
            ),
            "preprocess": _Stage(
                self._preprocess, [train_path], [preprocessor_path], [roles]
            ),
            "train": _Stage(
                self._train,
                inputs=[train_path, preprocessor_path],
                outputs=[classifier_path, workspace.champion_file],
                settings=[config.grids, config.folds, config.seed, config.max_bins],
                asks_itself=True,
            ),
            "evaluate": _Stage(
                self._evaluate,
                [test_path, preprocessor_path, classifier_path],
                [workspace.scores_file],
                [],
            ),
            "detect_drift": _Stage(
                self._detect_drift,
                inputs=[train_path, test_path],
                outputs=[workspace.drift_report],
                settings=[roles.numeric, roles.watched, config.drift_threshold],
            ),
        }

    def _prepare_data(self) -> None:
        config = self.config
        schema = config.csv_schema or infer_csv_schema(self.spark, self.raw_path)
        parsed_df = read_csv_files(self.spark, self.raw_path, schema)
        stages.prepare(
            parsed_df, config.roles, self.workspace, config.train_percent, config.seed
        )

    def _preprocess(self) -> None:
        stages.preprocess(
            self.workspace.read_split("train"), self.config.roles, self.workspace
        )

    def _train(self) -> None:
        workspace, config = self.workspace, self.config
        train_df = workspace.read_split("train")
        candidates = expand_grids(config.grids)
        should_stop = partial(self.should_stop, "train")
        search_result = stages.train(
            train_df,
            candidates,
            workspace,
            config.folds,
            config.seed,
            config.max_bins,
            should_stop,
        )
        stages.register(search_result, workspace)

    def _evaluate(self) -> None:
        workspace = self.workspace
        stages.evaluate(
            workspace.read_split("test"),
            load_model(self.spark, workspace.model),
            workspace,
        )

    def _detect_drift(self) -> None:
        workspace, config = self.workspace, self.config
        train_df = workspace.read_split("train")
        test_df = workspace.read_split("test")
        stages.check_drift(
            train_df, test_df, config.roles, workspace, config.drift_threshold
        )
