"""Tests for tables, the model registry and the run log under retries and partial writes."""

from datetime import datetime

import pytest

from gangway.models.classifier import Trees
from gangway.plans import tracking
from gangway.plans.inputs import saved_models
from gangway.session import collect_bounded, create_local_df, new_scratch_path
from gangway.sources.files import fingerprint, read_json, temporary_folder, write_json
from gangway.sources.registry import ModelRegistry
from gangway.sources.revisions import AppendTable, UpsertTable
from gangway.sources.run_log import RunLog
from tests.helpers import assert_same_rows, collect_rows

NOON = datetime(2025, 6, 1, 12)


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def test_append_table_overwrites_retried_and_skips_incomplete_revisions(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path))
    for revision, value in [(0, 1), (1, 2), (1, 3), (2, 4)]:
        table.write(pairs(spark, ("a", value)), revision)
    (tmp_path / "revision=2" / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == [("a", 1), ("a", 3)]


def test_upserts_are_preserved_across_snapshots_and_retries(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    for revision in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        updates = {
            [None, "a", "b", "c", "d"][revision % 5]: revision,
            "always": revision,
        }
        table.write(pairs(spark, *updates.items()), revision)
        expected |= updates
        rows = table.read().collect()
        assert (len(rows), dict(rows)) == (len(expected), expected)
    partitions_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert partitions_read == {"revision=6", "revision=7"}


def test_writer_expires_only_its_own_superseded_revisions(spark, tmp_path):
    for revisions in ([0, 1], range(2, 7)):
        table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
        for revision in revisions:
            table.write(pairs(spark, (str(revision), revision)), revision)
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == list("01456")
    assert table.read().count() == 7


def test_register_champions_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_rows(
        tracking.register_champions(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        collect_rows(tracking.register_champions(spark, awkward_dir, str(tmp_path))),
        first_run,
    )

    (tmp_path / "registry" / "revision=1" / "_SUCCESS").unlink()
    assert_same_rows(
        collect_rows(tracking.register_champions(spark, awkward_dir, str(tmp_path))),
        first_run,
    )


def test_seeded_registry_loads_saved_models(spark, awkward_dir, tmp_path):
    tracking.register_champions(spark, awkward_dir, str(tmp_path))
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    current_model, previous_model = saved_models(spark, awkward_dir, newest=2)
    assert registry.load().version == current_model.version
    passengers_df = spark.read.parquet(f"{awkward_dir}/new_passengers.parquet")
    probabilities = passengers_df.select(
        registry.load(8).probability(), previous_model.probability()
    ).collect()
    assert all(loaded == saved for loaded, saved in probabilities)


def test_registered_models_load_by_version(spark, awkward_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    boosted_model, linear_model = saved_models(spark, awkward_dir, newest=2)
    with pytest.raises(LookupError):
        registry.load()
    for search_id, model in [(7, boosted_model), (8, linear_model), (7, linear_model)]:
        registry.register(model, search_id, 0.8, NOON)

    assert registry.read().count() == 2
    assert registry.load().classifier.weights == linear_model.classifier.weights
    model_v1 = registry.load(version=1)
    assert (
        model_v1.classifier.trees.to_structs()
        == boosted_model.classifier.trees.to_structs()
    )
    assert model_v1.preprocessor == boosted_model.preprocessor
    with pytest.raises(LookupError, match="version 3"):
        registry.load(version=3)


def test_stored_tree_with_cycle_is_rejected():
    cyclic_node = {"slot": 0, "threshold": 0.5, "left_node": 1, "right_node": 0}
    with pytest.raises(ValueError, match="cycle"):
        Trees.from_structs(
            [{"tree_weight": 1.0, "nodes": [cyclic_node, {"leaf_value": 1.0}]}]
        )


@pytest.mark.parametrize(
    "error, status", [(OSError, "FAILED"), (KeyboardInterrupt, "KILLED")]
)
def test_run_log_records_failed_and_killed_runs(spark, tmp_path, error, status):
    log = RunLog(spark, str(tmp_path))
    with pytest.raises(error), log.track("search"):
        raise error
    events = log.events().orderBy("event_at").collect()
    assert [event.run_status for event in events] == ["RUNNING", status]


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    write_json(spark, f"{tmp_path}/whole.json", {"port": "Ås"})
    (tmp_path / "cut.json").write_text('{"port": ')
    results = [
        read_json(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "absent")
    ]
    assert results == [{"port": "Ås"}, None, None]


def test_fingerprint_reflects_temporary_folder_writes_and_cleanup(spark):
    with temporary_folder(spark, "test") as temp_dir:
        empty_fingerprint = fingerprint(spark, temp_dir)
        write_json(spark, f"{temp_dir}/inner/file.json", 1)
        assert (
            empty_fingerprint
            != fingerprint(spark, temp_dir)
            == fingerprint(spark, temp_dir)
        )
    assert fingerprint(spark, temp_dir) is None


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")
