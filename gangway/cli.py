"""Train models on CSV files, score new data, and run the built-in jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gangway.models.scoring import score
from gangway.operators.drift import Baseline, drift_report, publish_drift_report
from gangway.operators.requests import (
    PASSENGER_REQUEST,
    find_field_errors,
    parse_requests,
)
from gangway.plans import (
    datasets,
    drift,
    end_to_end,
    evaluation,
    features,
    intake,
    serving,
    tracking,
    training,
)
from gangway.session import build_session, create_local_df
from gangway.sources.mllib_models import load_mllib_model
from gangway.sources.model_store import ModelNotFound, load_preprocessor
from gangway.sources.run_log import utc_now
from gangway.sources.tables import replace_table, stream_parquet
from gangway.streaming.serving import REQUEST_SCHEMA, RequestServer
from gangway.workflow import STAGE_NAMES, Workflow, WorkflowConfig
from gangway.workspace import Workspace

_JOB_MODULES = (
    intake,
    datasets,
    features,
    training,
    evaluation,
    serving,
    drift,
    tracking,
    end_to_end,
)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in `gangway.plans`, keyed by name."""
    return {
        name: job_fn
        for module in _JOB_MODULES
        for name, job_fn in vars(module).items()
        if inspect.isfunction(job_fn)
        and job_fn.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    if command is jobs:
        jobs()
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        command(SparkSession.getActiveSession() or build_session(master), **args)
    except (AnalysisException, ModelNotFound) as error:
        raise SystemExit(f"gangway: {error}") from error


def run(
    spark: SparkSession,
    raw: str,
    workspace: str,
    stage: list[str] | None,
    config: WorkflowConfig,
) -> None:
    """Run any out-of-date workflow stages, from CSV ingestion to scoring and drift reporting."""
    outcomes = Workflow(raw, Workspace(spark, workspace), config).run(
        stage or STAGE_NAMES
    )
    print(json.dumps(outcomes))


def predict(
    spark: SparkSession,
    workspace: str,
    body: str,
    version: int | None,
    fields: dict[str, str],
) -> None:
    """Score a single JSON request, or report its validation errors."""
    model = Workspace(spark, workspace).registry.load(version)
    request_df = create_local_df(spark, [(0, body)], REQUEST_SCHEMA)
    if errors := dict(
        find_field_errors(request_df, fields).select("field_name", "fault").collect()
    ):
        raise SystemExit(json.dumps({"faults": errors}))
    scored_df = score(parse_requests(request_df, fields), model)
    response = scored_df.select("probability", "prediction", "prediction_label").first()
    print(json.dumps(response.asDict()))


def score_table(
    spark: SparkSession, workspace: str, records: str, output: str, version: int | None
) -> None:
    """Score a Parquet table and write it with its predictions."""
    model = Workspace(spark, workspace).registry.load(version)
    replace_table(score(spark.read.parquet(records), model), f"{output}/predictions")


def serve(
    spark: SparkSession,
    workspace: str,
    inbox: str,
    output: str,
    version: int | None,
    fields: dict[str, str],
    every: str | None,
    state_partitions: int | None,
) -> None:
    """Score requests streamed from a directory of (request_id, body) Parquet files."""
    model = Workspace(spark, workspace).registry.load(version)
    server = RequestServer(spark, output, model, fields)
    requests_df = stream_parquet(spark, inbox, REQUEST_SCHEMA)
    server.start(requests_df, every, state_partitions).awaitTermination()


def check_drift(spark: SparkSession, workspace: str, records: str, output: str) -> None:
    """Compare a Parquet table with the workspace's training set and write a drift report."""
    ws = Workspace(spark, workspace)
    roles = load_preprocessor(spark, ws.model).roles
    baseline = Baseline.learn(ws.read_split("train"), roles)
    report_df = drift_report(spark.read.parquet(records), baseline)
    publish_drift_report(report_df, f"{output}/drift_report").show()


def import_model(
    spark: SparkSession,
    workspace: str,
    pipeline: str,
    classifier: str,
    config: WorkflowConfig,
) -> None:
    """Register a saved MLlib feature pipeline and classifier as the next model version."""
    ws = Workspace(spark, workspace)
    with ws.run_log.track("import") as active_run:
        model = load_mllib_model(spark, pipeline, classifier, config.roles)
        ws.registry.register(model, active_run.run_id, None, utc_now())


def job(spark: SparkSession, name: str, data_dir: str, output_dir: str | None) -> None:
    """Run a built-in job on a directory of tables and show the first rows of its result."""
    job_fn = get_builtin_jobs()[name]
    writes_output = "output_dir" in inspect.signature(job_fn).parameters
    result_df = job_fn(
        spark, data_dir, **({"output_dir": output_dir} if writes_output else {})
    )
    if output_dir and not writes_output:
        result_df = replace_table(result_df, f"{output_dir}/{name}")
    result_df.show()


def jobs() -> None:
    """List the built-in jobs."""
    for name, job_fn in get_builtin_jobs().items():
        print(f"{name:28}{inspect.getdoc(job_fn).splitlines()[0]}")


def _read_config(path: str) -> WorkflowConfig:
    try:
        return WorkflowConfig.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gangway", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for argument in positional:
            command_parser.add_argument(argument)
        return command_parser

    run_parser = add_command("run", run, "raw", "workspace")
    run_parser.add_argument(
        "--stage", action="append", choices=STAGE_NAMES, help="only this stage"
    )
    import_parser = add_command(
        "import", import_model, "workspace", "pipeline", "classifier"
    )
    for subparser in (run_parser, import_parser):
        config_help = "JSON file with column roles, CSV fields and grids"
        subparser.add_argument(
            "--config", type=_read_config, default=WorkflowConfig(), help=config_help
        )

    predict_parser = add_command("predict", predict, "workspace", "body")
    score_parser = add_command("score", score_table, "workspace", "records", "output")
    serve_parser = add_command("serve", serve, "workspace", "inbox", "output")
    serve_parser.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    serve_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the first run"
    )
    for subparser in (predict_parser, score_parser, serve_parser):
        subparser.add_argument(
            "--version", type=int, help="registered version; by default the highest"
        )
    for subparser in (predict_parser, serve_parser):
        fields_help = "JSON object that gives each field's type: int, double or string"
        subparser.add_argument(
            "--fields", type=json.loads, default=PASSENGER_REQUEST, help=fields_help
        )

    add_command("drift", check_drift, "workspace", "records", "output")
    add_command("jobs", jobs)
    job_parser = add_command("job", job)
    job_parser.add_argument("name", choices=get_builtin_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--output-dir", help="where the job stores its tables")
    return parser
