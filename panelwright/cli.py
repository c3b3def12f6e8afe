"""Run the jobs from a shell or a scheduler: ``python -m panelwright <command> --help``."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.config import DatasetConfig
from panelwright.models.optimizer import TrainingSettings
from panelwright.models.portable import PortableModel
from panelwright.operators.preprocessing import model_columns
from panelwright.operators.scaling import join_target_scaler
from panelwright.plans import (
    evaluate,
    inference,
    ingest,
    preprocess,
    pricing,
    serving,
    standardize,
    train,
)
from panelwright.presets import PRESETS, get_preset_config
from panelwright.queries import catalog
from panelwright.session import build_session
from panelwright.sources import files
from panelwright.sources.checkpoints import (
    ARCHITECTURES,
    load_checkpoint,
    validate_model_state,
)
from panelwright.sources.csv import read_panel_csv
from panelwright.sources.datasets import PreparedDataset
from panelwright.sources.dumps import read_dump_folder
from panelwright.sources.ledger import Ledger
from panelwright.sources.raw_bars import (
    bars_from_named_files,
    read_raw_bars,
    read_raw_folder,
)
from panelwright.sources.tables import SCHEMAS, read_result_folder
from panelwright.streaming.bars import BarIngest, HourlyResample, PanelRefresh
from panelwright.streaming.deliveries import Inbox
from panelwright.streaming.learning import Retraining

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_BAR_STREAMS = {
    "ingest": BarIngest,
    "resample": HourlyResample,
    "panel": PanelRefresh,
    "retrain": Retraining,
}


def _build_dataset_config(args: Namespace) -> DatasetConfig:
    return get_preset_config(args.preset, args.overrides)


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{field.name: getattr(args, field.name) for field in fields(TrainingSettings)}
    )


def _import_raw(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of <symbol>_<interval>_<slice>*.parquet.gzip files into a raw store."""
    bars = bars_from_named_files(read_raw_folder(spark, args.folder), args.venue)
    bars.write.parquet(args.raw_store)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Parse feed responses into a store of typed bars."""
    ingest.ingest_responses(spark, args.responses, args.store)


def _standardize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the hourly price panel of a raw store as CSV."""
    options = {
        "role_columns": True,
        "strict": args.strict,
        "carry_forward": args.carry_forward,
    }
    return standardize.standardize(
        spark, args.raw_store, args.output, args.series_key, **options
    )


def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Split, scale and code a panel into a new data set folder."""
    panel = (
        read_panel_csv(spark, args.panel)
        if args.csv
        else spark.read.parquet(args.panel)
    )
    preprocess.preprocess(panel, _build_dataset_config(args), args.dataset)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Standardize and preprocess a raw store as a new run, and print its data set folder."""
    pricing.prepare(
        spark,
        args.raw_store,
        args.workspace,
        _build_dataset_config(args),
        args.series_key,
        args.stamp,
    )
    print(f"{pricing.Runs(spark, args.workspace).path(args.stamp)}/dataset")


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a prepared data set, keep its best epoch and test it."""
    dataset = PreparedDataset.load(spark, args.dataset)
    train.train(
        dataset,
        args.results,
        _build_training_settings(args),
        args.architecture,
        **args.options,
    )


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a checkpoint's q-risk on the test split of a prepared data set."""
    dataset = PreparedDataset.load(spark, args.dataset)
    risks = evaluate.evaluate_dataset(
        dataset, args.checkpoint, args.results, args.wait_seconds
    )
    if args.export:
        evaluate.export_forecasts(
            dataset, load_checkpoint(spark, args.checkpoint), args.results
        )
    return risks.select("quantile", "n_targets", "mean_loss", "q_risk")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new bars and responses into a workspace's store, prepare it all and retrain."""
    bars = args.bars and read_raw_bars(spark, args.bars)
    responses = args.responses and spark.read.schema(SCHEMAS["fetches"]).parquet(
        args.responses
    )
    pricing.refresh(
        spark,
        args.workspace,
        args.stamp,
        bars,
        responses,
        _build_training_settings(args),
        _build_dataset_config(args),
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast later raw rows, or a prepared CSV split, from a checkpoint and its saved state."""
    if args.csv:
        forecasts = inference.forecast_csv_split(
            spark, args.checkpoint, args.rows, args.state, args.results, args.export
        )
    else:
        panel = spark.read.parquet(args.rows)
        forecasts = inference.forecast_raw_rows(
            args.checkpoint, args.state, panel, args.results
        )
    with Ledger(spark, f"{args.results}/forecasts").commit("forecasts") as path:
        forecasts.write.parquet(path)


def _export_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every test example as a JSON serving request."""
    return serving.export_requests(
        PreparedDataset.load(spark, args.dataset), args.output
    )


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Score the test split with a checkpoint or an .onnx file, and save a tensor dump."""
    dataset = PreparedDataset.load(spark, args.dataset)
    if args.model.endswith(".onnx"):
        model = PortableModel(files.read_bytes(spark, args.model), dataset.config)
    else:
        model = load_checkpoint(spark, args.model)
        validate_model_state(model, dataset.state)
    chunks = dataset.model_chunks("test", model_columns(dataset.config))
    kinds = {"with_inputs": args.with_inputs, "with_labels": not args.without_labels}
    serving.dump_scores(
        model, chunks, dataset.config, "id", args.dump, args.batch_size, **kinds
    )


def _dump_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the q-risk of a tensor dump with the scalers of its data set."""
    dataset = PreparedDataset.load(spark, args.dataset)
    series = dataset.blocks.select("id", F.col("id").alias("series_code")).distinct()
    scalers = join_target_scaler(
        series, dataset.state.scalers, dataset.config.target, "id"
    )
    return serving.measure_dumps(
        read_dump_folder(spark, args.dump), [], scalers, dataset.config, args.output
    )


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Collect <experiment>/<result type>/<file> results and their settings into sorted CSVs."""
    params = spark.read.schema(SCHEMAS["experiment_params"]).parquet(args.params)
    serving.summarize_results(
        read_result_folder(spark, args.experiments), params, args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the raw bar files that have arrived in an inbox since the last start."""
    inbox = Inbox(spark, args.inbox, SCHEMAS["bars"], args.every)
    _BAR_STREAMS[args.job](args.workspace).start(inbox).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return catalog()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "panelwright", description="Prepare, forecast and evaluate panels."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    config, training, keyed, stamped = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    config.add_argument("--preset", choices=PRESETS, default="pricing")
    config.add_argument(
        "--overrides", default="{}", help="JSON object of data set settings"
    )
    for field in fields(TrainingSettings):
        training.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    keyed.add_argument(
        "--series-key", default="symbol", help="a column of the bars, or weekday"
    )
    stamped.add_argument(
        "--stamp", default=pricing.current_stamp(), help="name of the run"
    )

    def add(
        run: Command, paths: str, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        for path in paths.split():
            command.add_argument(path)
        command.set_defaults(run=run)
        return command

    add(_import_raw, "folder raw_store").add_argument("--venue", required=True)
    add(_land, "responses store")

    command = add(_standardize, "raw_store output", keyed)
    command.add_argument(
        "--strict", action="store_true", help="refuse conflicting bars"
    )
    command.add_argument(
        "--carry-forward", action="store_true", help="gaps hold the last price"
    )

    add(_preprocess, "panel dataset", config).add_argument("--csv", action="store_true")
    add(_prepare, "raw_store workspace", config, keyed, stamped)

    command = add(_train, "dataset results", training)
    command.add_argument("--architecture", choices=ARCHITECTURES, default="covariate")
    command.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="JSON object for the architecture",
    )

    command = add(_evaluate, "dataset checkpoint results")
    command.add_argument(
        "--wait-seconds", type=float, default=0, help="for a checkpoint to appear"
    )
    command.add_argument(
        "--export", action="store_true", help="also write predictions and chart tables"
    )

    command = add(_refresh, "workspace", config, training, stamped)
    command.add_argument("--bars", help="Parquet files of new bars")
    command.add_argument("--responses", help="Parquet files of new feed responses")

    command = add(_forecast, "checkpoint state rows results")
    command.add_argument(
        "--csv", action="store_true", help="the rows are a prepared split"
    )
    command.add_argument(
        "--export", action="store_true", help="with --csv, also write CSV files"
    )

    add(_export_requests, "dataset output")

    command = add(_dump, "dataset model dump")
    command.add_argument("--batch-size", type=int, default=64)
    command.add_argument("--with-inputs", action="store_true")
    command.add_argument("--without-labels", action="store_true")

    add(_dump_metrics, "dataset dump output")
    add(_summarize, "experiments params output")

    command = add(_stream, "inbox workspace")
    command.add_argument("--job", choices=_BAR_STREAMS, default="panel")
    command.add_argument(
        "--every", help='keep running and look again this often, as in "5 minutes"'
    )

    add(_query, "data_dir").add_argument(
        "name", choices=catalog(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(truncate=False)
