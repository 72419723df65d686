"""Run a job, a stream or a query from the command line."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rainshed import plans
from rainshed.functions.dates import Period
from rainshed.jobs import (
    areas,
    baselines,
    grids,
    intake,
    products,
    requests,
    upkeep,
    water_models,
)
from rainshed.operators.areas import Region
from rainshed.operators.delivery import RetryPolicy
from rainshed.operators.imagery import CONSTELLATIONS
from rainshed.operators.moisture import ORBIT_STATES
from rainshed.operators.predictors import PatchPredictor, PixelRule, Predictor
from rainshed.operators.scenes import Search
from rainshed.operators.spi import OUTPUTS
from rainshed.session import build_session, scratch_scope
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store
from rainshed.streaming import area_state, imagery, messages, rain, tasks

MAX_DISPLAY_ROWS = 50

COMMANDS: dict[str, Callable] = {
    "precipitation": products.run_precipitation,
    "precipitation-from-properties": products.run_precipitation_from_properties,
    "vegetation": products.run_vegetation,
    "soil-moisture": products.run_soil_moisture,
    "radar-moisture": products.retrieve_soil_moisture,
    "water": products.run_water,
    "feed": products.export_feed,
    "cell-weights": baselines.store_cell_weights,
    "rain-normals": baselines.store_rain_normals,
    "forecast-normals": baselines.store_forecast_normals,
    "forecast-ratios": baselines.store_forecast_ratios,
    "baselines": baselines.refresh_baselines,
    "uploaded-baselines": baselines.refresh_uploaded_areas,
    "ingest-rain": grids.ingest_rain,
    "ingest-forecasts": grids.ingest_forecasts,
    "ingest-patches": grids.ingest_patches,
    "restate-rain": grids.restate_monthly_rain,
    "validate-uploads": areas.validate_uploads,
    "merge-uploads": areas.merge_uploads,
    "export-areas": areas.export_areas,
    "campaign": areas.plan_campaign,
    "run-campaign": products.run_campaign,
    "plan-runs": requests.plan_runs,
    "serve-rain-runs": requests.serve_rain_runs,
    "serve-scene-runs": requests.serve_scene_runs,
    "water-masks": water_models.store_water_masks,
    "water-classifier": water_models.learn_water_classifier,
    "water-segmentation": water_models.run_segmentation,
    "water-checkpoint": water_models.run_checkpoint,
    "load-posts": intake.load_posts,
    "merge-posts": intake.merge_posts,
    "task-log": intake.read_task_log,
    "stream-messages": messages.start_intake,
    "stream-redelivery": messages.start_redelivery,
    "replay-dead-letters": messages.replay_dead_letters,
    "stream-message-rates": messages.start_rates,
    "stream-rain-scores": rain.start_scores,
    "stream-scene-triggers": imagery.start_triggers,
    "stream-patches": imagery.start_assembly,
    "stream-area-state": area_state.start_area_state,
    "stream-task-attempts": tasks.start_attempts,
    "tables": upkeep.list_tables,
    "read": upkeep.read_table,
    "compact": upkeep.compact_table,
}

PREDICTORS: dict[str, Callable[[Store], Predictor]] = {
    "rule": lambda store: PixelRule(),
    "majority": lambda store: PatchPredictor(),
    "classifier": lambda store: water_models.load_classifier(store).predictor(),
    "network": lambda store: PatchPredictor(water_models.load_network(store)),
}


def period(text: str) -> Period:
    """Parse a date range in the form FIRST..LAST."""
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def region(path: str) -> Region:
    """Load a region from a GeoJSON geometry file."""
    return Region.from_geojson(Path(path).read_text(encoding="utf-8"))


def search(text: str) -> Search:
    """Parse a catalogue search in the form COLLECTION or COLLECTION=JSON."""
    collection, _, params = text.partition("=")
    return Search.from_params(collection, params or "{}")


def retries(text: str) -> RetryPolicy:
    """Parse a retry policy in the form ATTEMPTS,MIN_DELAY,MAX_DELAY."""
    return RetryPolicy(*map(int, text.split(",")))


# Each command exposes the options that match its function's parameter names.
OPTIONS = {
    "area_ids": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these areas",
    },
    "period": {
        "type": period,
        "metavar": "FIRST..LAST",
        "help": "dates as yyyy-MM-dd, both included",
    },
    "region": {
        "type": region,
        "metavar": "FILE",
        "help": "a GeoJSON polygon whose basins are served",
    },
    "outputs": {"nargs": "*", "choices": OUTPUTS, "help": "the scores to compute"},
    "reuse_weights": {"action": "store_true", "help": "use the stored cell weights"},
    "searches": {
        "type": search,
        "nargs": "+",
        "metavar": "COLLECTION[=JSON]",
        "help": "catalogue searches",
    },
    "constellations": {"nargs": "+", "choices": CONSTELLATIONS},
    "predictor": {"choices": PREDICTORS, "help": "how water is told from land"},
    "cutoff": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "train on labels before this day",
    },
    "checkpoint": {"metavar": "FILE", "help": "a trained network in ONNX form"},
    "checkpoint_id": {"type": int, "metavar": "ID", "help": "the checkpoint to use"},
    "orbit": {
        "choices": ("each", "all", *ORBIT_STATES),
        "help": "which passes share a history",
    },
    "source": {"choices": grids.CLEAN_PATCHES, "help": "the table of patches"},
    "handler": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "takes each payload",
    },
    "retries": {
        "type": retries,
        "metavar": "ATTEMPTS,MIN,MAX",
        "help": "attempts, and limits of the delay in seconds",
    },
    "skip": {"type": int, "help": "the number of areas already done"},
    "log_name": {"help": "the log to read"},
    "message_type": {"help": "the message type to subscribe to"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running at an interval such as '1 minute'",
    },
    "table": {"required": True, "help": "the name of a stored table"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="a Spark master URL; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result here as Parquet instead of showing it",
    )
    inputs_kwargs = {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder of input tables",
    }

    parser = argparse.ArgumentParser(prog="rainshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="Run a ready-made query.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name:32}{query.__doc__}" for name, query in plans.get_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=plans.get_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    query_parser.add_argument("--inputs", **inputs_kwargs)
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        parameters = inspect.signature(function).parameters
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(files_per_batch=None, ingested=False)
        subparser.add_argument(
            "--store",
            required=True,
            metavar="FOLDER",
            help="the folder of result tables",
        )
        if "inputs" in parameters:
            subparser.add_argument("--inputs", **inputs_kwargs)
            if "every" in parameters:
                subparser.add_argument(
                    "--files-per-batch",
                    type=int,
                    metavar="N",
                    help="cut a backlog into batches",
                )
            else:
                subparser.add_argument(
                    "--ingested",
                    action="store_true",
                    help="read ingested tables from the store",
                )
        for parameter in parameters:
            if parameter in OPTIONS:
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[parameter]
                )
    return parser


def _start(spark: SparkSession, args: argparse.Namespace) -> DataFrame | StreamingQuery:
    if args.command == "query":
        return plans.get_queries()[args.name](spark, args.inputs)
    store = Store(spark, args.store)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "inputs" in args:
        inputs = Inputs(spark, args.inputs, args.files_per_batch)
        options["inputs"] = (
            grids.with_ingested_grids(inputs, store) if args.ingested else inputs
        )
    if "predictor" in options:
        options["predictor"] = PREDICTORS[options["predictor"]](store)
    return COMMANDS[args.command](store=store, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        result = _start(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
