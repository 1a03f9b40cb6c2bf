"""The command line: ``python -m wattscreen --help``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wattscreen.errors import ScreeningError
from wattscreen.operators.grouping import deduplicate_by_key
from wattscreen.operators.profiling import summarise_features_by_year
from wattscreen.plans import (
    deployment,
    exploration,
    risk,
    screening,
    sensitivity,
    stages,
    updates,
    yearly,
)
from wattscreen.plans.catalogue import discover_jobs, run_job
from wattscreen.runtime.session import create_session
from wattscreen.schema import PANEL_KEY, PANEL_YEARS
from wattscreen.sources.csv_files import CsvFolder
from wattscreen.sources.warehouse import Warehouse
from wattscreen.streaming import alerts, ingest, revisions, scoring
from wattscreen.streaming.landing import Landing

STREAMS = {
    "panel": ingest.start_panel_ingest,
    "audit": ingest.start_cleaning_audit,
    "scores": scoring.start_scoring,
    "alerts": alerts.start_drop_alerts,
    "revisions": revisions.start_revision_upserts,
}


def screen(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Go from raw CSV files to a saved model, national scores and reports."""
    settings = (
        dict(arguments.csv),
        arguments.train_one_in,
        arguments.test_years,
        arguments.require_years,
    )
    return screening.screen_areas(
        warehouse.spark, arguments.raw_dir, arguments.output_dir, *settings
    )


def screen_residuals(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Run the simpler screen, which copes with missing columns and lookups."""
    return screening.screen_residuals(
        warehouse.spark, arguments.raw_dir, arguments.output_dir, dict(arguments.csv)
    )


def add_year(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Add one year's consumption file to the tables of an earlier run."""
    raw = CsvFolder(
        warehouse.spark, arguments.raw_dir, dict(arguments.csv)
    ).consumption(arguments.year)
    return summarise_features_by_year(updates.add_year(warehouse, raw, arguments.year))


def retrain(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Add one year, score it with the saved model, then retrain, recalibrate and score it again."""
    raw = CsvFolder(
        warehouse.spark, arguments.raw_dir, dict(arguments.csv)
    ).consumption(arguments.year)
    return yearly.retrain_with(warehouse, raw)


def score(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Score one stored year with the saved model, and renew the national reports."""
    deployment.publish_forest_scores(warehouse, arguments.year)
    return risk.publish_national_reports(warehouse, deployment.FOREST_SCORES)


def profile(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Write the exploratory reports of an earlier run's panel."""
    return exploration.profile_stored_panel(warehouse)


def vary_weights(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    """Test whether an earlier run's scores survive other weights."""
    return sensitivity.publish_sensitivity(
        warehouse, warehouse.table(deployment.FOREST_SCORES).read()
    )


def explain(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Rank the saved model's inputs by permutation importance."""
    publish = (
        deployment.publish_group_importance
        if arguments.groups
        else deployment.publish_input_importance
    )
    return publish(warehouse, per_decile=arguments.per_decile)


def job(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    """Run one job on raw Parquet tables."""
    return run_job(arguments.name, arguments.data_dir, warehouse)


def prepare_stream_scores(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Store the history that the stream of scores needs for a year, from an earlier run's England panel."""
    postcode_years = deduplicate_by_key(
        warehouse.table(stages.ENGLAND_PANEL).read(), PANEL_KEY
    )
    scoring.publish_history(warehouse, postcode_years, arguments.year)


def stream(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Work off the Parquet files in a landing folder, once or continuously."""
    landing = Landing(arguments.landing_dir, arguments.files_per_batch, arguments.every)
    STREAMS[arguments.name](warehouse, landing).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per function above; each ends with the output folder."""
    parser = argparse.ArgumentParser(
        prog="wattscreen",
        description="Screen postcodes for early signs of energy hardship.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, **positionals: dict) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for positional, settings in {**positionals, "output_dir": {}}.items():
            sub.add_argument(positional, **settings)
        if "raw_dir" in positionals:
            sub.add_argument(
                "--csv",
                nargs=2,
                action="append",
                default=[],
                metavar=("OPTION", "VALUE"),
                help="a CSV reader option",
            )
        sub.set_defaults(command=command)
        return sub

    screen_parser = add(screen, raw_dir={})
    years = {"type": int, "nargs": "*", "metavar": "YEAR"}
    screen_parser.add_argument(
        "--train-one-in", type=int, metavar="N", help="learn from 1/N of postcodes"
    )
    screen_parser.add_argument(
        "--test-years",
        **years,
        default=(),
        help="calibrate on these and score the last",
    )
    screen_parser.add_argument(
        "--require-years", **years, default=PANEL_YEARS, help="fail if one has no file"
    )
    add(screen_residuals, raw_dir={})
    add(add_year, year={"type": int}, raw_dir={})
    add(retrain, year={"type": int}, raw_dir={})
    add(score, year={"type": int})
    add(profile)
    add(vary_weights)
    explain_parser = add(explain)
    explain_parser.add_argument(
        "--groups", action="store_true", help="shuffle families of inputs together"
    )
    explain_parser.add_argument(
        "--per-decile",
        type=int,
        metavar="N",
        help="use N postcodes of each decile, not all",
    )
    job_parser = add(
        job, name={"choices": discover_jobs(), "metavar": "name"}, data_dir={}
    )
    job_parser.epilog = "\n".join(
        f"{name}: {run.__doc__.splitlines()[0]}"
        for name, run in discover_jobs().items()
    )
    add(prepare_stream_scores, year={"type": int})
    stream_parser = add(stream, name={"choices": STREAMS}, landing_dir={})
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep polling, for example "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattscreen").setLevel(logging.INFO)
    try:
        result = arguments.command(
            Warehouse(create_session(), arguments.output_dir), arguments
        )
    except ScreeningError as error:
        print(f"wattscreen: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show()
    return 0
