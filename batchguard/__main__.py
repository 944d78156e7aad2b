"""Command-line entry point for the experiment and report jobs: ``python -m batchguard --help``."""

import argparse
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from batchguard.jobs import experiments, reports
from batchguard.runtime import SESSION_SETTINGS
from batchguard.settings import ErrorKind, ExperimentSettings
from batchguard.sources.feeds import FEEDS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the arguments and print the first rows of its result."""
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    if setting_names := [
        field.name for field in fields(ExperimentSettings) if field.name in arguments
    ]:
        arguments["settings"] = ExperimentSettings(
            **{name: arguments.pop(name) for name in setting_names}
        )
    spark = (
        SparkSession.builder.appName("batchguard")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    job(spark, **arguments).show()


def _build_report(spark: SparkSession, results_dir: str, report_dir: str) -> DataFrame:
    reports.summarize_results(spark, results_dir, report_dir)
    return reports.report_quality(spark, report_dir).orderBy("dataset", "report_line")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchguard")
    subparsers = parser.add_subparsers(required=True)
    kinds = ", ".join(f"{kind.value} or {kind.label}" for kind in ErrorKind)

    experiment = subparsers.add_parser(
        "experiment", help="backtest a feed's folder of CSV files"
    )
    experiment.set_defaults(job=experiments.run_experiment)
    experiment.add_argument("dataset", help=", ".join(FEEDS))
    experiment.add_argument("csv_dir")
    experiment.add_argument("results_dir")
    experiment.add_argument("--batch-size", type=int, default=100)
    experiment.add_argument(
        "--error-kinds", nargs="+", help=f"{kinds}; default: all that suit"
    )
    experiment.add_argument("--max-batches", type=int, help="default: the whole feed")
    _add_settings_arguments(experiment)

    grid = subparsers.add_parser(
        "grid", help="backtest all feed tables at all three batch sizes"
    )
    grid.set_defaults(job=experiments.backtest_grid)
    grid.add_argument("data_dir")
    grid.add_argument("results_dir")
    grid.add_argument(
        "--max-batches", type=int, help="per run; default: the whole feed"
    )
    _add_settings_arguments(grid)

    report = subparsers.add_parser("report", help="summarize a folder of results")
    report.set_defaults(job=_build_report)
    report.add_argument("results_dir")
    report.add_argument("report_dir")
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warm-up", type=int, help="the last batch that is not judged")
    parser.add_argument(
        "--probability", type=float, help="the chance that a batch is damaged"
    )
    parser.add_argument(
        "--contamination", type=float, help="the share of a history to flag"
    )
    parser.add_argument(
        "--estimate-distinct", dest="exact_distinct", action="store_false"
    )
    parser.add_argument("--seed", type=int)
    parser.set_defaults(**vars(ExperimentSettings()))


if __name__ == "__main__":
    main()
