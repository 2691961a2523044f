"""Prepare and search series from the command line."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module

from pyspark.sql import SparkSession

from tricurve import study, workflows
from tricurve.functions.combiners import COMBINERS

_OPTIONS = {
    "--market": {
        "default": study.MARKET,
        "help": "text that a stock's name must contain",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": study.CALENDAR.anchor,
        "help": "the calendar's last day",
    },
    "--max-series": {
        "type": int,
        "help": "keep only this many: the first stocks by name, the most viewed articles",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace the series of an earlier run",
    },
    "--combiner": {
        "choices": list(COMBINERS),
        "default": "avg",
        "help": "how two articles are combined",
    },
    "--threshold": {
        "type": float,
        "default": study.THRESHOLD,
        "help": "the cosine that a match must exceed",
    },
    "--thresholds": {
        "nargs": "+",
        "metavar": "COMBINER=COSINE",
        "help": "search with several combiners instead",
    },
}

_COMMANDS = {
    "prepare-prices": (
        "turn raw price files into series",
        "prices output --market --end --max-series --overwrite",
    ),
    "prepare-views": (
        "turn raw view files into series",
        "views output --end --max-series --overwrite",
    ),
    "search": (
        "search two folders of series",
        "stocks articles output --combiner --threshold",
    ),
    "study": (
        "prepare and search in one restartable run",
        "prices views output --market --end --max-series --combiner --threshold --thresholds",
    ),
    "job": (
        "run a job of tricurve.plans, such as quality.price_profile",
        "name data_dir output",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tricurve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=help_text, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand. Matches and job results are written as Parquet."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tricurve {args.command}").getOrCreate()
    calendar = (
        replace(study.CALENDAR, anchor=args.end) if "end" in args else study.CALENDAR
    )
    match args.command:
        case "prepare-prices":
            workflows.prepare_price_files(
                spark,
                args.prices,
                args.output,
                args.market,
                calendar,
                args.max_series,
                args.overwrite,
            )
        case "prepare-views":
            workflows.prepare_view_files(
                spark,
                args.views,
                args.output,
                calendar,
                args.max_series,
                args.overwrite,
            )
        case "search":
            matches_df = workflows.search_series_files(
                spark, args.stocks, args.articles, args.combiner, args.threshold
            )
            matches_df.write.parquet(args.output)
        case "study":
            pairs = (
                pair.split("=")
                for pair in args.thresholds or [f"{args.combiner}={args.threshold}"]
            )
            thresholds = {combiner: float(threshold) for combiner, threshold in pairs}
            workflows.run_studies(
                spark,
                args.prices,
                args.views,
                args.output,
                args.market,
                args.end,
                thresholds,
                args.max_series,
            )
        case "job":
            module_name, _, job_name = args.name.partition(".")
            getattr(import_module(f"tricurve.plans.{module_name}"), job_name)(
                spark, args.data_dir
            ).write.parquet(args.output)


if __name__ == "__main__":
    main()
