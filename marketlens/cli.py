"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from marketlens.plans import (
    ad_hoc,
    business,
    dashboard,
    end_to_end,
    evaluation,
    features,
    master,
    order_risk,
    raw,
    requests,
    review_text,
    streams,
    trained_model,
    training,
)
from marketlens.session import build_session
from marketlens.sources.storage import publish

Jobs = Mapping[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    *(
        raw,
        master,
        business,
        dashboard,
        ad_hoc,
        features,
        training,
        trained_model,
        evaluation,
    ),
    *(order_risk, requests, streams, review_text, end_to_end),
)


def jobs() -> Jobs:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser. String options are passed through; other job options are parsed as JSON."""
    parser = argparse.ArgumentParser(
        prog="marketlens", description="Marketplace analytics and review risk on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_text = parameter.annotation in (str, str | None)
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_text else json.loads,
                metavar="TEXT" if is_text else "JSON",
                required=is_required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if is_required
                    else f"default: {json.dumps(parameter.default, ensure_ascii=False)}"
                ),
            )
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="publish the result here as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job from `offered` (default: any job), print its first rows and optionally save the full result."""
    options = vars(build_parser(offered).parse_args(argv))
    job = (offered or jobs())[options.pop("job")]
    save_to = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_to:
        result_df = publish(result_df, save_to)
    result_df.show(num_rows, truncate=60)
