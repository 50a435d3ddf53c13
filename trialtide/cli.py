"""Run any job from the command line. A job's parameters are its arguments and options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

import yaml

from trialtide.plans import (
    behaviour_models,
    cohorts,
    combined,
    community,
    conversion,
    courses,
    features,
    incremental,
    model_reports,
    model_selection,
    outreach,
    production,
    quality,
    segments,
    topics,
    trends,
    viewing,
)
from trialtide.session import build_session
from trialtide.sources import exports, inference
from trialtide.sources.sinks import write_csv, write_table
from trialtide.streaming import cohort, ingest, posts, visits

_ANALYSIS_MODULES = (
    cohorts,
    viewing,
    courses,
    community,
    combined,
    conversion,
    trends,
    quality,
    topics,
    segments,
    behaviour_models,
    model_selection,
    model_reports,
    outreach,
    features,
    production,
    incremental,
)
# Jobs that operate on a landing or working directory instead of the warehouse.
_FOLDER_JOBS = (
    features.write_features,
    production.train_models,
    production.score_batch,
    production.report_latest_run,
    exports.import_table,
    exports.import_catalogue,
    exports.read_starts,
    exports.read_views,
    exports.read_visits,
    inference.convert_exports,
    ingest.ingest_new_files,
    visits.update_daily_visits,
    cohort.update_cohort,
    posts.update_trial_posts,
)


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name: public analysis functions taking `(spark, data_dir, ...)`, plus the folder jobs."""
    analysis_jobs = (
        function
        for module in _ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    )
    return {job.__name__: job for job in (*analysis_jobs, *_FOLDER_JOBS)}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = str if parameter.annotation in (str, str | None) else yaml.safe_load
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        elif parameter.default is False:
            parser.add_argument(option, action="store_true")
        elif name != "estimator":
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trialtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new path for the result; CSV if it ends in .csv",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = job(build_session(), **options)
    if result is None:
        return
    if output_path is None:
        result.show(truncate=40)
    elif output_path.endswith(".csv"):
        write_csv(result, output_path)
    else:
        write_table(result, output_path)
