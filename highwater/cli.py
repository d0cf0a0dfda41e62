"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from highwater import plans, streaming
from highwater.errors import HighwaterError
from highwater.plans.configured import run_with_settings
from highwater.plans.phases import PHASES
from highwater.runtime import build_session
from highwater.settings import DEFAULT_SETTINGS, Settings
from highwater.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Options that some jobs accept in addition to their input and output directories.
_OPTIONS = {
    "start_at": {
        "choices": PHASES,
        "help": "take a stopped run up again at this phase",
    },
    "strict": {"action": "store_true", "help": "fail if the check does not pass"},
    "trained": {
        "action": "store_true",
        "help": "answer with the model trained in the output folder",
    },
    "files": {
        "metavar": "FOLDER",
        "help": "read the plain files in this folder instead of the input table",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that takes `(spark, data_dir)` and returns a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and _is_job(job)
            }
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its result under `results/` in the output directory, and show the first rows."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("highwater").setLevel(logging.INFO)
    try:
        settings = _load_settings(args.pop("settings_file"), args.pop("changes"))
        job = discover_jobs()[args.pop("job")]
        spark = build_session()
        result_path = f"results/{job.__name__}.{args.pop('format')}"
        result_df = run_with_settings(spark, settings=settings, job=job, **args)
    except HighwaterError as error:
        log.error("%s", error)
        return 1
    workspace = Workspace(spark, args["out_dir"])
    workspace.publish(result_path, result_df).show(truncate=30)
    log.info("The result is in %s", workspace.require(result_path))
    return 0


def _load_settings(path: str | None, overrides: Sequence[str]) -> Settings:
    """Load settings and apply command-line overrides, parsing each value as JSON with a fallback to a string."""
    values = {}
    for name, _, value in (override.partition("=") for override in overrides):
        try:
            values[name] = json.loads(value)
        except ValueError:
            values[name] = value
    return (Settings.from_file(path) if path else DEFAULT_SETTINGS).changed(values)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="highwater", description="Flood-risk analytics as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", dest="out_dir", required=True, help="the folder for all outputs"
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="of the result",
        )
        subparser.add_argument(
            "--settings",
            dest="settings_file",
            metavar="FILE",
            help="a TOML or JSON file of settings",
        )
        subparser.add_argument(
            "--set",
            dest="changes",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change one setting",
        )
        for option in _OPTIONS.keys() & inspect.signature(job).parameters.keys():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser
