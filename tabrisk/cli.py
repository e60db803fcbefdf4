"""Command-line interface: ``python -m tabrisk JOB DATA_DIR [options]``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabrisk.errors import BundleNotFoundError, TabriskError
from tabrisk.plans import inputs
from tabrisk.session import build_session
from tabrisk.sources.bundles import BundleStore

_JOB_PACKAGES = ("tabrisk.plans", "tabrisk.streaming")

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = (
        not function.__name__.startswith("_") and function.__module__ != inputs.__name__
    )
    return is_public and has_job_params and signature.return_annotation is DataFrame


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _is_job(function)
    }


def discover_all_jobs() -> dict[str, Job]:
    jobs = {}
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            if not module.name.endswith("_sql"):
                jobs |= discover_jobs(import_module(module.name))
    return jobs


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Expose an optional job parameter as a CLI flag. Complex types, such as rules, can only be set from Python."""
    flag = f"--{param.name.replace('_', '-')}"
    default = param.default
    if param.name == "out_dir":
        subparser.add_argument(
            flag, help="where the job writes its tables; default: a new shared folder"
        )
    elif isinstance(default, bool):
        subparser.add_argument(flag, action=argparse.BooleanOptionalAction)
    elif isinstance(default, str | int | float):
        subparser.add_argument(flag, type=type(default), help=f"default: {default!r}")
    elif isinstance(default, tuple):
        subparser.add_argument(flag, nargs="+", help=f"default: {' '.join(default)}")
    if param.name == "bundle":
        subparser.add_argument(
            "--store",
            help="load --bundle, or else the served model, from a training job's folder",
        )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabrisk", description="Run one job and show the first rows of its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("data_dir", help="the folder of the input")
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this many local threads; leave out under spark-submit",
        )
        subparser.add_argument(
            "--result-dir", help="write the whole result to this new folder as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, param)
    return parser


def run(
    spark: SparkSession,
    job: Job,
    store: str | None = None,
    result_dir: str | None = None,
    **arguments,
) -> None:
    if store:
        bundle_store = BundleStore(spark, store)
        bundle_name = arguments.get("bundle") or bundle_store.served_name()
        if bundle_name is None:
            raise BundleNotFoundError(
                f"no model in {store} is marked as served; name one with --bundle"
            )
        arguments["bundle"] = bundle_store.load(bundle_name)
    result_df = job(spark, **arguments)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_all_jobs()
    arguments = vars(_build_parser(jobs).parse_args(argv))
    try:
        run(
            build_session(arguments.pop("cores", None)),
            jobs[arguments.pop("job")],
            **arguments,
        )
    except TabriskError as error:
        raise SystemExit(f"tabrisk: {error}") from error
