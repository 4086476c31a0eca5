"""Command-line interface: ``build`` a store from a job spec, or ``run`` a built-in job."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

import yaml
from pyspark.sql import DataFrame

from graphdocs import jobs
from graphdocs.config import ConfigError
from graphdocs.operators.enrichment import HookError
from graphdocs.plans.build import run_build
from graphdocs.plans.spec import load_spec
from graphdocs.session import get_session
from graphdocs.sinks.editions import publish_table
from graphdocs.sources.paged import HarvestError

# Helper modules in the jobs package that define no jobs.
_SUPPORT_MODULES = ("dataset", "sql")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``jobs`` package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(jobs.__path__)
        if info.name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in (
            import_module(f"{jobs.__name__}.{name}") for name in module_names
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _setting(text: str) -> tuple[str, str | list | dict]:
    """Parse ``name=value``. A value in brackets or braces is parsed as a YAML list or mapping of strings."""
    name, value = text.split("=", 1)
    return name, (
        yaml.load(value, yaml.BaseLoader) if value.startswith(("[", "{")) else value
    )


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="graphdocs", description="Build entity documents from RDF graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build = subparsers.add_parser(
        "build", help="harvest the sources of a job spec and store the documents"
    )
    build.add_argument("spec", help="path or URL of a YAML job spec")
    build.add_argument(
        "--data-dir", help="folder under which relative source locations lie"
    )
    build.add_argument(
        "--output-dir", help="folder under which a relative store path lies"
    )
    build.add_argument(
        "--stop-after-schemas",
        action="store_true",
        help="leave the documents to the next run",
    )
    build.add_argument(
        "--no-resume",
        action="store_true",
        help="harvest again even if the last run did not finish",
    )
    build.set_defaults(action=_build)

    run = subparsers.add_parser(
        "run", help="run a ready-made job on the company dataset"
    )
    run.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see the list command"
    )
    run.add_argument("data_dir", help="folder that holds the dataset's tables")
    run.add_argument(
        "--output-dir",
        help="where to publish the result; without it, some rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a further parameter of the job",
    )
    run.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        action=_list
    )
    return parser


def _build(arguments: argparse.Namespace) -> None:
    spec = load_spec(arguments.spec)
    run_build(
        get_session(spec.app_name, spec.master),
        spec,
        arguments.data_dir,
        arguments.output_dir,
        stop_after_schemas=arguments.stop_after_schemas,
        resume=not arguments.no_resume,
    )


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    job_params = list(inspect.signature(job).parameters)[2:]
    options = dict(arguments.set)
    if unknown := options.keys() - job_params:
        raise ConfigError(
            f"{arguments.job} has no parameter {min(unknown)}; it has {', '.join(job_params) or 'none'}"
        )
    if "output_dir" in job_params:
        options.setdefault("output_dir", arguments.output_dir)
    result = job(get_session(arguments.job), arguments.data_dir, **options)
    if arguments.output_dir:
        publish_table(result, f"{arguments.output_dir}/result")
    else:
        result.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("graphdocs").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (ConfigError, HarvestError, HookError) as error:
        print(f"graphdocs: {error}", file=sys.stderr)
        return 1
    return 0
