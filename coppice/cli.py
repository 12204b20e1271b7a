"""CLI that maps `coppice.commands` functions to subcommands and their parameters to options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coppice import commands
from coppice.catalog import public_functions
from coppice.errors import CoppiceError
from coppice.session import build_session
from coppice.tasks import TASKS, Task


def _get_task(name: str) -> Task:
    if name not in TASKS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(TASKS)}")
    return TASKS[name]


# Shared option definitions: an option has the same meaning in every command that accepts it.
_OPTIONS = {
    "address": {
        "help": "models:/<name>@<alias>, runs:/<run_id>/model or an artifact folder"
    },
    "alias": {"help": "the alias to move"},
    "calls": {"help": "Parquet table of tracking calls"},
    "data": {"help": "folder that holds the standard tables as <name>.parquet"},
    "files": {"help": "a folder of files, or a *.parquet table of path and content"},
    "ids": {"help": "columns that name rows and are no features, separated by commas"},
    "interval": {
        "help": "keep running, a batch every e.g. '1 minute'; else end when caught up"
    },
    "label": {"help": "the column to predict"},
    "metric": {"help": "the logged metric that ranks the runs"},
    "model_name": {"help": "name of a registered model"},
    "name": {"help": "name of a function in coppice.queries, such as roc_auc"},
    "new_store": {"help": "folder of an empty store"},
    "output": {"help": "folder for the job's tables and artifacts"},
    "pins": {"help": "folder of the table of pins, which is created if need be"},
    "place": {"help": "1 for the best run, 2 for the runner-up", "type": int},
    "prefix": {"help": "take only the files whose relative path starts with this"},
    "release": {
        "help": "a name for this release; give the same name to resume it after a stop"
    },
    "requests": {"help": "Parquet table of request_id and body"},
    "rows": {"help": "rows to score: a table or CSV input, or a JSON list of records"},
    "source": {"help": "folder in which Parquet files arrive"},
    "store": {"help": "folder of the run store and model registry"},
    "table": {
        "help": "*.parquet, a table written by load-csv, or a CSV file or folder"
    },
    "task": {"help": " or ".join(TASKS), "type": _get_task},
    "version": {"help": "a registered version of the model", "type": int},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coppice", description="Tabular classification on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in public_functions(commands).items():
        _add_command(
            subparsers.add_parser(name.replace("_", "-"), help=command.__doc__), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command, master, max_rows = (
        options.pop(name) for name in ("command", "master", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coppice").setLevel(logging.INFO)
    try:
        results = command(build_session(master), **options)
    except CoppiceError as error:
        print(f"coppice: {error}", file=sys.stderr)
        return 1
    for result in results if isinstance(results, tuple) else [results]:
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(max_rows, truncate=False)
    return 0


def _add_command(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.description = command.__doc__
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        kwargs = {"required": True} if is_required else {"default": parameter.default}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, **kwargs, **_OPTIONS[parameter.name])
