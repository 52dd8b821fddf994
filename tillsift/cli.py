"""CLI entry point: parse a command, run it with a Spark session and return an exit code."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillsift import commands
from tillsift.catalogue import get_table_queries
from tillsift.models.classifiers import LABELS
from tillsift.plans.job import ReportJob
from tillsift.sources.sinks import SAVE_MODES
from tillsift.sources.tables import DELIVERED_TABLES

_log = logging.getLogger("tillsift")

RUN_FAILED, BAD_SETTINGS = 1, 2

_SESSION_DEFAULTS = {
    "spark.app.name": "tillsift",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# Maps optional environment variables to Spark properties.
_SPARK_SETTINGS = {
    "SPARK_APP_NAME": "spark.app.name",
    "SPARK_MASTER": "spark.master",
    "SPARK_SHUFFLE_PARTITIONS": "spark.sql.shuffle.partitions",
    "SPARK_UI_ENABLED": "spark.ui.enabled",
}
# argparse options by parameter name. A name has the same meaning in every command.
_PARAMETERS = {
    "batch_bytes": {
        "type": int,
        "help": "the most bytes of new files to take in one batch",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; otherwise end when caught up"
    },
    "feed": {"choices": commands.INGESTED_FEEDS},
    "files": {"help": "a file, folder, URI or pattern"},
    "first_day": {"type": date.fromisoformat, "help": "yyyy-mm-dd, included"},
    "from_history": {
        "help": "take the order lines from this store of `history`, reading only the year"
    },
    "job": {"choices": commands.STREAM_JOBS},
    "kept_by": {
        "choices": commands.STORES,
        "help": "the command or streaming job that keeps the store",
    },
    "last_day": {"type": date.fromisoformat, "help": "yyyy-mm-dd, included"},
    "mode": {
        "choices": SAVE_MODES,
        "help": "what to do if the output exists (default: %(default)s)",
    },
    "model": {"help": "the classifier's folder"},
    "name": {"help": "one of those that `tillsift list` shows"},
    "orders": {"help": "the order files: a folder, URI or pattern"},
    "output": {"help": "a Parquet folder for the result"},
    "payments": {"help": "the payment files: a folder, URI or pattern"},
    "rejects": {"help": "a new Parquet folder for the names of the refused files"},
    "store": {"help": "the folder that the job keeps between runs"},
    "table": {"choices": DELIVERED_TABLES},
    "tables": {
        "help": "the folder that holds pedidos.parquet, pagamentos.parquet and so on"
    },
    "task": {"choices": LABELS},
    "year": {"type": int, "help": "the year to cover"},
}


def main(
    argv: Sequence[str] | None = None,
    settings: Mapping[str, str] = os.environ,
    spark: SparkSession | None = None,
) -> int:
    """Run a command and return the exit code: 0, `RUN_FAILED` or `BAD_SETTINGS`.

    If `spark` is not provided, a session is started for the command and stopped afterwards.
    """
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in get_table_queries().items():
            print(f"{name:34} {_get_doc_summary(query)}")
        return 0

    try:
        run_command = (
            ReportJob.from_settings(settings).run
            if command == "report"
            else partial(command, **options)
        )
    except ValueError as error:
        _log.error("%s", error)
        return BAD_SETTINGS
    try:
        with _spark_session(spark, settings) as session:
            run_command(session)
    except commands.UsageError as error:
        _log.error("%s", error)
        return BAD_SETTINGS
    except Exception:
        _log.exception("The run failed")
        return RUN_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsift", description="Order and payment analytics on Spark."
    )
    parser.set_defaults(command="report")
    subparsers = parser.add_subparsers(title="commands", metavar="command")
    subparsers.add_parser(
        "report",
        help="Write the report from delivered files. This is the default.",
        description="Takes PEDIDOS_INPUT_PATH, PAGAMENTOS_INPUT_PATH, OUTPUT_PATH, REPORT_YEAR and "
        "WRITE_MODE from the environment.",
    )
    subparsers.add_parser("list", help="Name the queries.").set_defaults(command="list")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_arguments(
            subparsers.add_parser(
                name, help=_get_doc_summary(command), description=command.__doc__
            ),
            command,
        )
    return parser


def _add_command_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, **_PARAMETERS[parameter.name]
            )
        else:
            parser.add_argument(parameter.name, **_PARAMETERS[parameter.name])


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


@contextmanager
def _spark_session(
    given: SparkSession | None, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    if given is not None:
        yield given
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    overrides = {
        key: settings[name] for name, key in _SPARK_SETTINGS.items() if name in settings
    }
    with SparkSession.builder.config(
        map=_SESSION_DEFAULTS | overrides
    ).getOrCreate() as spark:
        yield spark
