"""Command-line interface. Each function in :mod:`coplay.commands` is a subcommand whose parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from coplay.commands import COMMANDS
from coplay.functions.measures import MEASURES
from coplay.operators.preferences import SCHEMES
from coplay.plans.daily import RunSettings
from coplay.queries.catalog import all_queries
from coplay.session import build_session
from coplay.sources.schemas import SchemaError

logger = logging.getLogger(__name__)

_INPUT_LOCATIONS_HELP = "Input tables are Parquet paths, tables written by another command, or table:db.name for the catalog."

# argparse option definitions, keyed by parameter name and shared by all commands.
OPTIONS: Mapping[str, Mapping[str, Any]] = {
    "log": {"help": "the usage log"},
    "ratings": {"help": "a table of userid, itemid and pref"},
    "lines": {"help": "a table of line_id and line_text"},
    "links": {"help": "a table of itemid1, itemid2 and similarity"},
    "rows": {"help": "a table of recommid, userid, itemid, pref and ts"},
    "snapshot": {"help": "rows that the store starts from if it doesn't exist yet"},
    "store": {"help": "folder of the recommendation store"},
    "table": {"help": "folder of a table written by another command"},
    "data": {"help": "folder that holds each input table as <name>.parquet"},
    "out": {"help": "folder to write to"},
    "users": {"help": "a table with a userid column"},
    "publish_as": {
        "help": "catalog table, such as db.name, that is to show the preferences"
    },
    "index": {
        "help": "name of a search index for which the run's upserts and deletes are written as requests"
    },
    "address": {
        "help": "address of the search server; without it the requests aren't sent"
    },
    "credentials": {
        "help": "local file that holds the value of the Authorization header"
    },
    "url": {
        "help": "address of a live index; without it the requests are written to files"
    },
    "load_name": {
        "help": "name under which a repeat replaces this load; without it only new files are loaded"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "start of the run, in UTC unless it has an offset",
    },
    "run_day": {"type": date.fromisoformat, "help": "day of the run"},
    "first_day": {"type": date.fromisoformat, "help": "first day, included"},
    "last_day": {"type": date.fromisoformat, "help": "last day, included"},
    "split_day": {
        "type": date.fromisoformat,
        "help": "first day that is held out of training",
    },
    "model_days": {
        "type": int,
        "help": "days of usage from which similarity is learned",
    },
    "scoring_days": {"type": int, "help": "days of usage from which users are scored"},
    "retention_days": {
        "type": int,
        "help": "days after which a stored recommendation expires",
    },
    "scheme": {"choices": list(SCHEMES), "help": "how usage becomes a preference"},
    "measure": {
        "help": f"one of {', '.join(MEASURES)}; any other name means the first"
    },
    "neighbours": {"type": int, "help": "neighbours kept per game"},
    "kept_fraction": {
        "type": float,
        "help": "share of a user's candidates that is recommended",
    },
    "exclude_seen": {
        "action": "store_true",
        "help": "never recommend a game that the user is scored from",
    },
    "length": {"type": int, "help": "games per list"},
    "segments": {"type": int, "help": "number of segments"},
    "redo": {"action": "store_true", "help": "also replace the days that are finished"},
    "every": {
        "help": "interval between batches, such as '5 minutes'; without it the job stops when caught up"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command. Exit with an error message if an input fails schema validation."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(args.pop("conf"))
    if "settings" in inspect.signature(command).parameters:
        args["settings"] = RunSettings(
            **{name: args.pop(name) for name in _get_option_defaults(RunSettings)}
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coplay").setLevel(logging.INFO)
    if catalog := args.pop("catalog"):
        spark_conf["spark.sql.catalogImplementation"] = catalog
    spark = build_session(settings=spark_conf)
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        logger.info(
            "intermediate results go to %s; delete that folder once this job has ended",
            checkpoint_dir,
        )
    try:
        command(spark, **args)
    except SchemaError as error:
        raise SystemExit(f"unusable input: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coplay", description="Item-to-item game recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_INPUT_LOCATIONS_HELP,
        )
        subparser.set_defaults(command=command, conf=[])
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--catalog",
            choices=["hive", "in-memory"],
            help="where table names are looked up",
        )
        for parameter, default in _get_option_defaults(command).items():
            option = {
                **OPTIONS[parameter],
                "required": default is inspect.Parameter.empty,
            }
            if default not in (inspect.Parameter.empty, None, False):
                option |= {
                    "default": default,
                    "help": f"{option['help']} (default: {default})",
                }
            subparser.add_argument(f"--{parameter.replace('_', '-')}", **option)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_option_defaults(func: Callable) -> dict[str, Any]:
    """Map the parameters exposed as CLI options to their defaults, expanding ``settings`` into the RunSettings fields."""
    defaults = {
        name: param.default
        for name, param in inspect.signature(func).parameters.items()
        if name != "spark"
    }
    if "settings" in defaults:
        del defaults["settings"]
        defaults |= _get_option_defaults(RunSettings)
    return defaults
