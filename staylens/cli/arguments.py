"""CLI subcommand definitions, arguments and defaults."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta

from staylens.catalog import get_optional_parameters, get_builtin_queries
from staylens.cli import commands
from staylens.plans.cities.questions import DEFAULT_RANGE
from staylens.plans.cities.windows import WINDOW_LENGTH
from staylens.plans.ingest.publish import TICK
from staylens.plans.periods import TimeRange
from staylens.sources.topics import EARLIEST, LATEST, StartingOffsets
from staylens.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
)
from staylens.streaming.service import QUERY_NAMES

Command = Callable[[Namespace], None]
ArgumentGroup = Callable[[ArgumentParser], None]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = ArgumentParser(
        prog="staylens",
        description="Clickstream analytics for a lodging site, on Apache Spark.",
        epilog="An argument @FILE is replaced by the file's lines, which keeps credentials off the command line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit's choice"
    )
    parser.add_argument("--conf", **_key_value_option_kwargs("a Spark setting"))
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *groups: ArgumentGroup) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_group in groups:
            add_group(subparser)

    add_command("flatten", commands.flatten, _add_jsonl_args, _add_csv_args)
    add_command(
        "publish",
        commands.publish_files,
        _add_csv_args,
        _topic,
        _add_anchor_args,
        _add_pacing_args,
    )
    add_command("peek", commands.peek, _topic, _add_display_args)
    add_command(
        "consume",
        commands.consume,
        _topic,
        _folder,
        _add_streaming_args,
        _add_decoding_args,
    )
    add_command(
        "serve",
        commands.serve,
        _topic,
        _folder,
        _add_mongodb_args,
        _add_streaming_args,
        _add_statistics_args,
    )
    add_command("stats", commands.stats, _folder, _add_mongodb_args, _add_display_args)
    add_command(
        "status", commands.status, _folder, _add_trigger_args, _add_display_args
    )
    add_command(
        "ask",
        commands.ask,
        _folder,
        _add_mongodb_args,
        _add_document_args,
        _add_time_range_args,
        _add_display_args,
    )
    add_command(
        "chain",
        commands.chain,
        _add_csv_args,
        _folder,
        _add_anchor_args,
        _add_display_args,
    )
    add_command("list", commands.list_queries)
    add_command("query", commands.query, _add_query_subcommands)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as ``5s``, ``50m``, ``1.5h`` or ``2d``."""
    try:
        return timedelta(**{_DURATION_UNITS[text[-1:]]: float(text[:-1])})
    except (KeyError, ValueError):
        raise ArgumentTypeError(
            f"{text!r} is no duration like 5s, 50m, 1.5h or 2d"
        ) from None


def time_range(text: str) -> TimeRange:
    """Parse a ``START/END`` pair of ISO timestamps."""
    start, end = map(datetime.fromisoformat, text.split("/"))
    return TimeRange(start, end)


def starting_offsets(text: str) -> StartingOffsets:
    """Parse ``earliest``, ``latest`` or a JSON object mapping each partition to its starting offset."""
    if text in (EARLIEST, LATEST):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _key_value_option_kwargs(help_text: str) -> dict:
    return {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


def _add_jsonl_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "jsonl_path", help="a file or folder of nested JSON Lines events"
    )


def _add_csv_args(parser: ArgumentParser) -> None:
    parser.add_argument("csv_path", help="a file or folder of flat CSV events")


def _topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "topic", help="a folder, or with --kafka the name of a Kafka topic"
    )
    parser.add_argument(
        "--kafka", metavar="HOST:PORT", help="the Kafka bootstrap servers"
    )
    parser.add_argument(
        "--kafka-option",
        **_key_value_option_kwargs("an option for the Kafka connector"),
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "folder",
        help="where stores, checkpoints and progress are kept; all executors must reach it",
    )


def _add_mongodb_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mongodb",
        metavar="URI",
        help="keep the two stores in MongoDB rather than in the folder",
    )
    parser.add_argument(
        "--database",
        default="staylens",
        help="the MongoDB database (default: %(default)s)",
    )


def _add_anchor_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--anchor",
        type=datetime.fromisoformat,
        help="the new time of the first event (default: now)",
    )


def _add_pacing_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--paced",
        action="store_true",
        help="send each timed event when its new time comes",
    )
    parser.add_argument(
        "--tick",
        type=duration,
        default=TICK,
        help="the step of a paced replay (default: 5s)",
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger",
        type=duration,
        default=DEFAULT_TRIGGER,
        help="time between batches (default: 10m)",
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    _add_trigger_args(parser)
    parser.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW_TRIGGER,
        help="process what is waiting and stop",
    )
    parser.add_argument(
        "--offsets",
        type=starting_offsets,
        default=EARLIEST,
        help='where to begin without a checkpoint: earliest (default), latest or like {"0": 120, "1": 98}',
    )


def _add_decoding_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a message that is not well-formed JSON",
    )


def _add_statistics_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only",
        nargs="+",
        choices=QUERY_NAMES,
        default=(),
        help="run just these queries",
    )
    parser.add_argument(
        "--window",
        type=duration,
        default=WINDOW_LENGTH,
        help="the window length (default: 50m)",
    )
    parser.add_argument(
        "--lateness",
        type=duration,
        default=DEFAULT_LATENESS,
        help="watermark delay (default: 30m)",
    )
    parser.add_argument(
        "--strict-price",
        action="store_true",
        help="read total_price only if it is a bare number",
    )
    parser.add_argument(
        "--console-rows",
        type=int,
        help="print only this many changed windows a batch (default: all)",
    )


def _add_document_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--documents",
        action="store_true",
        help="the folder holds events as flat JSON documents",
    )


def _add_time_range_args(parser: ArgumentParser) -> None:
    for bound, default in (("start", DEFAULT_RANGE.start), ("end", DEFAULT_RANGE.end)):
        help_text = f"the {bound} of the range, included; UTC unless it has an offset (default: %(default)s)"
        parser.add_argument(
            f"--{bound}", type=datetime.fromisoformat, default=default, help=help_text
        )


def _add_query_subcommands(parser: ArgumentParser) -> None:
    """Add a subcommand for each built-in query, with a flag for each optional parameter."""
    kwargs_by_type = {
        bool: {"action": BooleanOptionalAction, "help": "default: %(default)s"},
        int: {"type": int, "help": "default: %(default)s"},
        date | None: {"type": date.fromisoformat, "help": "an ISO date"},
        date: {
            "type": date.fromisoformat,
            "help": "an ISO date (default: %(default)s)",
        },
        datetime: {
            "type": datetime.fromisoformat,
            "help": "an ISO time (default: %(default)s)",
        },
        timedelta: {
            "type": duration,
            "help": "a duration like 5s, 50m or 2d (default: %(default)s)",
        },
        TimeRange: {
            "type": time_range,
            "metavar": "START/END",
            "help": "two ISO times, both included",
        },
        str
        | None: {
            "help": "where the job keeps what it stores (default: a new folder in the shared one)"
        },
    }
    subparsers = parser.add_subparsers(
        required=True, metavar="NAME", help="one of the names under 'list'"
    )
    for name, query in get_builtin_queries().items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        for parameter in get_optional_parameters(query):
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameter.default, **kwargs_by_type[parameter.annotation]
            )
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        _add_display_args(subparser)


def _add_display_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    )
