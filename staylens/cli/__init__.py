"""The ``staylens`` CLI for running pipeline stages and built-in queries."""

import logging
from collections.abc import Sequence

from staylens.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    options.run(options)
