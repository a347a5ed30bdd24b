"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from streakline.cli.arguments import build_parser
from streakline.cli.commands import run
from streakline.session import session_builder

log = logging.getLogger(__name__)

_EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streakline").setLevel(logging.INFO)
    with session_builder().getOrCreate() as spark:
        try:
            run(spark, args)
        except KeyboardInterrupt:
            log.info("stopped; a streaming job resumes from its state folder")
            raise SystemExit(_EXIT_INTERRUPTED) from None
