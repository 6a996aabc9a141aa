"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from newsweir import storage
from newsweir.cli import batch, streams
from newsweir.cli.options import Commands
from newsweir.session import build_session


def build_parser(
    program: str = "newsweir",
    description: str = "Analyse news and forum feeds on Apache Spark.",
    registries: Sequence[Commands] = (batch.command, streams.command),
) -> argparse.ArgumentParser:
    """Build an argument parser with the subcommands from the given registries."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for registry in registries:
        registry.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    run_command(build_parser().parse_args(argv))


def run_command(args: argparse.Namespace) -> None:
    """Run a subcommand, then clean up its scratch tables."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsweir").setLevel(logging.INFO)
    spark = build_session(args.command)
    try:
        with storage.scratch_scope(spark):
            args.run(spark, args)
    except ValueError as error:
        raise SystemExit(f"newsweir {args.command}: {error}") from error
