"""Subcommand registration and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from newsweir import schemas
from newsweir.functions.entities import LEAD_CHARS
from newsweir.operators.terms import StopList
from newsweir.sources.tables import read_parquet

Option = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], None]


class Commands:
    """Decorator that registers functions as subcommands, using their names and docstrings."""

    def __init__(self) -> None:
        self._declared: list[tuple[Runner, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Runner], Runner]:
        def register(runner: Runner) -> Runner:
            self._declared.append((runner, options))
            return runner

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add the registered subcommands to an ``argparse`` parser's subparsers."""
        for runner, options in self._declared:
            name = runner.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=runner.__doc__, description=runner.__doc__
            )
            parser.set_defaults(run=runner)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def required(flag: str, help_text: str) -> Option:
    """Define a required option."""
    return flag, {"required": True, "help": help_text}


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional flag or a positional argument."""
    return flag, {"help": help_text, **kwargs}


OUTPUT = required("--output", "folder that the job writes into")
TAGGER = required(
    "--tagger", "names:PATH, spacy:MODEL, python:MODULE:FUNCTION or a saved tagger"
)
STOP_WORDS = required("--stop-words", "Parquet table of stop words")
TOPICS = required("--topics", "folder of the topics table")
ENTITIES = required("--entities", "folder of the entities table")
KEEP_ORDER = optional(
    "--keep-order", "sort the output like the input", action="store_true"
)
WHOLE_TEXT = optional(
    "--whole-text",
    f"look for entities beyond the first {LEAD_CHARS} characters",
    action="store_const",
    dest="lead_chars",
    const=None,
    default=LEAD_CHARS,
)


def load_stop_list(spark: SparkSession, args: Namespace) -> StopList:
    """Load the stop word table specified by ``--stop-words``."""
    return StopList(read_parquet(spark, args.stop_words, schemas.STOP_WORDS))
