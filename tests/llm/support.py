"""Synthetic texts and tables shared by the corpus operator tests."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.llm.recipe import TOKENIZER_FILE
from tests.support import data_folder, table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "digest",
        "size",
        "score",
        "count",
        "serial",
        "node",
        "root",
        "length",
        "ids",
        "start",
    ),
    *(
        "n_tokens",
        "epoch",
        "draw",
        "payload",
        "statistics",
        "low",
        "shard",
        "_part",
        "_before",
    ),
)


def random_text(num_words: int, seed: int = 0) -> str:
    """Generate text from random syllables, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "chi",
        "do",
        "el",
        "für",
        "ga",
        "ño",
        "ist",
        "ko",
        "lé",
        "mu",
        "th",
    ]
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (
        5,
        "It's   a <|endoftext|> text,\n\n\nwith\u00a0 gaps \u2003 and 😀 漢字 \x00 ends  ",
    ),
    (6, random_text(40_000, 1)),
    (7, random_text(50, 2)),
    (7, random_text(50, 2)),
    (8, random_text(50, 2)),
    (9, random_text(30, 3)),
    (9, random_text(30, 4)),
    (None, random_text(20, 5)),
    (None, random_text(50, 2)),
    (-(2**62), random_text(700, 6)),
    (2**62 + 1, random_text(5, 7)),
]


def documents(rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame with extra columns that expose column name collisions in the operators."""
    return table(schema, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other"))
    )


def read_generated_table(
    name: str, *columns: str, folder: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a generated table without Spark."""
    arrow_table = pq.read_table(
        f"{data_folder(folder)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def library_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    """Return reference token ids by encoding the full text directly with ``tokenizers``."""
    return _library(name).encode(text or "", add_special_tokens=False).ids


@cache
def _library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
