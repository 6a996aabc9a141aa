"""Named entity recognition with pretrained Python models."""

import pkgutil
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import schemas
from newsweir.functions.entities import is_supported_label, truncate_text
from newsweir.models.entity_tagger import EntityTagger
from newsweir.operators.mentions import EntityDictionary, Tagger
from newsweir.sources.tables import read_parquet

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A model maps each input text to its entity spans: (start, exclusive end, label).
Span = tuple[int, int, str]
Model = Callable[[list[str]], Iterable[Iterable[Span]]]


@dataclass(frozen=True)
class PretrainedTagger:
    """Runs batch inference on texts. Each task calls ``load`` once; the model is not serialized."""

    load: Callable[[], Model]

    def mentions(
        self, texts: DataFrame, key: str, lead_chars: int | None = None
    ) -> DataFrame:
        """Extract entity mentions with a supported label, without a shuffle."""
        load_model = self.load

        @F.pandas_udf(
            "array<struct<start_char: int, entity_text: string, entity_label: string>>"
        )
        def find_entities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for batch in batches:
                yield pd.Series(map(_spans_to_mentions, batch, model(batch.tolist())))

        entities = find_entities(truncate_text(F.col("text"), lead_chars))
        return (
            texts.where(F.col("text") != "")
            .select(*texts.drop("text").columns, F.inline(entities))
            .where(is_supported_label(F.col("entity_label")))
        )


def load_tagger(spark: SparkSession, name: str) -> Tagger:
    """Load the tagger specified by ``name``.

    Accepts ``names:PATH`` for a Parquet dictionary, ``spacy:MODEL`` for a spaCy pipeline,
    ``python:MODULE:FUNCTION`` for a function that returns a ``Model``, or the directory of a saved
    ``EntityTagger``. spaCy and the function must be installed on the executors.
    """
    scheme, _, target = name.partition(":")
    if scheme == "names":
        return EntityDictionary(read_parquet(spark, target, schemas.ENTITY_NAMES))
    if scheme == "spacy":
        return PretrainedTagger(partial(_load_spacy, target))
    if scheme == "python":
        return PretrainedTagger(lambda: pkgutil.resolve_name(target)())
    return EntityTagger.load(spark, name)


def _spans_to_mentions(text: str, spans: Iterable[Span]) -> list[dict]:
    return [
        {"start_char": start, "entity_text": text[start:end], "entity_label": label}
        for start, end, label in spans
    ]


def _load_spacy(name: str) -> Model:
    try:
        import spacy
    except ImportError as error:
        raise RuntimeError(
            f"The model {name!r} needs spaCy on every executor."
        ) from error
    nlp = spacy.load(name)
    return lambda texts: (
        [(span.start_char, span.end_char, span.label_) for span in doc.ents]
        for doc in nlp.pipe(texts)
    )
