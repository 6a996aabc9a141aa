"""Production settings and steps shared by the named queries and the corpus pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm import mixing, packing, quality, secret_scans
from newsweir.llm.text_statistics import compute_text_statistics
from newsweir.llm.tokenizing import Tokenizer
from newsweir.sources.tables import read_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0

QUALITY_THRESHOLD = 0.3
HELD_OUT_ONE_IN = 5

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name], spread=True)


def tokenizer(spark: SparkSession) -> Tokenizer:
    """Load the production tokenizer from ``TOKENIZER_DIR``."""
    return Tokenizer.load(spark, TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether a document's label is held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``statistics``."""
    return documents.select(
        "doc_id", compute_text_statistics("text").alias("statistics")
    )


def fit_quality_model(
    document_stats: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the classifier on the statistics of labelled documents, excluding the holdout set."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.fit(document_stats.join(train_labels, "doc_id"))


def fit_secret_scanner(documents: DataFrame) -> secret_scans.SecretScanner:
    """Learn credential formats from the fixed-pattern matches in ``documents``."""
    return secret_scans.SecretScanner.learn(secret_scans.label_tokens(documents))


def mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan the source mix, assigning ``SOURCE_WEIGHTS`` to sources in round-robin order."""

    def assign_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mixing.mix_sources(documents, assign_weights, MIX_SHARE, MIX_EPOCHS)


def tokenize_and_split(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a training sequence."""
    encoder = tokenizer(documents.sparkSession)
    return packing.split_into_pieces(
        documents, encoder, SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
