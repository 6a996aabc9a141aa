"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the documents schema. This module is part of ``newsweir.llm``.

Texts are never truncated. Null text is treated as empty: such documents form one duplicate cluster,
and source mixing excludes them because they have no words. A null source is treated as a separate
source, and rows without an id or a label are processed normally. Repeated rows count as duplicates,
and ties are broken by the smallest id. Other columns pass through unchanged until packing.
Empty input produces empty output, and without any labels the classifier rejects nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm import near_duplicates, packing, recipe
from newsweir.storage import materialized


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels table and filter out low-quality documents."""
    model = recipe.fit_quality_model(
        recipe.compute_document_statistics(docs),
        recipe.read_table(spark, sf_dir, "labels"),
    )
    return model.keep_good(docs, recipe.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No documents are dropped."""
    redacted = recipe.fit_secret_scanner(docs).redact("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero, one or two times."""
    return recipe.mix(docs).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence."""
    return packing.pack(recipe.tokenize_and_split(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialized(stage)(spark, docs, sf_dir)
    return last_stage(spark, docs, sf_dir)
