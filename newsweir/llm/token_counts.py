"""Count tokens using a cache keyed by text digest, to avoid tokenizing the same text twice."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.llm.tasks import Columns, map_in_slices
from newsweir.llm.tokenizing import ENCODING_BYTES, Tokenizer
from newsweir.llm.words import sanitize_text
from newsweir.operators.lookups import broadcast_if_small, join_null_safe

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` for every input row.

    The cache is keyed by tokenizer version and the SHA-256 of the normalized text. Cache misses are
    deduplicated and tokenized, and their counts are appended to the cache. The lookup shuffles only
    digests, so no text is shuffled when there are no misses.

    Null text is treated as empty and has no tokens. Texts are never truncated. Duplicate rows and
    rows with a null id each get a count. Other columns are ignored.

    Args:
        documents_df: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer: Tokenizer used to encode the texts.
        cache_dir: Shared cache directory, created if needed. Supports concurrent appends.
        normalize: Applied before a text is hashed, measured and tokenized. By default only nulls
            and invalid UTF-8 are normalized, which cannot change a count.
    """
    spark = documents_df.sparkSession
    version_dir = f"{cache_dir}/tokenizer={tokenizer.version}"
    storage.make_folder(spark, version_dir)
    text = sanitize_text(normalize(sanitize_text())) if normalize else sanitize_text()
    texts_df = documents_df.select("doc_id", text.alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    digests_df = storage.materialize(
        texts_df.select(
            "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), digest
        )
    )
    # Deduplicate after the join, since concurrent jobs may have cached the same count twice.
    lookup_df = storage.materialize(
        digests_df.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(_read_cached_counts(spark, version_dir), "digest", "left")
        .groupBy("digest", "doc_id")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    misses_df = lookup_df.filter(F.col("n_tokens").isNull())
    hits_df = lookup_df.filter(F.col("n_tokens").isNotNull())
    counts_df = hits_df.select("digest", "n_tokens", F.lit(True).alias("cached"))

    if num_misses := misses_df.count():
        # Join against the smaller id set: the ids to tokenize or, with a cold cache, those to skip.
        filter_ids_df = misses_df.select("doc_id")
        join_type = "left_semi"
        if 2 * num_misses > digests_df.count():
            skip_ids_df = join_null_safe(
                digests_df.select("doc_id"), filter_ids_df, ["doc_id"], "left_anti"
            )
            filter_ids_df = storage.materialize(skip_ids_df)
            join_type = "left_anti"
        uncached_df = join_null_safe(
            texts_df, broadcast_if_small(filter_ids_df), ["doc_id"], join_type
        )
        # Duplicate ids pull in extra texts, so deduplicate and write only the cache misses.
        new_counts_df = _compute_token_counts(
            uncached_df.select(digest, "text"), tokenizer
        ).dropDuplicates(["digest"])
        output_dir = f"{version_dir}/{storage.timestamp_name()}-{uuid4().hex}"
        with storage.publishing(spark, output_dir) as staging_dir:
            new_counts_df.join(misses_df, "digest", "left_semi").write.parquet(
                staging_dir
            )
        counts_df = counts_df.union(
            _read_cached_counts(spark, output_dir).withColumn("cached", F.lit(False))
        )

    # Both sides are plain scans, so Spark can split partitions skewed by heavily duplicated texts.
    return digests_df.join(counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir, recursiveFileLookup=True)


def _compute_token_counts(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return [batch["digest"], tokenizer.encode(batch["text"]).lengths]

    return map_in_slices(texts_df, count_batch_tokens, CACHE_SCHEMA, ENCODING_BYTES)
