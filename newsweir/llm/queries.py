"""Named queries that apply each operator, with the production settings, to a whole table.

Each takes a Spark session and a data directory. Any output files are written to scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm import (
    near_duplicates,
    packing,
    recipe,
    secret_scans,
    token_files,
    top_k,
    warc,
)
from newsweir.llm.recipe import read_table
from newsweir.llm.token_counts import count_tokens
from newsweir.storage import materialize, scratch_folder

TOKEN_LIMIT = 1024
TOKEN_FILE_END_ID = 2
NEIGHBOURS = 5
QUERY_ID_STEP = 50


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache, and flag long ones."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, recipe.tokenizer(spark), scratch_folder(spark, "counts")
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five others by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k.top_k(queries, vectors, NEIGHBOURS, skip_own_id=True)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    pieces = recipe.tokenize_and_split(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.drop("ids"), recipe.SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on an 80% split of the labels and score every document."""
    document_stats = materialize(
        recipe.compute_document_statistics(read_table(spark, data_dir, "documents"))
    )
    model = recipe.fit_quality_model(
        document_stats, read_table(spark, data_dir, "labels")
    )
    scored = document_stats.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, lengths and checksums."""
    documents = read_table(spark, data_dir, "documents")
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        documents, folder, recipe.tokenizer(spark), TOKEN_FILE_END_ID
    )
    tokens = token_files.read_token_files(spark, folder)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return near_duplicates.find_classes(read_table(spark, data_dir, "documents"))


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return record metadata read back through the index."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_records(warc.read_index(spark, folder), folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of fixed-pattern matches.

    Each span covers the full match, so an assignment's span starts at its keyword.
    """
    documents = read_table(spark, data_dir, "documents")
    matches = documents.select(
        "doc_id", recipe.fit_secret_scanner(documents).spans().alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span["kind"], span["match_start"], span["end"]
            ),
        )
        return F.array_join(parts, ",")

    return matches.select(
        "doc_id",
        *map(count_spans, secret_scans.PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scans.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
        count_spans(secret_scans.LEARNED_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their targets and return the number of words used from each document."""
    return recipe.mix(read_table(spark, data_dir, "documents")).usage()
