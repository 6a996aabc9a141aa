"""Command-line interface for the corpus operators: ``python -m newsweir.llm COMMAND``."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from newsweir.cli import build_parser, options, run_command
from newsweir.cli.options import optional, required
from newsweir.llm import (
    mixing,
    near_duplicates,
    packing,
    recipe,
    token_counts,
    top_k,
    warc,
)
from newsweir.llm.fingerprints import fingerprint
from newsweir.llm.token_files import write_token_files
from newsweir.llm.tokenizing import Tokenizer

command = options.Commands()

_OUTPUT = required("--output", "new folder for the result")
_DOCUMENTS = (required("--input", "Parquet table with doc_id and text"), _OUTPUT)
_TOKENIZER = optional(
    "--tokenizer", "file in TOKENIZER_DIR", default=recipe.TOKENIZER_FILE
)
_END_ID = optional("--end-id", "id that closes each document", type=int, required=True)


@command(
    *_DOCUMENTS, _TOKENIZER, required("--cache", "folder of stored counts; reuse it")
)
def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count each document's tokens, tokenizing only uncached texts."""
    documents = spark.read.parquet(args.input)
    tokenizer = Tokenizer.load(spark, args.tokenizer)
    _write_output(token_counts.count_tokens(documents, tokenizer, args.cache), args)


@command(*_DOCUMENTS, _TOKENIZER, _END_ID)
def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the documents' token ids as compact binary files."""
    documents = spark.read.parquet(args.input)
    tokenizer = Tokenizer.load(spark, args.tokenizer)
    write_token_files(documents, args.output, tokenizer, args.end_id)


@command(
    *_DOCUMENTS,
    _TOKENIZER,
    _END_ID,
    optional(
        "--capacity", "tokens in a sequence", type=int, default=recipe.SEQUENCE_TOKENS
    ),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Pack the documents into training sequences."""
    documents = spark.read.parquet(args.input)
    tokenizer = Tokenizer.load(spark, args.tokenizer)
    chunks_df = packing.split_into_pieces(
        documents, tokenizer, args.capacity, args.end_id
    )
    _write_output(
        packing.assemble_sequences(packing.pack(chunks_df, args.capacity)), args
    )


@command(
    *_DOCUMENTS,
    required("--labels", "Parquet table with doc_id and quality"),
    optional(
        "--threshold",
        "least score to keep",
        type=float,
        default=recipe.QUALITY_THRESHOLD,
    ),
)
def keep_quality(spark: SparkSession, args: Namespace) -> None:
    """Train a quality model on the labels and filter documents by score."""
    documents = spark.read.parquet(args.input)
    model = recipe.fit_quality_model(
        recipe.compute_document_statistics(documents), spark.read.parquet(args.labels)
    )
    _write_output(model.keep_good(documents, args.threshold), args)


@command(*_DOCUMENTS)
def dedup(spark: SparkSession, args: Namespace) -> None:
    """Remove exact and near duplicates, keeping one document per cluster."""
    _write_output(
        near_duplicates.drop_near_duplicates(spark.read.parquet(args.input)), args
    )


@command(*_DOCUMENTS)
def redact(spark: SparkSession, args: Namespace) -> None:
    """Replace the secrets in each text with a placeholder."""
    documents = spark.read.parquet(args.input)
    _write_output(
        documents.withColumn("text", recipe.fit_secret_scanner(documents).redact()),
        args,
    )


@command(*_DOCUMENTS)
def fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Compute the quartile fingerprint of each document."""
    documents = spark.read.parquet(args.input)
    _write_output(
        documents.select("doc_id", fingerprint("text").alias("fingerprint")), args
    )


@command(
    *_DOCUMENTS,
    optional(
        "weights", "any other source is left out", nargs="+", metavar="NAME=WEIGHT"
    ),
    optional(
        "--share",
        "size of the mix, as a multiple of the input",
        type=float,
        default=1.0,
    ),
    optional("--epochs", "how often a source may be used", type=float, default=1.0),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents to match the target source weights."""
    pairs = (pair.rsplit("=", 1) for pair in args.weights)
    weights = {source: float(weight) for source, weight in pairs}
    documents = spark.read.parquet(args.input)
    _write_output(
        mixing.mix_sources(documents, weights, args.share, args.epochs).repeat(
            documents
        ),
        args,
    )


@command(
    required("--input", "Parquet table with vec_id and embedding"),
    required("--queries", "another such table"),
    optional("-k", "matches for each query", type=int, default=5),
    _OUTPUT,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Find each query's top-k matches by the inner product of quantized embeddings."""
    queries_df, candidates_df = (
        spark.read.parquet(path).select(
            "vec_id", top_k.quantize("embedding").alias("vector")
        )
        for path in (args.queries, args.input)
    )
    _write_output(top_k.top_k(queries_df, candidates_df, args.k), args)


@command(required("--input", "Parquet table with page_id, url and html"), _OUTPUT)
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages as WARC files with an index."""
    warc.write_archives(spark.read.parquet(args.input), args.output)


@command(
    required("--input", "what write-warc wrote"),
    optional("--where", "SQL condition on the index", default="true"),
    _OUTPUT,
)
def read_warc(spark: SparkSession, args: Namespace) -> None:
    """Read the WARC records whose index entries match the filter."""
    filtered_index_df = warc.read_index(spark, args.input).filter(args.where)
    _write_output(warc.read_records(filtered_index_df, args.input), args)


def main(argv: list[str] | None = None) -> None:
    """Run one subcommand."""
    parser = build_parser("newsweir.llm", "Prepare a corpus for training.", [command])
    run_command(parser.parse_args(argv))


def _write_output(df: DataFrame, args: Namespace) -> None:
    df.write.parquet(args.output)


if __name__ == "__main__":
    main()
