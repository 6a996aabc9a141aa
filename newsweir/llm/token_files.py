"""Read and write token ids in a compact binary format.

Ids are replaced by their frequency rank in the corpus and encoded with ``varbytes``, so the most
frequent take at most one data byte. A token file directory contains:

- ``ranks.u32``: the token id for each rank, as unsigned 32-bit integers.
- ``shards/*.svb``: the documents, sorted by ``doc_id`` when files are read in name order. Each file
  is a sequence of blocks. A block has a header followed by its documents' ids (int64), token
  counts (uint32), control bytes and data bytes.
- ``index``: a Parquet table with one row per block.

A header contains the magic bytes ``SVB1`` and five unsigned 32-bit integers: the document count,
the number of leading documents with a null id, the control and data sizes in bytes, and the CRC-32
of the block body. All integers are little-endian.
"""

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir import storage
from newsweir.llm import shards, varbytes
from newsweir.llm.ordering import with_id_ranges
from newsweir.llm.ragged import Ragged
from newsweir.llm.tasks import (
    Columns,
    map_partitions,
    map_in_slices,
    get_shuffle_partitions,
    slice_batches,
)
from newsweir.llm.tokenizing import ENCODING_BYTES, Tokenizer
from newsweir.llm.words import sanitize_text

INDEX_SCHEMA = (
    "file string, offset bigint, length bigint, first_doc_id bigint, last_doc_id bigint, "
    "start_in_file bigint, n_tokens bigint"
)
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

BLOCK_BYTES = 128 << 10
SHARD_TOKENS = 1 << 28

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4s5I")


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    eos_id: int,
    files: int | None = None,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to the new directory ``output_dir``.

    Texts are tokenized once, and only the compressed ids are shuffled and sorted. Null or empty
    text produces only the EOS token. Rows with a null id sort first. Rows with duplicate ids are
    all written, ordered by their encoded bytes. Empty input produces a directory with no shards.
    Other columns are ignored.

    Args:
        documents_df: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        output_dir: Output directory, published atomically.
        tokenizer: Tokenizer used to encode the texts.
        eos_id: End-of-sequence token id appended to each document.
        files: Maximum number of shards. Defaults to one per shuffle partition, or more if shards
            would otherwise exceed ``SHARD_TOKENS``.
    """
    spark = documents_df.sparkSession
    tokenizer.require_id(eos_id)
    with storage.scratch_scope(spark), storage.publishing(
        spark, output_dir
    ) as staging_dir:
        tokens_df = storage.materialize(
            _tokenize(documents_df, tokenizer, eos_id), "zstd"
        )
        counts = _count_ids(tokens_df, tokenizer)
        ids_by_rank = np.argsort(-counts, kind="stable")
        storage.write_bytes(
            spark, f"{staging_dir}/ranks.u32", ids_by_rank.astype("<u4").tobytes()
        )

        files = files or max(
            get_shuffle_partitions(spark), math.ceil(counts.sum() / SHARD_TOKENS)
        )
        sharded_df = with_id_ranges(tokens_df, "doc_id", files, "shard")
        sorted_df = (
            _compress(
                sharded_df, np.argsort(ids_by_rank).astype("<u4"), tokenizer.id_type
            )
            .repartitionById(files, "shard")
            .sortWithinPartitions("doc_id", "n_tokens", "control", "data")
        )
        shards.write_shards(sorted_df, staging_dir, ".svb", _write_blocks, INDEX_SCHEMA)


def read_token_files(
    spark: SparkSession, input_dir: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally limited to the inclusive id range ``between``.

    Each row has ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    ids_by_rank = np.frombuffer(
        storage.read_bytes(spark, f"{input_dir}/ranks.u32"), "<u4"
    )

    def parse_blocks(
        entries: pa.RecordBatch, blocks: list[memoryview]
    ) -> Iterator[Columns]:
        for token_offset, block in zip(
            entries["start"].to_pylist(), blocks, strict=True
        ):
            doc_ids, ranks = decode_block(block)
            token_ids = Ragged(ids_by_rank.take(ranks.values), ranks.bounds)
            yield [
                doc_ids,
                token_offset + token_ids.bounds[:-1],
                token_ids.lengths,
                token_ids.to_binary(),
            ]

    index_df = _with_token_offsets(shards.read_index(spark, input_dir, INDEX_SCHEMA))
    if between is None:
        return shards.read_ranges(index_df, input_dir, parse_blocks, TOKENS_SCHEMA)
    min_id, max_id = between
    within_upper_bound = F.col("first_doc_id").isNull() | (
        F.col("first_doc_id") <= max_id
    )
    index_df = index_df.filter(within_upper_bound & (F.col("last_doc_id") >= min_id))
    tokens_df = shards.read_ranges(index_df, input_dir, parse_blocks, TOKENS_SCHEMA)
    return tokens_df.filter(F.col("doc_id").between(min_id, max_id))


def decode_block(block: bytes | memoryview) -> tuple[pa.Array, Ragged]:
    """Decode a block into its document ids and each document's token ranks."""
    magic, num_docs, num_null_ids, control_size, _, checksum = _HEADER.unpack_from(
        block
    )
    body = np.frombuffer(block, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("A block of a token file is damaged.")
    section_ends = np.cumsum([8 * num_docs, 4 * num_docs, control_size])
    doc_ids, lengths, control, data = np.split(body, section_ends)
    ranks = varbytes.decode(control, data, lengths.view("<u4").astype(np.int64))
    return (
        pa.array(doc_ids.view("<i8").copy(), mask=np.arange(num_docs) < num_null_ids),
        ranks,
    )


def _tokenize(documents_df: DataFrame, tokenizer: Tokenizer, eos_id: int) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            tokenizer.encode(batch["text"]).padded(eos_id).to_binary(),
        ]

    texts_df = documents_df.select("doc_id", sanitize_text().alias("text"))
    return map_in_slices(
        texts_df, encode_batch, "doc_id bigint, ids binary", ENCODING_BYTES
    )


def _count_ids(tokens_df: DataFrame, tokenizer: Tokenizer) -> np.ndarray:
    vocab_size = tokenizer.size
    id_dtype = tokenizer.id_type

    def count_partition_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, 1 << 20):
            counts += np.bincount(
                Ragged.of_bytes(batch["ids"], id_dtype).values, minlength=vocab_size
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_partitions(
        tokens_df.select("ids"), count_partition_ids, "id int, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compress(
    tokens_df: DataFrame, ranks_by_id: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    def compress_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = Ragged.of_bytes(batch["ids"], id_dtype)
        control, data = varbytes.encode(
            Ragged(ranks_by_id.take(token_ids.values), token_ids.bounds)
        )
        return [
            batch["shard"],
            batch["doc_id"],
            token_ids.lengths,
            control.to_binary(),
            data.to_binary(),
        ]

    schema = "shard int, doc_id bigint, n_tokens bigint, control binary, data binary"
    return map_in_slices(tokens_df, compress_batch, schema)


def _write_blocks(
    batches: Iterator[pa.RecordBatch], file: shards.ShardFile
) -> Iterator[Columns]:
    entries, token_offset = [], 0
    for batch in slice_batches(batches, BLOCK_BYTES):
        doc_ids = batch["doc_id"]
        lengths = batch["n_tokens"].to_numpy()
        control, data = (
            Ragged.of_bytes(batch[name]).values for name in ("control", "data")
        )
        sections = [
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            lengths.astype("<u4"),
        ]
        body = b"".join([*sections, control, data])
        sizes = (len(doc_ids), doc_ids.null_count, len(control), len(data))
        block = _HEADER.pack(_MAGIC, *sizes, zlib.crc32(body)) + body

        first_id = doc_ids[0].as_py()
        last_id = doc_ids[-1].as_py()
        num_tokens = int(lengths.sum())
        entries.append(
            (
                file.name,
                file.append(block),
                len(block),
                first_id,
                last_id,
                token_offset,
                num_tokens,
            )
        )
        token_offset += num_tokens
    yield list(zip(*entries, strict=True))


def _with_token_offsets(index_df: DataFrame) -> DataFrame:
    """Add each block's global token offset. The window and broadcast use only one row per file."""
    file_totals_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    joined_df = index_df.join(
        F.broadcast(file_totals_df.select("file", file_start.alias("before"))), "file"
    )
    return joined_df.withColumn("start", F.col("before") + F.col("start_in_file"))
