"""Pack documents into training sequences, splitting only those longer than a sequence."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm.bin_packing import Pattern, plan_bins
from newsweir.llm.ordering import with_offsets
from newsweir.llm.ragged import Ragged, ragged_ranges
from newsweir.llm.tasks import Columns, map_in_slices, create_local_dataframe
from newsweir.llm.tokenizing import ENCODING_BYTES, Tokenizer
from newsweir.llm.words import sanitize_text
from newsweir.storage import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
_SLOTS_SCHEMA = (
    "size bigint, first_rank bigint, end_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint"
)

# Approximate size of a piece's metadata columns, measured in token ids.
_PLACE_TOKENS = 32


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each piece has an index, its
    ``start`` in the document, its ``length``, its ``ids`` as an array of ``tokenizer.id_type``, and
    a checksum of those ids encoded as 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are processed normally. Other columns are ignored.
    """
    tokenizer.require_id(end_id)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode(batch["text"]).padded(end_id)
        piece_indices = ragged_ranges(0, -(-ids.lengths // capacity))
        doc_indices = piece_indices.owners()
        first_lengths = (ids.lengths - 1) % capacity + 1
        starts = np.maximum(
            first_lengths[doc_indices] + (piece_indices.values - 1) * capacity, 0
        )
        pieces = Ragged(
            ids.values, np.append(ids.bounds[doc_indices] + starts, len(ids.values))
        )
        metadata = [
            batch["doc_id"].take(doc_indices),
            piece_indices.values,
            starts,
            pieces.lengths,
        ]
        return [*metadata, pieces.checksums(), pieces.to_binary()]

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_in_slices(texts, split_batch, PIECES_SCHEMA, ENCODING_BYTES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming for the fewest sequences.

    The planner receives only the length histogram. It fixes the dominant sequences and packs the
    rest by best fit, across the whole corpus rather than per partition. The n-th piece of each
    length, in hash order, is assigned the n-th slot of that length, so the result does not depend
    on the input partitioning. Empty input returns no rows.

    Args:
        pieces: Output of ``split_into_pieces``; other columns are dropped. Materialized once and
            shuffled once, so drop ``ids`` first if only the layout is needed.
        capacity: Maximum number of tokens per sequence.

    Raises:
        ValueError: If the length of a piece is not between 1 and ``capacity``.
    """
    pieces = materialize(
        pieces.select([name for name in _PIECE_COLUMNS if name in pieces.columns])
    )
    slots = _build_slots(
        pieces.sparkSession, plan_bins(_compute_size_histogram(pieces, capacity))
    )
    key_cols = ["doc_id", "piece", "start", "ids_crc32"]
    # Weight by size: full-length pieces are rare but may contain most of the tokens.
    load = F.col("length") + _PLACE_TOKENS if "ids" in pieces.columns else 1
    ranked = with_offsets(
        pieces, ["length"], F.xxhash64(*key_cols), key_cols, F.lit(1), load
    )

    join_condition = F.expr(
        "length = size AND _before >= first_rank AND _before < end_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition).select(
        *pieces.columns,
        F.expr("first_sequence + (_before - first_rank) div copies").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (_before - first_rank) % copies * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``: ``doc_ids``, ``lengths`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _compute_size_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have between 1 and {capacity} tokens."
        )
    return counts


def _build_slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build a lookup table of rank ranges by piece size and pattern, with a few rows per size."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for items, num_bins in patterns:
        offset = 0
        for size, copies in items:
            end_rank = next_rank[size] + copies * num_bins
            rows.append((size, next_rank[size], end_rank, copies, sequence_id, offset))
            next_rank[size] = end_rank
            offset += size * copies
        sequence_id += num_bins
    return create_local_dataframe(spark, rows, _SLOTS_SCHEMA)
