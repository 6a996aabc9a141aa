"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The van der Corput sequence, mapped through the sources' cumulative shares, assigns a
source to each slot of the mix, and a source's n-th slot receives its n-th block. Any contiguous
range of the mix therefore matches the target proportions to within a few blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm.ordering import with_offsets
from newsweir.llm.ragged import Ragged
from newsweir.llm.tasks import Columns, map_in_slices, create_local_dataframe
from newsweir.llm.words import WORD_PATTERN, find_runs, sanitize_text
from newsweir.operators.lookups import join_null_safe, collect_if_small
from newsweir.storage import materialize

Source = str | None
Weights = Mapping[Source, float]

BLOCK_WORDS = 1024

# Source quotas are computed on the driver and broadcast. Exceeding this limit raises an error
# rather than dropping sources.
MOST_SOURCES = 200_000

_SOURCES_SCHEMA = "source string, source_no int, source_size bigint, target double, quota bigint, epochs int"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    Attributes:
        spans: The document spans in the mix. Each row places ``words`` words, starting at
            ``first_word``, at ``offset`` in the block assigned to ``slot``. Rows also include
            ``doc_id``, ``source`` and ``epoch``.
        sized: Each input row with its word count (``size``) and source-level statistics.
    """

    spans: DataFrame
    sized: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every row."""
        sampled_words_df = self.spans.groupBy("serial").agg(
            F.sum("words").alias("taken")
        )
        usage_df = self.sized.join(sampled_words_df, "serial", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def repeat(self, documents: DataFrame) -> DataFrame:
        """Return each document in full, once per epoch that samples at least half of its words.

        An epoch samples a prefix of its source's random order, so its maximum ``draw`` serves as
        the cutoff for every row. This avoids shuffling the text. Rows with the same id and text are
        selected together.
        """
        document_epochs_df = self.spans.groupBy(
            "source", "epoch", "serial", "draw", "size"
        ).agg(F.sum("words").alias("words"))
        cutoffs_df = (
            document_epochs_df.filter(2 * F.col("words") >= F.col("size"))
            .groupBy("source", "epoch")
            .agg(F.max("draw").alias("draw"))
        )
        temp_col_name = f"epoch_{uuid4().hex}"
        epochs_df = materialize(cutoffs_df.select(F.struct("*").alias(temp_col_name)))
        epoch = F.col(temp_col_name)
        sample_key = F.xxhash64(_document_hash(self.seed), epoch["epoch"])
        join_condition = F.col("source").eqNullSafe(epoch["source"]) & (
            sample_key <= epoch["draw"]
        )
        non_blank_df = documents.filter(F.col("text").rlike(WORD_PATTERN))
        return non_blank_df.join(F.broadcast(epochs_df), join_condition).drop(
            temp_col_name
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to an integer.

    The plan depends on the rows and the seed, not on partitioning. Null is treated as a regular
    source. Null, empty or blank texts have size 0 and are never sampled. Long texts span multiple
    blocks. Duplicate rows and rows without an id count as separate documents. Empty input produces
    an empty mix. Other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        weights: The weight of each source (0 if missing), or a function that returns these weights
            given the sources present, sorted by code point with null last.
        total_share: The size of the mix, as a multiple of the corpus size.
        max_epochs: Maximum passes over a source. Any excess is redistributed to the other sources.
        block_words: Number of words per block.
        seed: Random seed for the document order.

    Raises:
        ValueError: If there are more than ``MOST_SOURCES`` sources.
    """
    spark = documents.sparkSession
    doc_sizes_df = materialize(_compute_document_sizes(documents, seed))
    source_sizes = _collect_source_sizes(doc_sizes_df)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_quotas(source_sizes, weights, total_share, max_epochs)

    rows, block_counts = [], []
    for source_no, (source, size) in enumerate(source_sizes.items()):
        quota = min(round(targets[source]), math.floor(size * Fraction(max_epochs)))
        rows.append(
            (
                source,
                source_no,
                size,
                float(targets[source]),
                quota,
                -(-quota // (size or 1)),
            )
        )
        block_counts.append(-(-quota // block_words))
    sources_df = F.broadcast(create_local_dataframe(spark, rows, _SOURCES_SCHEMA))
    doc_sizes_df = join_null_safe(doc_sizes_df, sources_df, ["source"])
    spans_df = _split_into_blocks(doc_sizes_df, block_words).join(
        schedule_blocks(spark, block_counts), ["source_no", "block"]
    )
    return MixPlan(spans_df.drop("source_no", "block"), doc_sizes_df, seed)


def allocate_quotas(
    sizes: Mapping[Source, int], weights: Weights, total_share: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate words by weight, cap each source at ``max_epochs``, and redistribute the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(total_share) * sum(sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    # Sorting by size-to-weight ratio puts all capped sources before the uncapped ones.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        uncapped_target = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs) * sizes[source])
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def schedule_blocks(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """Assign ``blocks[n]`` slots to source n; return ``slot``, ``source_no`` and ``block``.

    The first 2 ** b van der Corput points, scaled by 2 ** b, are the bit-reversed integers below
    2 ** b. Each source is assigned one of those integers per block, and points beyond the last
    source are skipped, so slot counts are exact. A slot's rank is computed directly from its index,
    which avoids a sort.
    """
    boundaries = np.cumsum([0, *blocks])
    num_bits = int(boundaries[-1]).bit_length()

    def assign_slots(batch: pa.RecordBatch) -> Columns:
        steps = batch["id"].to_numpy()
        points = np.zeros_like(steps)
        for bit in range(num_bits):
            points |= (steps >> bit & 1) << (num_bits - 1 - bit)
        steps, points = steps[points < boundaries[-1]], points[points < boundaries[-1]]
        source_indices = np.searchsorted(boundaries, points, "right") - 1
        slots, lower_counts, upper_counts = (
            _count_earlier_points_below(boundary, steps, points, num_bits)
            for boundary in (
                boundaries[-1],
                boundaries[source_indices],
                boundaries[source_indices + 1],
            )
        )
        return [slots, source_indices, upper_counts - lower_counts]

    return map_in_slices(
        spark.range(1 << num_bits),
        assign_slots,
        "slot bigint, source_no int, block bigint",
    )


def _count_earlier_points_below(
    boundary: np.ndarray, steps: np.ndarray, points: np.ndarray, num_bits: int
) -> np.ndarray:
    """For each step, count the earlier van der Corput points below its ``boundary``.

    Earlier steps that first differ from the current step at a given bit have evenly spaced points.
    """
    counts = np.zeros_like(steps)
    for bit in range(num_bits):
        spacing = 1 << (num_bits - bit)
        min_points = points % (spacing // 2)
        counts += (steps >> bit & 1) * (
            (boundary - min_points + spacing - 1) // spacing
        )
    return counts


def _document_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), "text")


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.columns[:-1],
            np.diff(find_runs(Ragged.of_bytes(batch["text"])).bounds),
        ]

    texts_df = documents.select(
        "doc_id", "source", _document_hash(seed), sanitize_text().alias("text")
    )
    schema = "doc_id bigint, source string, identity bigint, size bigint"
    doc_sizes_df = map_in_slices(texts_df, count_words, schema)
    return doc_sizes_df.withColumn("serial", F.monotonically_increasing_id())


def _collect_source_sizes(doc_sizes_df: DataFrame) -> dict[Source, int]:
    totals = collect_if_small(
        doc_sizes_df.groupBy("source").agg(F.sum("size")), MOST_SOURCES
    )
    if totals is None:
        raise ValueError(
            f"There are more than {MOST_SOURCES} sources; group them first."
        )
    return dict(sorted(map(tuple, totals), key=lambda row: (row[0] is None, row[0])))


def _split_into_blocks(doc_sizes_df: DataFrame, block_words: int) -> DataFrame:
    """Concatenate each source's epochs up to its quota and split documents at block boundaries."""
    document_epochs_df = (
        doc_sizes_df.filter("size > 0 AND epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64("identity", "epoch"))
    )
    offsets_df = with_offsets(
        document_epochs_df,
        ["source_no", "epoch"],
        F.col("draw"),
        ["doc_id", "serial"],
        F.col("size"),
    )
    block_indices = F.expr(
        f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    )
    return (
        offsets_df.withColumn("start", F.expr("epoch * source_size + _before"))
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .filter("start < stop")
        .withColumn("block", F.explode(block_indices))
        .withColumn("low", F.greatest("start", F.col("block") * block_words))
        .withColumn("high", F.least("stop", (F.col("block") + 1) * block_words))
        .selectExpr(
            *(
                "source_no",
                "block",
                "serial",
                "draw",
                "size",
                "doc_id",
                "source",
                "epoch",
            ),
            *(
                "low - start AS first_word",
                "high - low AS words",
                f"low % {block_words} AS offset",
            ),
        )
    )
