"""Exact top-k search by inner product, using distributed histogram selection.

Every query is scored against every candidate, tile by tile, and scores are never stored or sorted.
Each pass builds per-tile histograms, merges them, and narrows each query's score range to the bin
containing its k-th highest score. Once the range is a single value, a final pass selects the scores
at or above that threshold. A pass emits at most k rows per query and tile, regardless of ties.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.llm.ragged import Ragged
from newsweir.llm.tasks import Columns, ddl_to_arrow_schema, prepare_session
from newsweir.operators.ranking import top_per_group
from newsweir.storage import materialize, materialized

BINS = 1024

# Maximum number of vector components on either side of a tile.
BLOCK_VALUES = 1 << 21

_SCORES_PER_CHUNK = 1 << 19
_MAX_EXACT_DOUBLE_INT = 1 << 53
_MAX_SCORE = 1 << 61
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@materialized
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    bins: int = BINS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by ascending id. A query with fewer than ``k`` candidates returns all of them.
    Rows with a null id, vector or component are dropped. Vectors of different lengths are
    zero-padded. Duplicate rows count as separate queries or candidates. Other columns are ignored.

    Args:
        queries: Rows with an integer ``vec_id`` and a ``vector`` of integers.
        candidates: Rows with the same columns as ``queries``.
        k: Number of candidates to return per query.
        skip_own_id: Whether to exclude candidates with the same id as the query.
        bins: Number of histogram bins, the factor by which a pass narrows the range; at least 2.
        block_values: Tile size, in vector components per side.

    Raises:
        ValueError: If the vector norms are so large that a score might overflow 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("A search needs k of at least 1 and at least 2 bins.")
    queries, query_values, query_norm = _prepare_vectors(queries)
    candidates, candidate_values, candidate_norm = _prepare_vectors(candidates)
    # By Cauchy-Schwarz no score or partial sum exceeds this; the factor covers rounding error.
    bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9)) + 1
    if bound > _MAX_SCORE:
        raise ValueError(
            "Inner products of these vectors may overflow; scale them down."
        )

    query_blocks = max(1, math.ceil(query_values / block_values))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(
        math.ceil(candidate_values / block_values), math.ceil(cores / query_blocks)
    )
    tiles = _TileGrid(
        candidates, query_blocks, blocks, bound < _MAX_EXACT_DOUBLE_INT, skip_own_id
    )

    # Each query still needs ``wanted`` candidates from the score range [low, low + width).
    searches = queries.withColumns(
        {"low": F.lit(-bound).cast("bigint"), "wanted": F.lit(k)}
    )
    width = 2 * bound + 1
    while width > 1:
        searches = searches.withColumn(
            "high", F.least(F.lit(bound), F.col("low") + (width - 1))
        )
        width = _bin_width(width, bins)
        searches = queries.join(
            materialize(_narrow_score_ranges(tiles, searches, width, bins)), "serial"
        )

    matches = tiles.scan(
        searches,
        _select_top_scores,
        "serial bigint, query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_per_group(matches, ["serial"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class _TileGrid:
    """A grid of tiles that pairs each query block with each candidate block exactly once."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    as_doubles: bool
    skip_own_id: bool

    def scan(
        self,
        searches: DataFrame,
        reduce_fn: Callable[[pa.Table, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``reduce_fn`` on each chunk of searches, with ascending candidate ids and scores."""
        prepare_session(searches.sparkSession)
        dtype = np.float64 if self.as_doubles else np.int64
        skip_own_id = self.skip_own_id
        result_schema = ddl_to_arrow_schema(schema)

        def scan_tile(searches: pa.Table, candidates: pa.Table) -> pa.Table:
            scored = _compute_scores(searches, candidates, dtype, skip_own_id)
            batches = [
                pa.record_batch(reduce_fn(*chunk), schema=result_schema)
                for chunk in scored
            ]
            return pa.Table.from_batches(batches, result_schema)

        row_axis = ("down", self.query_blocks)
        col_axis = ("across", self.candidate_blocks)
        left = _replicate_to_tiles(searches, row_axis, col_axis).groupBy(
            "down", "across"
        )
        right = _replicate_to_tiles(self.candidates, col_axis, row_axis).groupBy(
            "down", "across"
        )
        return left.cogroup(right).applyInArrow(scan_tile, schema)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize valid rows with a surrogate key; return them, their padded size and max norm."""
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    valid = materialize(
        vectors.filter(is_valid).select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("vec_id").cast("bigint"),
            F.col("vector").cast("array<bigint>"),
        )
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows, dim, max_sq_norm = valid.agg(
        F.count("*"), F.max(F.size("vector")), F.max(sq_norm)
    ).first()
    return valid, rows * (dim or 1), math.sqrt(max_sq_norm or 0)


def _replicate_to_tiles(
    df: DataFrame, axis: tuple[str, int], other: tuple[str, int]
) -> DataFrame:
    """Hash each row to one block of ``axis`` and replicate it along the ``other`` axis."""
    return df.select(
        "*",
        F.pmod(F.hash("serial"), F.lit(axis[1])).alias(axis[0]),
        F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1))).alias(other[0]),
    )


def _bin_width(range_width: int, bins: int) -> int:
    """Return a width that gives at most ``bins`` bins. It is a power of ``bins``, so bins nest."""
    bin_width = 1
    while bin_width * bins < range_width:
        bin_width *= bins
    return bin_width


def _narrow_score_ranges(
    tiles: _TileGrid, searches: DataFrame, width: int, bins: int
) -> DataFrame:
    """Find the bin containing each query's k-th score and the number of results needed from it."""

    def build_histogram(
        searches: pa.Table, _: np.ndarray, scores: np.ndarray
    ) -> Columns:
        low, high, needed = (
            searches[name].to_numpy() for name in ("low", "high", "wanted")
        )
        in_range = (scores >= low[:, None]) & (scores <= high[:, None])
        rows = np.repeat(np.arange(len(low)), in_range.sum(axis=1))
        flat_indices = rows * bins + (scores[in_range] - low[rows]) // width
        counts = np.bincount(flat_indices, minlength=len(low) * bins).reshape(-1, bins)
        # Prune a bin if this tile alone already has enough scores above it.
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bin_indices = np.nonzero((counts > 0) & (count_above < needed[:, None]))
        serials = searches["serial"].to_numpy()[rows]
        return [
            serials,
            needed[rows],
            low[rows] + bin_indices * width,
            counts[rows, bin_indices],
        ]

    histogram = (
        tiles.scan(
            searches,
            build_histogram,
            "serial bigint, wanted bigint, low bigint, count bigint",
        )
        .groupBy("serial", "wanted", "low")
        .agg(F.sum("count").alias("count"))
    )
    descending_window = Window.partitionBy("serial").orderBy(F.desc("low"))
    count_above = F.sum("count").over(descending_window) - F.col("count")
    return (
        histogram.withColumn("wanted", F.col("wanted") - count_above)
        .filter(F.col("wanted") > 0)
        .groupBy("serial")
        .agg(F.min("low").alias("low"), F.min("wanted").alias("wanted"))
    )


def _select_top_scores(
    searches: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> Columns:
    """Select the scores above each query's k-th score, plus up to ``wanted`` ties."""
    kth, needed = (searches[name].to_numpy()[:, None] for name in ("low", "wanted"))
    is_tied = scores == kth
    rows, columns = np.nonzero(
        (scores > kth) | (is_tied & (is_tied.cumsum(axis=1) <= needed))
    )
    serials, query_ids = (
        searches[name].to_numpy()[rows] for name in ("serial", "vec_id")
    )
    return [serials, query_ids, ids[columns], scores[rows, columns]]


def _compute_scores(
    searches: pa.Table, candidates: pa.Table, dtype: type, skip_own_id: bool
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    if not searches.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    left, right = (
        _to_matrix(table["vector"], dtype) for table in (searches, candidates)
    )
    min_dim = min(left.shape[1], right.shape[1])
    step = max(1, _SCORES_PER_CHUNK // max(len(ids), BINS))
    for start in range(0, searches.num_rows, step):
        chunk = searches.slice(start, step)
        scores = (left[start : start + step, :min_dim] @ right[:, :min_dim].T).astype(
            np.int64
        )
        if skip_own_id:
            scores[chunk["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
        yield chunk, ids, scores


def _to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    vectors = Ragged.of_lists(column.combine_chunks())
    matrix = np.zeros((len(column), vectors.lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix
