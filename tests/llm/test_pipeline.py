"""End-to-end tests of the corpus pipeline stages on generated, edge-case and empty tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsweir.llm import recipe
from newsweir.storage import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_generated_table,
    library_ids,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_secret_scans import by_patterns
from tests.support import data_folder, table, collect_tuples


def run_pipeline_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = data_folder("sf0.001")
    *stage_dfs, packed_df = run_pipeline_stages(
        spark, recipe.read_table(spark, data_dir, "documents"), data_dir
    )
    filtered, deduplicated, redacted, mixed = (
        collect_tuples(df, "doc_id", "text") for df in stage_dfs
    )

    labels = read_generated_table("labels", "doc_id", "quality")
    assert (
        np.mean([(doc_id in dict(filtered)) == label for doc_id, label in labels])
        > 0.95
    )
    representative_ids = {
        cluster_id for _, cluster_id in brute_force_clusters(filtered)
    }
    assert (
        deduplicated
        == [row for row in filtered if row[0] in representative_ids]
        != filtered
    )

    assert redacted != deduplicated
    for before, after in zip(deduplicated, redacted, strict=True):
        assert not by_patterns(after[1])
        assert after == before or by_patterns(before[1])
    assert stage_dfs[2].filter(F.length("text") != F.col("n_chars")).isEmpty()

    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    token_counts = Counter()
    for doc_id, text in mixed:
        token_counts[doc_id] += len(library_ids(text)) + 1
    assert (
        dict(collect_tuples(packed_df.groupBy("doc_id").sum("length"))) == token_counts
    )
    assert collect_tuples(corpus_pipeline.run(spark, data_dir)) == collect_tuples(
        packed_df
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_tables(spark, tmp_path, rows):
    labels_df = table(recipe.TABLES["labels"], [(1, None), (None, 0)])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = documents(
        [(*row, None, None, None) for row in rows], recipe.TABLES["documents"]
    )
    packed_df = run_pipeline_stages(spark, docs_df, str(tmp_path))[-1]
    assert packed_df.isEmpty() == (not rows)
