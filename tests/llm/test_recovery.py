"""Verify that operators that shuffle return the same rows when stages are recomputed."""

import pytest

from plyworks.llm import queries
from tests.llm.samples import create_documents_df, sort_rows, generate_prose
from tests.support.outages import losing_shuffle_output


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a synthetic corpus with exact and near duplicates, a shared line and email addresses."""
    shared_line = generate_prose(0, 40)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        f"{generate_prose(n, 60)} Write to user{n}@example.com\n{shared_line}"
        for n in range(1, 60)
    ]
    texts += [generate_prose(60, 80)] * 40 + [
        f"{generate_prose(61, 2000)} {n}" for n in range(10)
    ]
    create_documents_df(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    create_documents_df(spark, [shared_line]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.common_line_removal,
        queries.personal_data_spans,
        queries.repeated_substring_removal,
        queries.simhash_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus, query):
    expected = sort_rows(query(spark, corpus).collect())
    with losing_shuffle_output(spark):
        assert sort_rows(query(spark, corpus).collect()) == expected
