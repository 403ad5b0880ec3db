import pytest

import corpus_pipeline
from plyworks.llm.queries import read_table
from plyworks.operators.lineage import materialize
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    generate_prose,
    sha256,
    with_conflicting_columns,
)

FOOTER_LINE = "This line is at the foot of many pages."


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = generate_prose(99, 30)
    texts = [
        *(f"{generate_prose(seed, 80)}\n{FOOTER_LINE}" for seed in range(3)),
        "!! ".join(generate_prose(3, 80).upper().split()) + f"\n{FOOTER_LINE}",
        generate_prose(4, 3000, 9999),
        generate_prose(4, 3000, 9999) + " More.",
        f"{generate_prose(6, 80)} {benchmark_item}",
        None,
    ]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "'en' lang", "'web' source", "0L n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_documents_df(spark, [benchmark_item]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_texts = {
        0: generate_prose(0, 80),
        1: generate_prose(1, 80),
        2: texts[2],
        4: texts[4],
    }
    expected_digests = {doc_id: sha256(text) for doc_id, text in expected_texts.items()}
    assert {row.doc_id: row.decoded_sha256 for row in rows} == expected_digests
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


def test_stages_preserve_schema_and_retain_most_documents(spark, server_logs):
    docs_df = read_table(spark, server_logs, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, server_logs))
        assert (
            result_df.dtypes == docs_df.dtypes
            and 0.8 * docs_df.count() <= result_df.count() <= docs_df.count()
        )
        assert result_df.filter("n_chars != length(text)").isEmpty()
        docs_df = result_df


@pytest.mark.parametrize(("number", "kept"), list(enumerate([7, 15, 8, 15, 15])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, server_logs, number, kept
):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = create_documents_df(spark, edge_case_rows()).selectExpr(
        "*", "string(null) lang", "'own' n_lines"
    )
    docs_df = with_conflicting_columns(docs_df)
    rows = stage(spark, docs_df, server_logs).collect()
    assert len(rows) == kept
    if stage is not corpus_pipeline.tokenize:
        assert all(has_clashing_columns(row) and row.n_lines == "own" for row in rows)
    assert stage(spark, docs_df.limit(0), server_logs).count() == 0
