from collections import defaultdict

import numpy as np
import pytest

from plyworks.llm import line_dedup, queries
from plyworks.llm.perfect_hash import PerfectHash
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table

BOILERPLATE_LINE = "All rights reserved by nobody"


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def sort_key(doc_id):
        return float("-inf") if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(sort_key(doc_id))
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), sort_key(doc_id)) == sort_key(doc_id)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(size))
    assert (
        8 * (perfect_hash.words.nbytes + perfect_hash.ranks.nbytes) <= 6 * size + 1000
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_query_matches_sql_spec(spark, server_logs, spec_result):
    actual = queries.common_line_removal(spark, server_logs).toArrow()
    assert_same_table(actual, spec_result("common_line_removal"))


def test_edge_cases_match_brute_force_across_many_shards(spark, join_style):
    rows = edge_case_rows() + [
        (20, f"{BOILERPLATE_LINE}\nown line\n{BOILERPLATE_LINE}"),
        (21, f"\t {BOILERPLATE_LINE.upper()}\r"),
        (22, f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\n"),
        *(
            (30 + n, "é" * 19 + "\n" + "é" * 20 + "\n" + "ÉéÉ"[n] * 21)
            for n in range(3)
        ),
        *[(40, "three rows but a single document")] * 3,
        *(
            (100 + n, f"a line that everybody has\nline number {n} stands alone")
            for n in range(300)
        ),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS n_lines"
    )
    index = line_dedup.build_line_index(docs_df, lines_per_shard=100)
    assert index.shard_count > 10
    result_rows = line_dedup.remove_common_lines(docs_df, index=index).collect()
    assert all(map(has_clashing_columns, result_rows))
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result_rows]
    assert sort_rows(actual) == sort_rows(brute_force_line_dedup(rows))


def test_index_can_be_reused_on_another_corpus(spark, join_style):
    index = line_dedup.build_line_index(
        create_documents_df(spark, [BOILERPLATE_LINE] * 3)
    )
    unindexed_text = "\n".join(
        f"a line that was never indexed, {n}" for n in range(500)
    )
    docs_df = create_documents_df(spark, [(9, f"{BOILERPLATE_LINE}\n{unindexed_text}")])
    assert (
        line_dedup.remove_common_lines(docs_df, index=index).first().text
        == unindexed_text
    )


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_handles_input_with_no_indexable_lines(spark, texts, join_style):
    actual = line_dedup.remove_common_lines(create_documents_df(spark, texts)).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_line_dedup(list(enumerate(texts)))
    )
