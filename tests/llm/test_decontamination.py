import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plyworks.llm import decontamination, qgram_filter, queries
from plyworks.llm.qgram_filter import PassageIndex, MatchTolerance
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)


def plain(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of `text`, using the full DP table."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, 1):
        row = np.append(i, np.minimum(row[:-1] + (text_chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def brute_force_matches(texts, items, tolerance):
    for text_index, text in enumerate(texts):
        for item_index, item in enumerate(map(plain, items)):
            passage_len = min(len(item), tolerance.passage_chars)
            starts = {
                *range(0, len(item) - passage_len, tolerance.stride),
                len(item) - passage_len,
            }
            distances = [
                min_substring_edit_distance(
                    item[start : start + passage_len], plain(text) + " "
                )
                for start in starts
            ]
            matches = [
                distance
                for distance in distances
                if distance <= tolerance.budget(passage_len)
            ]
            if matches and len(item) >= tolerance.min_chars:
                yield [text_index, item_index, len(matches), len(starts), min(matches)]


def add_typos(text, num_edits, rng):
    """Apply `num_edits` random character deletions, substitutions or insertions to `text`."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(40, 7, 12, 0.15, 5)]
)
def test_qgram_filter_matches_brute_force_alignment(tolerance, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 50)
    rng = random.Random(1)
    items = [
        generate_prose(n, num_words)
        for n, num_words in enumerate([2, 6, 9, 14, 25, 30])
    ] + ["ab " * 40]
    texts = [
        generate_prose(100 + n, n % 5)
        + add_typos(rng.choice(items[1:])[n % 20 :], n % 14, rng)
        + generate_prose(n, n % 3)
        for n in range(90)
    ]
    index = PassageIndex(pa.array(items, pa.binary()), tolerance)
    expected = list(brute_force_matches(texts, items, tolerance))
    assert index.search(pa.array(texts, pa.binary())).tolist() == expected
    assert 25 < len(expected) < 85


def test_query_flags_documents_containing_benchmark_items(spark, server_logs, table):
    items = {item["item_id"]: plain(item["text"]) for item in table("benchmark")}
    texts = {doc["doc_id"]: plain(doc["text"]) for doc in table("documents")}
    rows = queries.benchmark_contamination(spark, server_logs).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        expected_ids = [
            str(item_id)
            for item_id, item in sorted(items.items())
            if item in texts[row.doc_id]
        ]
        assert (row.contaminated, row.n_items, row.items) == (
            bool(expected_ids),
            len(expected_ids),
            ",".join(expected_ids),
        )


def test_handles_edge_cases_with_multi_block_benchmark(spark, join_style):
    first = generate_prose(31, 40)
    second = generate_prose(32, 40)
    third = generate_prose(33, 40)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    contaminated_rows = [
        (20, first.upper().replace(" ", "!!\n")),
        (21, f"{generate_prose(21, 50_000)} {add_typos(second, 8, random.Random(1))}"),
        *[(None, f"{second} {first[50:150]}")] * 2,
        (23, third),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + contaminated_rows)
    )
    actual = decontamination.find_contamination(
        docs_df, create_benchmark_df(spark, items), block_bytes=400
    ).collect()
    assert len(actual) == len(edge_case_rows() + contaminated_rows) and all(
        map(has_clashing_columns, actual)
    )
    flagged = (
        (row.doc_id, [match.item_id for match in row.matches])
        for row in actual
        if row.matches
    )
    assert sort_rows(flagged) == sort_rows(
        [(20, [1]), (21, [2]), (23, [None]), *[(None, [1, 2])] * 2]
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_documents_df(spark, [generate_prose(1, 40)])
    empty_df = create_documents_df(spark, [])
    assert (
        decontamination.drop_contaminated(
            docs_df, create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontamination.drop_contaminated(
            empty_df, create_benchmark_df(spark, [generate_prose(1, 40)])
        ).count()
        == 0
    )
