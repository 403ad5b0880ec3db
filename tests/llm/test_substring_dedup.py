import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import queries, substring_dedup
from plyworks.llm.suffix_sort import sort_suffixes
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    generate_prose,
    sha256,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, length):
    """Yield each row's ID, removed byte ranges and remaining bytes by counting all windows."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[pos : pos + length]) for pos in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_by_doc):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[pos : pos + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def normalize_results(rows):
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 15, b"\0" * 25]), max_size=12
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(chunks):
    data = b"".join(chunks)
    starts = np.tile(np.arange(len(data) + 1), 2)
    order, lcp = sort_suffixes(data, starts, np.full(len(starts), len(data)))
    suffixes = [data[start:] for start in starts[order]]
    assert sorted(order) == list(range(len(starts))) and suffixes == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_query_matches_brute_force(spark, server_logs, table):
    rows = [(doc["doc_id"], doc["text"]) for doc in table("documents")]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sort_rows(
        queries.repeated_substring_removal(spark, server_logs).collect()
    ) == sort_rows(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_ranges),
            sha256(kept_bytes),
        )
        for doc_id, removed_ranges, kept_bytes in brute_force_substring_dedup(rows, 200)
    )


def test_edge_cases_match_brute_force(spark, join_style):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1000))
    rows = edge_case_rows() + [
        (20, f"<{passage[:199]}>{passage[200:400]}<"),
        (21, f"[{passage[:199]}]{passage[200:400]}["),
        (22, passage[400:500]),
        (23, passage[500:700]),
        (24, passage[400:699]),
        (25, f"{passage[700:]} and again {passage[700:]}"),
        (26, "z" * 200),
        (27, "y" * 201),
        (28, "ü" * 99 + "-é"),
        (29, "ü" * 99 + "-è"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS kept"
    )
    actual = substring_dedup.remove_repeated_substrings(docs_df).collect()
    assert normalize_results(actual) == sort_rows(
        brute_force_substring_dedup(rows, 200)
    )
    assert all(map(has_clashing_columns, actual))


def test_passage_shared_by_all_documents_is_split_across_passes(spark, monkeypatch):
    def spy_run_pass(*args):
        calls.append(args)
        return original_run_pass(*args)

    calls = []
    original_run_pass = substring_dedup._run_pass
    passage = generate_prose(0, 60)
    monkeypatch.setattr(substring_dedup, "_run_pass", spy_run_pass)
    rows = [
        (
            n,
            generate_prose(n, 30)
            + passage[: 150 + n % 100]
            + generate_prose(-n - 999, 30),
        )
        for n in range(1, 600)
    ]
    result_df = substring_dedup.remove_repeated_substrings(
        create_documents_df(spark, rows), task_bytes=50_000
    )
    assert normalize_results(result_df.collect()) == sort_rows(
        brute_force_substring_dedup(rows, 200)
    )
    assert len(calls) >= 3


def test_shuffles_only_candidate_duplicate_passages(spark, monkeypatch):
    def spy_run_pass(chunks_df, *args):
        shuffled_sizes.extend(len(chunk.text) for chunk in chunks_df.collect())
        return original_run_pass(chunks_df, *args)

    shuffled_sizes = []
    original_run_pass = substring_dedup._run_pass
    monkeypatch.setattr(substring_dedup, "_run_pass", spy_run_pass)
    rows = [
        (
            n,
            generate_prose(n, 1000)
            + generate_prose(n // 2 + 99, 50)
            + generate_prose(n + 999, 1000),
        )
        for n in range(20)
    ]
    result_df = substring_dedup.remove_repeated_substrings(
        create_documents_df(spark, rows)
    )
    assert normalize_results(result_df.collect()) == sort_rows(
        brute_force_substring_dedup(rows, 200)
    )
    assert 0 < sum(shuffled_sizes) < sum(len(text) for _, text in rows) / 10


@pytest.mark.parametrize("length", [40, 200, 3000])
def test_overlapping_excerpts_match_brute_force(spark, length):
    rng = random.Random(length)
    long_text = generate_prose(1, 40_000)
    starts = rng.choices(range(len(long_text)), k=60)
    rows = list(
        enumerate(
            [
                long_text,
                *(long_text[pos : pos + rng.randrange(2 * length)] for pos in starts),
            ]
        )
    )
    docs_df = create_documents_df(spark, rows)
    result_df = substring_dedup.remove_repeated_substrings(
        docs_df, length, task_bytes=50_000
    )
    assert normalize_results(result_df.collect()) == sort_rows(
        brute_force_substring_dedup(rows, length)
    )


@pytest.mark.parametrize("length", [1, 12])
def test_short_windows_on_random_text_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(80))) + chr(64 + n))
        for n in range(60)
    ]
    actual = substring_dedup.remove_repeated_substrings(
        create_documents_df(spark, rows), length
    ).collect()
    assert normalize_results(actual) == sort_rows(
        brute_force_substring_dedup(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_substrings(
            create_documents_df(spark, [])
        ).count()
        == 0
    )
