import re
from collections import Counter

import numpy as np
import pytest

from plyworks.llm import quality, queries
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed


def generate_low_quality_text(seed):
    """Return three degraded variants of synthetic prose: symbol-heavy, all caps and keyword list."""
    words = generate_prose(seed, 80).split()
    long_words = [word for word in words if len(word) > 4]
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(long_words)]


def test_counts_match_brute_force_and_predictions_match_labels(
    spark, server_logs, table
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, server_logs).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc["doc_id"]: compute_base_counts(doc["text"]) for doc in table("documents")
    }
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    eligible_labels = [
        label
        for label in table("labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].kept == label["quality"]
                for label in eligible_labels
            ]
        )
        > 0.98
    )


def test_edge_case_counts_match_brute_force(spark):
    ngram = "a b c d e f g h"
    rows = edge_case_rows() + [
        (20, ngram),
        (21, ngram),
        (22, f"{ngram} x {ngram}"),
        (23, "a " * 9),
    ]
    rows += [
        (24, "same\nsame\n same\n \n \nsame"),
        (25, "a b c d"),
        (26, "e f g h a b c d"),
    ]
    assessed_df = quality.assess_quality(
        with_conflicting_columns(create_documents_df(spark, rows, partitions=1))
    )
    counts_df = assessed_df.select(
        "doc_id", *(f"signals.{name}" for name in BASE_COUNT_COLUMNS), "base_failed"
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )


def test_filter_tolerates_single_bad_vote_and_drops_low_quality_text(spark):
    clean_texts = [generate_prose(seed, 80) for seed in range(60)]
    single_defect_text = generate_prose(100, 120) + "\nRefrain of a song" * 3
    cjk_text = " ".join(
        "".join(chr(0x4E00 + 31 * n + i) for i in range(25)) + "." for n in range(30)
    )
    texts = [
        *clean_texts,
        single_defect_text,
        cjk_text,
        *generate_low_quality_text(1),
        *generate_low_quality_text(2),
        *generate_low_quality_text(3),
        None,
        "too short",
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    rows = filtered_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(62))
    assert all(map(has_clashing_columns, rows))


def test_many_duplicates_with_single_defect_are_not_classified_as_bad(spark):
    duplicates = [generate_prose(100, 120) + "\nRefrain of a song" * 3] * 150
    assessed_df = quality.assess_quality(
        create_documents_df(
            spark, duplicates + [generate_prose(n, 80) for n in range(300)]
        )
    )
    assert assessed_df.filter("NOT kept").count() == 0


def test_estimates_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.9, 0.7, 0.95, 0.85])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.4, 0.7])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.2] = quality.ABSTAIN
    good_prior, *accuracies = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert good_prior == pytest.approx(0.7, abs=0.02)
    assert np.allclose(accuracies, [accuracy_on_good, accuracy_on_bad], atol=0.02)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(create_documents_df(spark, [])).count() == 0
    assert quality.filter_by_quality(create_documents_df(spark, [])).count() == 0
