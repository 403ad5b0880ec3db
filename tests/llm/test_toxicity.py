import zlib

import pyarrow as pa
import pytest

from plyworks.llm import queries, toxicity
from plyworks.llm.lexicon import TermMatcher
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

TOXIC_TERMS = ["idiot*", "loser", "scum", "trash", "shut up"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


# These insults and their obfuscated variants are synthetic test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOTS!! Shut\n up, loser$$$", ["idiot*", "shut up", "loser"]),
        (
            "1d10t 1053r $cum tr@sh id!ot",
            ["idiot*", "loser", "scum", "trash", "idiot*"],
        ),
        ("іdіоt ｌｏｓｅｒ sc​um", ["idiot*", "loser", "scum"]),
        ("closer to the scumble, trashy", []),
        ("pond scum in a trash can is scum", ["scum"]),
        ("an idiot-proof tr4sh b4g", []),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, expected):
    texts = pa.array(["shut", text, "can"], pa.binary())
    text_indices, term_indices, _ = TermMatcher(TOXIC_TERMS, toxicity.EXCEPTIONS).match(
        texts
    )
    assert [TOXIC_TERMS[index] for index in term_indices] == expected and set(
        text_indices
    ) <= {1}


def test_phrases_do_not_match_across_texts():
    texts = pa.array(["shut", "up trash", "", "can"], pa.binary())
    text_indices, term_indices, word_counts = TermMatcher(
        TOXIC_TERMS, toxicity.EXCEPTIONS
    ).match(texts)
    assert (text_indices.tolist(), term_indices.tolist(), word_counts.tolist()) == (
        [1],
        [3],
        [1, 2, 0, 1],
    )


def test_query_meets_f1_threshold_on_held_out_documents(spark, server_logs, table):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, server_logs).collect()
    }
    assert len(rows_by_id) == len(table("documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    predictions_and_labels = [
        (rows_by_id[label["doc_id"]].predicted, label["toxic"])
        for label in table("labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        > 0.75
    )


def test_learns_stem_without_overweighting_near_duplicates(spark):
    clean_texts = [generate_prose(seed, 80) for seed in range(150)]
    toxic_texts = [
        f"{generate_prose(200 + n, 80)} grzzk{'abcdefgh'[n % 8]} grzzk{'mnop'[n % 4]}"
        for n in range(20)
    ]
    near_duplicates = [
        f"{generate_prose(0, 300)} grzzka grzzkb grzzkc copy {n}" for n in range(100)
    ]
    labels = [(n, int(n >= 150)) for n in range(270)] + [
        (None, 1),
        (3, None),
        (160, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_texts + toxic_texts + near_duplicates + [None])
    )
    lexicon = toxicity.learn_lexicon(docs_df, create_labels_df(spark, labels))
    unseen_df = create_documents_df(
        spark,
        [
            f"{generate_prose(500, 80)} grzzkxy GRZZKZ",
            generate_prose(501, 80),
            generate_prose(0, 300),
        ],
    )
    scores = [
        row.score
        for row in toxicity.score_toxicity(unseen_df, lexicon)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.3


def test_edge_cases_score_lowest_and_longer_text_scores_lower(spark):
    rows = edge_case_rows() + [
        (20, "you stupid idiot"),
        (21, "you stupid idiot " + generate_prose(1, 2000)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS score"
    )
    actual = toxicity.score_toxicity(docs_df).orderBy("score").collect()
    assert len(actual) == len(rows) and all(map(has_clashing_columns, actual))
    assert [row.doc_id for row in actual[-2:]] == [21, 20]
    assert (
        0
        < actual[0].score
        == actual[-3].score
        < actual[-2].score
        < 0.3
        < actual[-1].score
    )


@pytest.mark.parametrize(
    ("texts", "labels"), [([], [(0, 1)]), (["a"], []), (["a"], [(0, 0)])]
)
def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark, texts, labels):
    docs_df = create_documents_df(spark, texts)
    assert (
        toxicity.learn_lexicon(docs_df, create_labels_df(spark, labels))
        == toxicity.Lexicon()
    )
    assert toxicity.score_toxicity(docs_df).count() == len(texts)
