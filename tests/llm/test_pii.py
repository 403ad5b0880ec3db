"""PII detection and redaction tests. All addresses, numbers and handles are synthetic."""

import random
import re

from plyworks.llm import pii, queries
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    generate_prose,
    sha256,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_discovered_values(rows):
    spans = ((row.text, span) for row in rows for span in row.spans)
    return {
        text[span.start : span.end]
        for text, span in spans
        if span.kind == pii.DISCOVERED_KIND
    }


def test_query_matches_reference_regexes_without_python_udfs(spark, server_logs, table):
    def build_expected_row(doc):
        spans = find_pattern_spans(doc["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return doc["doc_id"], *counts, sha256(serialized_spans), serialized_spans

    result_df = queries.personal_data_spans(spark, server_logs)
    assert sort_rows(result_df.collect()) == sort_rows(
        map(build_expected_row, table("documents"))
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_edge_cases_and_random_fragments_match_reference_regexes(spark):
    fragments = (
        "a @ . + - _ ( ) 1 0 25 256 b.c 1.2.3.4 4111111111111111 555 😀 é".split()
        + [" ", "\n"]
    )
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(100, 500)
    ]
    rows += [
        (20, "a@b.c_d@e.f"),
        (21, "0000000000001.2.3.4 1.2.3.99999999999 999.1.1.1.1"),
    ] * 2
    rows += [
        (22, "4111111111111111@x.org +1 (414) 555-7134"),
        (23, "10.0.0.1 or " * 20_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "'stale' AS spans"
    )
    actual = pii.find_personal_data(docs_df).collect()
    assert len(actual) == len(rows) and all(map(has_clashing_columns, actual))
    for row in actual:
        seed_spans = [
            span[:3] for span in row.spans if span.kind != pii.DISCOVERED_KIND
        ]
        assert seed_spans == find_pattern_spans(row.text)


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 99_999,
    ]
    actual = (
        pii.find_personal_data(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in actual] == [
        [],
        [],
        [],
        ["email"],
        [],
    ]


def test_bootstrapping_discovers_identifiers_over_multiple_rounds(spark, join_style):
    handles = [f"@handle_{n}" for n in range(8)]
    snippets = [
        f"reach me at {contact}"
        for contact in [*(f"user{n}@example.org" for n in range(20)), *handles]
    ]
    snippets += [f"my alias {alias}" for alias in [*handles, "XK-2291-B"]]
    snippets += [f"version 10.{n}.25" for n in range(9)]
    snippets += [
        f"of {value}"
        for value in [*(f"other{n}@example.org" for n in range(9)), "ISO-8601"]
    ]
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_prose(n, 60)} {snippet} {generate_prose(99 + n, 60)}"
            for n, snippet in enumerate(snippets)
        ],
    )
    assert get_discovered_values(pii.find_personal_data(docs_df).collect()) == {
        *handles,
        "XK-2291-B",
    }
    assert get_discovered_values(
        pii.find_personal_data(docs_df, pii.BootstrapConfig(rounds=1)).collect()
    ) == {*handles}


def test_redacts_pii_and_handles_empty_input(spark):
    docs_df = create_documents_df(spark, ["😀 1.2.3.4@x.org, ok", "nothing", None])
    redacted = pii.redact_personal_data(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == ["😀 *************, ok", "nothing", None]
    assert pii.find_personal_data(create_documents_df(spark, [])).count() == 0
