"""PII detection by bootstrapping from known formats, using only built-in DataFrame functions.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words become context patterns, and patterns and identifier-like candidates then score each other
iteratively (Riloff and Jones, 1999). For example, the pattern "reach me at" is learned from emails
and then detects handles that match no known format.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.llm.frames import (
    TEXT_KEY,
    join_text_results,
    content_key,
    unused_column_name,
    text_or_empty,
)
from plyworks.operators.lineage import (
    as_lookup,
    materialize,
    observe_metrics,
    coalesce_for_row_count,
)

DISCOVERED_KIND = "identifier"

_PATTERN_KEY = ["side", "phrase"]
_CONTEXT_CHARS = 64
_NOT_WORD = r"[^\p{L}\p{N}]+"


class _PiiFormat(NamedTuple):
    """A regex, a cheap prefilter (`trace`) that every matching text passes, and a validator."""

    pattern: str
    trace: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.").try_cast("array<int>")
    return F.forall(octets, lambda octet: octet.isNotNull() & (octet <= 255))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_digits(value)).between(14, 19) & passes_luhn


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows, without
# changing what the patterns match.
SEED_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": _PiiFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.[0-9]", _is_ip
    ),
    "card": _PiiFormat(
        r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _is_card
    ),
    "phone": _PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
    ),
}

# Candidate identifiers: groups of digits, or a word containing a digit, an @ or an underscore.
_CANDIDATE_FORMAT = _PiiFormat(
    r"(?<![\p{L}\p{N}._@+/-])(?:\+?\(?[0-9][\x20()./0-9-]*[0-9](?![\p{L}\p{N}@_])"
    r"|(?=[\p{L}.+/-]*+[0-9@_])[\p{L}\p{N}._@+/-]*[\p{L}\p{N}])",
    "[0-9@_]",
    lambda value: F.length(value) >= 5,
)
_FORMATS = {**SEED_FORMATS, DISCOVERED_KIND: _CANDIDATE_FORMAT}


class BootstrapConfig(NamedTuple):
    """Iteration limit and thresholds for accepting context patterns.

    A pattern's confidence is the mean confidence of the distinct values it occurs with, smoothed
    by one extra value of confidence 0. A pattern is accepted if it reaches `min_confidence`, at
    least `min_support` of its values are already scored, and at least `min_selectivity` of its
    occurrences in the corpus are adjacent to a seed or candidate. A value's confidence is `damping`
    times the noisy-OR of its accepted patterns. Seeds always have confidence 1.
    """

    rounds: int = 4
    min_confidence: float = 0.6
    min_support: int = 3
    min_selectivity: float = 0.2
    damping: float = 0.9


def _extract_matches(text: Column, rank: int, pii_format: _PiiFormat) -> Column:
    """Extract a format's matches, each with the length, head and tail of the gap before it."""

    def to_match_struct(pair: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            pair["value"].alias("value"),
            F.length(pair["gap"]).alias("gap"),
            F.left(pair["gap"], F.lit(_CONTEXT_CHARS)).alias("gap_head"),
            F.right(pair["gap"], F.lit(_CONTEXT_CHARS)).alias("before"),
        )

    values = F.regexp_extract_all(text, F.lit(pii_format.pattern), 0).alias("value")
    pairs = F.arrays_zip(F.split(text, pii_format.pattern).alias("gap"), values)
    return F.when(
        text.rlike(pii_format.trace), F.transform(pairs, to_match_struct)
    ).otherwise(F.array())


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NOT_WORD), "")


def _phrase_hash(*words: Column) -> Column:
    """Hash a unigram or bigram. Return null if a word is missing at the text boundary."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _locate_matches(docs: DataFrame, text: Column) -> DataFrame:
    """Return the valid matches per distinct text, with offsets and the text's count (`copies`)."""
    texts_df = docs.select(text.alias("text")).filter(
        F.col("text").rlike(_CANDIDATE_FORMAT.trace)
    )
    text, rank, value = F.col("text"), F.col("rank"), F.col("value")
    formats = list(enumerate(_FORMATS.values()))
    matches = F.concat(*(_extract_matches(text, index, fmt) for index, fmt in formats))
    is_valid = F.coalesce(
        *(F.when(rank == index, fmt.is_valid(value)) for index, fmt in formats)
    )
    match_window = Window.partitionBy(TEXT_KEY, rank).orderBy("number")
    end = F.sum(F.col("gap") + F.length(value)).over(match_window).cast("int")
    matches_df = texts_df.withColumn(TEXT_KEY, content_key(text)).select(
        TEXT_KEY, F.inline(matches)
    )
    return (
        matches_df.groupBy(*matches_df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({"end": end, "after": F.lead("gap_head").over(match_window)})
        .filter(value.isNotNull() & is_valid)
        .withColumns(
            {
                "start": F.col("end") - F.length(value),
                "is_seed": rank < len(SEED_FORMATS),
            }
        )
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build the unigram and bigram context patterns on each side of a mention."""
    left_words = [F.try_element_at(_words(before), F.lit(index)) for index in (-2, -1)]
    right_words = [F.try_element_at(_words(after), F.lit(index)) for index in (1, 2)]

    def build_pattern(side: str, words: list[Column]) -> Column:
        return F.struct(F.lit(side).alias("side"), _phrase_hash(*words).alias("phrase"))

    contexts = (
        ("before", left_words[1:]),
        ("before", left_words),
        ("after", right_words[:1]),
        ("after", right_words),
    )
    return F.array(*(build_pattern(side, words) for side, words in contexts))


def _find_mentions(docs: DataFrame, text: Column) -> DataFrame:
    """Return seeds and candidates that overlap no seed, per distinct text, with their patterns."""
    start = F.col("start")
    end = F.col("end")
    is_seed = F.col("is_seed")
    text_window = Window.partitionBy(TEXT_KEY)
    prev_seed_end = F.max(F.when(is_seed, end)).over(text_window.orderBy(start))
    next_seed_start = F.min(F.when(is_seed, start)).over(
        text_window.orderBy(start.desc())
    )
    return (
        _locate_matches(docs, text)
        .withColumn("overlaps", (prev_seed_end > start) | (next_seed_start < end))
        .filter("is_seed OR `overlaps` IS NOT TRUE")
        .withColumn("patterns", _context_patterns(F.col("before"), F.col("after")))
        .select(
            TEXT_KEY, "copies", "start", "rank", "end", "value", "is_seed", "patterns"
        )
    )


def _count_phrases(docs: DataFrame, text: Column, phrases_df: DataFrame) -> DataFrame:
    """Count the occurrences of each given phrase across the corpus."""
    words_df = docs.select(_words(text).alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    word = F.col("col")
    next_word = F.get("words", F.col("pos") + 1)
    ngrams_df = words_df.select(
        F.explode(F.array(_phrase_hash(word), _phrase_hash(word, next_word))).alias(
            "phrase"
        )
    )
    matched_df = ngrams_df.join(phrases_df, "phrase", "left_semi")
    return matched_df.groupBy("phrase").agg(F.count("*").alias("uses"))


def _build_pattern_graph(
    docs: DataFrame,
    text: Column,
    mentions_df: DataFrame,
    row_count: int,
    config: BootstrapConfig,
) -> DataFrame:
    """Build edges between values and the patterns that meet the support and selectivity thresholds.

    Without the selectivity filter, a stop word such as "the" would be accepted whenever most
    identifiers happen to be seeds.
    """
    occurrences_df = mentions_df.select(
        "value", "copies", F.inline("patterns")
    ).dropna()
    edges_df = occurrences_df.groupBy(*_PATTERN_KEY, "value").agg(
        F.sum("copies").alias("count")
    )
    edges_df = materialize(coalesce_for_row_count(edges_df, row_count))
    value_count = F.count("*").alias("strings")
    occurrence_count = F.sum("count").alias("count")
    totals_df = edges_df.groupBy(*_PATTERN_KEY).agg(value_count, occurrence_count)
    supported_df = as_lookup(
        coalesce_for_row_count(
            totals_df.filter(F.col("strings") >= config.min_support), row_count
        )
    )
    selective_df = (
        _count_phrases(docs, text, supported_df)
        .join(supported_df, "phrase")
        .filter(F.col("count") >= config.min_selectivity * F.col("uses"))
    )
    return materialize(
        edges_df.join(
            as_lookup(coalesce_for_row_count(selective_df, row_count)),
            _PATTERN_KEY,
            "left_semi",
        )
    )


def _bootstrap(
    edges_df: DataFrame, seeds_df: DataFrame, row_count: int, config: BootstrapConfig
) -> DataFrame:
    """Return the `confidence` of each `value` that is a seed or occurs with an accepted pattern."""
    scores_df = seeds_df = materialize(
        coalesce_for_row_count(seeds_df.withColumn("confidence", F.lit(1.0)), row_count)
    )
    pattern_confidence = F.sum("confidence") / (F.count("*") + 1)
    prev_pattern_count = 0
    value_confidence = config.damping * (1 - F.exp(F.sum(F.log1p(-F.col("trust")))))
    for _ in range(config.rounds):
        patterns_df = (
            edges_df.join(scores_df, "value", "left")
            .groupBy(*_PATTERN_KEY)
            .agg(
                pattern_confidence.alias("trust"),
                F.count("confidence").alias("support"),
            )
            .filter(F.col("trust") >= config.min_confidence)
            .filter(F.col("support") >= config.min_support)
        )
        patterns_df, observation = observe_metrics(
            coalesce_for_row_count(patterns_df, row_count), count=F.count("*")
        )
        patterns_df = as_lookup(patterns_df)
        if observation.get["count"] == prev_pattern_count:
            break
        prev_pattern_count = observation.get["count"]
        propagated_df = (
            edges_df.join(patterns_df, _PATTERN_KEY)
            .groupBy("value")
            .agg(value_confidence)
        )
        by_value = seeds_df.union(propagated_df).groupBy("value")
        scores_df = materialize(
            coalesce_for_row_count(
                by_value.agg(F.max("confidence").alias("confidence")), row_count
            )
        )
    return scores_df


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    text_col: str = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add `output_col`, an array of PII spans (kind, start, end, confidence).

    Offsets are in code points and `end` is exclusive. Each of `SEED_FORMATS` contributes its
    leftmost non-overlapping matches that pass validation; spans of different kinds may overlap.
    Discovered spans have the kind `identifier` and never overlap another span. Spans are sorted by
    start, with ties broken by format order.

    Null text is treated as empty and yields an empty array. Long texts are not truncated. Duplicate
    rows get identical spans and do not increase a pattern's support. IDs are not used. An existing
    `output_col` is overwritten and all other columns are preserved. Empty input gives empty output.
    """
    text = text_or_empty(text_col)
    mentions_df, observation = observe_metrics(
        _find_mentions(docs, text), edges=F.sum(F.size("patterns"))
    )
    mentions_df = materialize(mentions_df)
    edge_count = observation.get["edges"] or 0
    seeds_df = mentions_df.filter("is_seed").select("value").distinct()
    scores_df = _bootstrap(
        _build_pattern_graph(docs, text, mentions_df, edge_count, config),
        seeds_df,
        edge_count,
        config,
    )
    kind = F.get(F.lit(list(_FORMATS)), "rank").alias("kind")
    sortable_span = F.struct(
        "start", "rank", F.struct(kind, "start", "end", "confidence").alias("span")
    )
    sorted_spans = F.sort_array(F.collect_list(sortable_span))["span"]
    spans_df = coalesce_for_row_count(
        mentions_df.join(scores_df, "value").groupBy(TEXT_KEY).agg(sorted_spans),
        edge_count,
    )
    return join_text_results(docs, text, spans_df, output_col).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig(), text_col: str = "text"
) -> DataFrame:
    """Replace every code point in the spans detected by `find_personal_data` with `*`."""
    spans_col = unused_column_name(docs, "spans")
    chars_col = unused_column_name(docs, "points")
    mask_char = F.lit("*").alias("point")
    masked_positions = F.flatten(
        F.transform(spans_col, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    unmasked_positions = F.array_except(
        F.sequence(F.lit(0), F.size(chars_col) - 1), masked_positions
    )
    indexed_chars = F.concat(
        F.transform(
            unmasked_positions,
            lambda pos: F.struct(pos.alias("at"), F.get(chars_col, pos).alias("point")),
        ),
        F.transform(
            F.array_distinct(masked_positions),
            lambda pos: F.struct(pos.alias("at"), mask_char),
        ),
    )
    has_spans = F.size(spans_col) > 0
    redacted_text = F.when(
        has_spans, F.array_join(F.sort_array(indexed_chars)["point"], "")
    )
    annotated_df = find_personal_data(docs, config, text_col, spans_col)
    annotated_df = annotated_df.withColumn(
        chars_col, F.when(has_spans, F.split(text_col, ""))
    )
    return annotated_df.withColumn(text_col, F.coalesce(redacted_text, text_col)).drop(
        spans_col, chars_col
    )
