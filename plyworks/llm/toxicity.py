"""Toxicity scoring with a weighted lexicon that can be extended and refit on labelled documents."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import Texts, ngram_hashes, to_list_array, to_struct_array
from plyworks.llm.frames import bounded_sample, iter_chunks, map_texts, text_or_empty
from plyworks.llm.lexicon import WILDCARD, TextNormalizer, TermMatcher
from plyworks.operators.lineage import as_lookup, materialized, coalesce_for_row_count

# Common abusive English terms, with default weights for use before training.
SEED_TERMS = {
    **dict.fromkeys(
        "asshole* bastard* bitch* dickhead* fuck* motherfuck* scumbag*".split(), 5.0
    ),
    **dict.fromkeys(
        "cretin* dumbass* idiot* imbecile* moron* scum vermin".split(), 4.0
    ),
    **dict.fromkeys(
        "disgusting dumb jerk loser* pathetic stupid trash worthless".split(), 2.5
    ),
    **dict.fromkeys(
        ["drop dead", "go to hell", "kill yourself", "piece of shit", "shut up"], 4.0
    ),
}

# Allowlist of phrases in which the seed terms are harmless.
EXCEPTIONS = (
    "drop dead gorgeous",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "not an idiot",
    "not stupid",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash collect*",
    "vermin control",
)

# Added to every text's word count so that one word cannot dominate a very short text.
SMOOTHING_WORDS = 60

_STEM_CHARS, _LONGEST_TERM = range(4, 10), 40
_MIN_TOXIC_DOCUMENTS = 2
_MINHASH_GRAM_BYTES = 24
_TERM_COUNT_CHUNK_BYTES = 1 << 21
_EXAMPLES_PER_TASK = 2_000


@dataclass(frozen=True)
class Lexicon:
    """Term weights for a logistic toxicity model.

    A text's log odds are `bias` plus its total matched weight per `SMOOTHING_WORDS` words.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -3.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_densities(
    matcher: TermMatcher, chunk: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and length-normalized count of each (text, term) match."""
    row_indices, term_ids, n_words = matcher.match(chunk)
    pairs, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    row_indices, term_ids = np.divmod(pairs, 1 << 32)
    return (
        row_indices,
        term_ids,
        counts * SMOOTHING_WORDS / (n_words[row_indices] + SMOOTHING_WORDS),
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text: str = "text"
) -> DataFrame:
    """Add or overwrite a `score` column with a toxicity score from 0 to 1, based only on the text.

    Null and empty texts get the minimum score, as does any text with no matches. Long texts are not
    truncated. Rows are scored independently, so identical texts get identical scores, ids are
    ignored, and empty input produces empty output.
    """
    weights = np.array(list(lexicon.weights.values()))

    def score_chunk(matcher: TermMatcher, chunk: pa.Array) -> pa.Array:
        row_indices, term_ids, densities = _compute_densities(matcher, chunk)
        weighted_sums = np.bincount(
            row_indices, weights[term_ids] * densities, len(chunk)
        )
        return pa.array(_sigmoid(lexicon.bias + weighted_sums))

    def make_kernel():
        return partial(
            score_chunk, TermMatcher(list(lexicon.weights), lexicon.exceptions)
        )

    return docs.withColumn(
        "score", map_texts(text_or_empty(text), make_kernel, "double")
    )


def _minhash(text: Column) -> Column:
    """Compute a single MinHash value, which near-duplicate texts are likely to share."""

    def min_ngram_hash(data: bytes) -> int:
        padded = np.frombuffer(data.ljust(_MINHASH_GRAM_BYTES), np.uint8)
        return int(ngram_hashes(padded, _MINHASH_GRAM_BYTES).min())

    def kernel(chunk: pa.Array) -> pa.Array:
        return pa.array(map(min_ngram_hash, chunk.to_pylist()), pa.int64())

    return map_texts(text, lambda: kernel, "long")


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _extract_terms(normalized_texts: list[str]) -> pa.Table:
    """Return distinct (`row`, `term`) pairs, where a term is a word or a stem."""
    tokens = pc.ascii_split_whitespace(pa.array(normalized_texts, pa.string()))
    words = _distinct(
        pa.table({"row": pc.list_parent_indices(tokens), "term": tokens.flatten()})
    )
    lengths = pc.utf8_length(words["term"]).to_numpy()
    term_tables = [words.filter((lengths > 0) & (lengths <= _LONGEST_TERM))]
    for stem_length in _STEM_CHARS:
        eligible_words = words.filter(lengths >= stem_length)
        stems = pc.utf8_replace_slice(
            eligible_words["term"], stem_length, 2**31, WILDCARD
        )
        term_tables.append(eligible_words.set_column(1, "term", stems))
    return _distinct(pa.concat_tables(term_tables))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequencies, pre-aggregated per chunk."""
    normalizer = TextNormalizer()
    for batch in batches:
        for chunk in iter_chunks(
            batch, Texts.of_bytes(batch["text"]).offsets, _TERM_COUNT_CHUNK_BYTES
        ):
            doc_terms = _extract_terms(normalizer.strings(chunk["text"]))
            doc_terms = doc_terms.append_column(
                "toxic", chunk["toxic"].take(doc_terms["row"])
            )
            by_term = doc_terms.group_by("term", use_threads=False)
            counts = by_term.aggregate([("toxic", "count"), ("toxic", "sum")])
            yield from counts.rename_columns(
                ["term", "documents", "toxic"]
            ).to_batches()


def _select_predictive_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems most associated with toxic documents, ranked by G statistic."""
    counts = examples.mapInArrow(
        _count_terms, "term string, documents long, toxic long"
    )
    totals = (
        counts.groupBy("term")
        .sum("documents", "toxic")
        .toDF("term", "documents", "toxic")
    )
    n_docs = F.col("documents")
    n_toxic = F.col("toxic")
    g_statistic = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (n_docs * rate))
        for count, rate in ((n_toxic, toxic_rate), (n_docs - n_toxic, 1 - toxic_rate))
    )
    is_predictive = (n_toxic >= _MIN_TOXIC_DOCUMENTS) & (
        n_toxic / n_docs >= (1 + toxic_rate) / 2
    )
    top_terms = (
        totals.filter(is_predictive)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return [row["term"] for row in top_terms.collect()]


def _term_densities(
    text: Column, terms: list[str], exceptions: tuple[str, ...]
) -> Column:
    def featurize(matcher: TermMatcher, chunk: pa.Array) -> pa.Array:
        row_indices, term_ids, densities = _compute_densities(matcher, chunk)
        return to_list_array(
            to_struct_array(term=term_ids, density=densities), row_indices, len(chunk)
        )

    result_type = "array<struct<term long, density double>>"
    return map_texts(
        text, lambda: partial(featurize, TermMatcher(terms, exceptions)), result_type
    )


def _fit_weights(
    features: pa.ListArray,
    labels: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float = 0.002,
    l1_penalty: float = 0.02,
    num_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit non-negative logistic regression by projected gradient descent with Nesterov momentum.

    `l2_penalty` shrinks the weights towards `prior`. `l1_penalty` applies to terms with a zero
    prior and drives the weights of uninformative ones to zero.
    """
    row_indices = features.value_parent_indices().to_numpy()
    term_ids, densities = (column.to_numpy() for column in features.flatten().flatten())
    row_sums = 1 + np.bincount(row_indices, densities, len(labels))
    # Each step size is the inverse of an upper bound on the curvature, which prevents overshooting.
    curvature = np.bincount(term_ids, densities * row_sums[row_indices], len(prior))
    curvature = np.append(curvature, row_sums.sum()) / 4
    params = lookahead = np.append(prior, np.log(labels.mean() / (1 - labels.mean())))
    for step in range(num_steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = (
            _sigmoid(
                bias
                + np.bincount(row_indices, weights[term_ids] * densities, len(labels))
            )
            - labels
        )
        gradient = np.bincount(term_ids, errors[row_indices] * densities, len(prior))
        gradient = gradient + l2_penalty * (weights - prior) + l1_penalty * (prior == 0)
        prev_params = params
        params = lookahead - np.append(gradient, errors.sum()) / (
            curvature + l2_penalty
        )
        params[:-1] = np.maximum(params[:-1], 0)
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
) -> Lexicon:
    """Extend `seed` with the `max_terms` most predictive words and stems, then refit all weights.

    Training uses a hash-based sample of at most `max_examples` labelled ids. Near-duplicates are
    approximately deduplicated; otherwise every rare word in a frequently copied toxic text would be
    learned as abusive. Labels with a null id or value are ignored, and the maximum is used when an
    id has several labels. Returns `seed` unless both classes have examples, including when the
    inputs are empty. Other columns are ignored.
    """
    is_toxic = (F.col(label).cast("int") > 0).cast("long")
    valid_labels = (
        labels.groupBy(doc_id).agg(F.max(is_toxic)).toDF("id", "toxic").dropna()
    )
    texts = docs.select(doc_id, text_or_empty(text).cast("binary")).toDF("id", "text")
    sampled_labels = coalesce_for_row_count(
        bounded_sample(valid_labels, max_examples), max_examples
    )
    labelled_texts = texts.join(as_lookup(sampled_labels), "id")
    duplicate_groups = labelled_texts.withColumn(
        "family", _minhash(F.col("text"))
    ).groupBy("family", "toxic")
    examples = duplicate_groups.agg(F.min("text").alias("text"))
    with materialized(
        coalesce_for_row_count(examples, max_examples, _EXAMPLES_PER_TASK)
    ) as examples:
        toxic_rate = examples.agg(F.avg("toxic")).first()[0]
        if toxic_rate in (None, 0, 1):
            return seed
        terms = list(
            dict.fromkeys(
                [
                    *seed.weights,
                    *_select_predictive_terms(examples, toxic_rate, max_terms),
                ]
            )
        )
        features = _term_densities(F.col("text"), terms, seed.exceptions).alias("found")
        training_data = examples.select("family", "toxic", features).toArrow()
    training_data = training_data.sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    prior = np.array([seed.weights.get(term, 0.0) for term in terms])
    weights, bias = _fit_weights(
        training_data["found"].combine_chunks(),
        training_data["toxic"].to_numpy(),
        prior,
    )
    positive_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return Lexicon(positive_weights, seed.exceptions, bias)
