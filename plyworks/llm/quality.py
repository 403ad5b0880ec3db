"""Quality filtering by weak supervision.

Each rule votes good or bad, or abstains. Rule accuracies are estimated without labels, by
expectation-maximisation over the rules' agreement across the corpus (Dawid and Skene, 1979). Each
document is scored by its posterior probability of being good, so a single unreliable rule cannot
reject it.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.frames import unused_column_name, text_or_empty
from plyworks.llm.text_signals import text_signals
from plyworks.operators.lineage import materialize

VOTES = BAD, GOOD, ABSTAIN = range(3)

# A rule is a labelling function that maps a struct of text signals to a vote.
Rule = Callable[[Column], Column]

# Fitting collects one count per vote combination to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 13

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.35
_PRIOR_WEIGHT = 20

# Accuracy bounds: no rule is perfect, and each detects some bad documents. The lower bound stops
# the "bad" class from converging on a large cluster of similar, acceptable documents.
_MOST_ACCURATE, _LEAST_ON_BAD = 0.995, 0.15


def ratio_rule(
    numerator: str,
    denominator: str,
    good: float,
    bad: float,
    least: int = 10,
    applies: Callable[[Column], Column] = lambda signals: F.lit(True),
) -> Rule:
    """Build a rule that votes on the ratio of two signals, abstaining between `good` and `bad`.

    The rule also abstains if the `denominator` signal is below `least` or `applies` is false.
    """
    sign = 1 if bad > good else -1

    def vote(signals: Column) -> Column:
        ratio = sign * F.try_divide(signals[numerator], signals[denominator])
        return (
            F.when((signals[denominator] < least) | ~applies(signals), ABSTAIN)
            .when(ratio <= sign * good, GOOD)
            .when(ratio >= sign * bad, BAD)
            .otherwise(ABSTAIN)
        )

    return vote


def _has_spaced_words(signals: Column) -> Column:
    """Check that at least half the letters are cased, as caseless scripts often omit spaces."""
    return 2 * signals["n_cased"] >= signals["n_letters"]


def _vocabulary_rule(signals: Column) -> Column:
    """Vote on lexical richness. Prose vocabulary grows roughly as the square root of length."""
    richness = F.try_divide(signals["n_distinct_words"], F.sqrt(signals["n_words"]))
    vote = F.when(signals["n_words"] < MIN_WORDS, ABSTAIN).when(richness >= 4, GOOD)
    return vote.when(richness <= 3, BAD).otherwise(ABSTAIN)


RULES: Mapping[str, Rule] = {
    "symbols": ratio_rule("n_symbols", "n_words", good=0.05, bad=0.25),
    "letters": ratio_rule("n_letters", "word_chars", good=0.9, bad=0.75),
    "capitals": ratio_rule("n_capitals", "n_cased", good=0.15, bad=0.4),
    "exclamations": ratio_rule("n_exclamations", "n_words", good=0.05, bad=0.3),
    "bare_words": ratio_rule(
        "n_bare_words", "n_words", 0.7, 0.55, applies=_has_spaced_words
    ),
    "short_words": ratio_rule(
        "n_short_words", "n_words", 0.15, 0.07, applies=_has_spaced_words
    ),
    "word_length": ratio_rule(
        "word_chars", "n_words", 10, 14, applies=_has_spaced_words
    ),
    "top_word": ratio_rule("n_top_word", "n_words", good=0.15, bad=0.3),
    "stutters": ratio_rule("n_stutters", "n_words", good=0.05, bad=0.25),
    "repeated_windows": ratio_rule("n_repeat_words", "n_words", good=0.1, bad=0.25),
    "repeated_lines": ratio_rule("n_dup_lines", "n_lines", good=0.1, bad=0.3, least=4),
    "vocabulary": _vocabulary_rule,
}


def _vote_log_odds(
    accuracy_on_good: np.ndarray, accuracy_on_bad: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio of good versus bad, indexed by rule and vote."""
    ratios = {
        BAD: (1 - accuracy_on_good) / accuracy_on_bad,
        GOOD: accuracy_on_good / (1 - accuracy_on_bad),
        ABSTAIN: accuracy_on_good**0,
    }
    return np.log(np.column_stack([ratios[vote] for vote in VOTES]))


def _vote(rule: Rule, signals: Column) -> Column:
    return F.coalesce(rule(signals), F.lit(ABSTAIN))


@dataclass(frozen=True)
class QualityModel:
    """Fitted fraction of good documents and per-rule accuracy on good and bad documents."""

    rules: Mapping[str, Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a text with these signals is good."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        log_ratios = _vote_log_odds(
            self.accuracy_on_good, self.accuracy_on_bad
        ).tolist()
        for rule, rule_log_ratios in zip(self.rules.values(), log_ratios):
            log_odds += F.get(F.lit(rule_log_ratios), _vote(rule, signals))
        return 1 / (1 + F.exp(-log_odds))


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM on vote counts and return (good share, accuracy on good, accuracy on bad)."""

    def smoothed_rate(successes, trials, prior):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    rule_idx = np.arange(votes.shape[1])
    good_share = _PRIOR_GOOD_SHARE
    posterior = np.zeros(len(votes))
    accuracy_on_good = np.full(len(rule_idx), _PRIOR_ON_GOOD)
    accuracy_on_bad = np.full(len(rule_idx), _PRIOR_ON_BAD)
    for _ in range(max_iterations):
        odds = (
            good_share
            / (1 - good_share)
            * np.exp(
                _vote_log_odds(accuracy_on_good, accuracy_on_bad)[rule_idx, votes].sum(
                    axis=1
                )
            )
        )
        prev_posterior = posterior
        posterior = odds / (1 + odds)
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_share = smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        accuracy_on_good = smoothed_rate(
            good_counts @ (votes == GOOD),
            good_counts @ (votes != ABSTAIN),
            _PRIOR_ON_GOOD,
        )
        accuracy_on_bad = smoothed_rate(
            bad_counts @ (votes == BAD), bad_counts @ (votes != ABSTAIN), _PRIOR_ON_BAD
        )
        accuracy_on_bad = np.clip(accuracy_on_bad, _LEAST_ON_BAD, _MOST_ACCURATE)
        # Keep each rule no worse than chance, so a vote is never evidence for the opposite class.
        accuracy_on_good = np.clip(
            accuracy_on_good, 1 - accuracy_on_bad, _MOST_ACCURATE
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return float(good_share), accuracy_on_good, accuracy_on_bad


def fit_quality_model(
    df: DataFrame, signals: Column, rules: Mapping[str, Rule] = RULES
) -> QualityModel:
    """Fit the model on all rows, using one Spark aggregation to count each vote combination."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    place_values = len(VOTES) ** np.arange(len(rules))
    encoded_votes = sum(
        _vote(rule, signals) * int(place_value)
        for rule, place_value in zip(rules.values(), place_values)
    )
    vote_counts = (
        df.groupBy(encoded_votes.alias("ballot")).count().toArrow().sort_by("ballot")
    )
    votes = vote_counts["ballot"].to_numpy()[:, None] // place_values % len(VOTES)
    return QualityModel(
        rules, *estimate_accuracies(votes, vote_counts["count"].to_numpy())
    )


def fails_base_rules(signals: Column) -> Column:
    """Check whether a text is too short or too repetitive to keep, regardless of its score."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's ID, `signals`, posterior `quality`, `base_failed` and `kept`.

    A row is kept if it passes the base rules and its quality is at least `threshold`. Null text is
    treated as empty and fails the base rules. Long texts are not truncated. Every row, including
    duplicates, contributes to the fit and appears in the output. IDs may be null. Other columns are
    ignored. Empty input gives empty output.
    """
    signals = F.col("signals")
    signals_df = materialize(
        docs.select(id_col, text_signals(text_or_empty(text_col)).alias("signals"))
    )
    quality = fit_quality_model(signals_df, signals, rules).probability(signals)
    scored_df = signals_df.withColumns(
        {"quality": quality, "base_failed": fails_base_rules(signals)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `assess_quality` keeps, preserving all input columns of any name.

    The texts are scanned twice, to fit and to score, and are neither persisted nor shuffled.
    """
    signals_col = unused_column_name(docs)
    signals_df = docs.withColumn(signals_col, text_signals(text_or_empty(text_col)))
    signals = F.col(signals_col)
    quality = fit_quality_model(signals_df, signals, rules).probability(signals)
    return signals_df.filter(~fails_base_rules(signals) & (quality >= threshold)).drop(
        signals_col
    )
