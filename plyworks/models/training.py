"""Train/test splitting by game, and linear models whose predictions are column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.presence import is_non_empty
from plyworks.moves.sampling import in_hash_sample

HELD_OUT_FRACTION = 0.25


def split_by_game(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (training rows, held-out rows), dropping rows without a game id.

    The split is based on a hash of the game id, so it is deterministic and no game appears in both
    sets, which would leak its outcome.
    """
    valid_df = df.filter(is_non_empty("game_id"))
    is_held_out = in_hash_sample(F.col("game_id"), HELD_OUT_FRACTION)
    return valid_df.filter(~is_held_out), valid_df.filter(is_held_out)


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit a Spark ML estimator and return its linear predictor, or 0 if `train_df` is empty.

    `train_df` must contain the estimator's label and weight columns. Features must be finite.
    """
    if train_df.isEmpty():
        return F.lit(0.0)
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    model = estimator.fit(train_df.withColumn("features", feature_vector))
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))


def log_seconds(seconds: Column) -> Column:
    """Return log(1 + seconds), treating null and negative durations as 0."""
    return F.log1p(F.greatest(seconds, F.lit(0)))
