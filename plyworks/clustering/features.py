"""Move features and feature scaling for clustering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.numbers import clip, is_finite
from plyworks.functions.presence import all_not_null

# White's rating is a proxy for the level of the game, so it is used for Black's moves too.
MOVE_FEATURES = ("white_elo", "eval", "thinking_s")

MOVE_KEY = ("game_id", "move_number", "color")


def scaled_name(feature: str) -> str:
    """Return the name of a feature's scaled column."""
    return f"scaled_{feature}"


SCALED_FEATURES = tuple(map(scaled_name, MOVE_FEATURES))


def complete_moves(moves: DataFrame) -> DataFrame:
    """Return the moves whose three features are all non-null and finite."""
    return moves.filter(all_not_null(*MOVE_FEATURES)).filter(is_finite(F.col("eval")))


@dataclass(frozen=True)
class Scaling:
    """Linear scaler mapping each feature's (lo, hi) bounds to [0, 1], or to 0.5 if lo equals hi."""

    bounds: Mapping[str, tuple[float, float]]

    @classmethod
    def min_max(
        cls, df: DataFrame, features: Sequence[str] = MOVE_FEATURES
    ) -> "Scaling":
        """Fit bounds to each feature's min and max. Sensitive to outliers; see `robust`."""
        return cls._measure(
            df, {name: F.array(F.min(name), F.max(name)) for name in features}
        )

    @classmethod
    def robust(
        cls, df: DataFrame, features: Sequence[str] = MOVE_FEATURES, tail: float = 0.01
    ) -> "Scaling":
        """Fit bounds to the `tail` and `1 - tail` quantiles, with a rank error of up to 0.02%."""
        bound_exprs = {
            name: F.percentile_approx(name, [tail, 1 - tail], 5000) for name in features
        }
        return cls._measure(df, bound_exprs)

    @classmethod
    def _measure(cls, df: DataFrame, bound_exprs: Mapping[str, Column]) -> "Scaling":
        bounds_row = df.agg(
            *(pair.cast("array<double>") for pair in bound_exprs.values())
        ).first()
        pairs = (
            tuple(pair) if pair and None not in pair else (0.0, 0.0)
            for pair in bounds_row
        )
        return cls(dict(zip(bound_exprs, pairs, strict=True)))

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns, in feature order."""
        return [scaled_name(feature) for feature in self.bounds]

    def apply(self, df: DataFrame, clipped: bool = False) -> DataFrame:
        """Add the scaled columns. Out-of-bounds values fall outside [0, 1] unless `clipped`."""

        def scale(feature: str) -> Column:
            lo, hi = self.bounds[feature]
            value = (
                (F.col(feature).cast("double") - lo) / (hi - lo)
                if hi > lo
                else F.lit(0.5)
            )
            return clip(value, 0.0, 1.0) if clipped else value

        return df.withColumns(
            {scaled_name(feature): scale(feature) for feature in self.bounds}
        )

    def invert(self, df: DataFrame) -> DataFrame:
        """Add the features in their original units by inverse-transforming the scaled columns."""
        return df.withColumns(
            {
                feature: lo + F.col(scaled_name(feature)) * (hi - lo)
                for feature, (lo, hi) in self.bounds.items()
            }
        )

    def out_of_bounds(self) -> Column:
        """Return a boolean column that is true when any feature is outside its bounds."""
        in_bounds = F.lit(True)
        for feature, (lo, hi) in self.bounds.items():
            in_bounds &= F.col(feature).cast("double").between(lo, hi)
        return ~in_bounds


def clipping_report(scaled_df: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each feature's bounds, clipped value counts and mean scaled value."""

    def summarize_feature(feature: str, lo: float, hi: float) -> Column:
        value = F.col(feature).cast("double")
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("moves"),
            F.lit(lo).alias("lo"),
            F.lit(hi).alias("hi"),
            F.count_if(value < lo).alias("clipped_low"),
            F.count_if(value > hi).alias("clipped_high"),
            F.avg(scaled_name(feature)).alias("mean_scaled"),
        )

    stats = F.array(
        *(summarize_feature(name, *bounds) for name, bounds in scaling.bounds.items())
    )
    return (
        scaled_df.agg(stats.alias("features"))
        .select(F.inline("features"))
        .filter("moves > 0")
    )
