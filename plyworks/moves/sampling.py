"""Deterministic sampling for plotting and exploratory analysis."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.presence import is_non_empty

PLOT_FRACTION = 0.001


def in_hash_sample(key: Column, fraction: float) -> Column:
    """Test whether the first 32 bits of the key's MD5, scaled to [0, 1), are below `fraction`."""
    threshold = math.ceil(fraction * 2**32)
    return F.md5(key) < f"{threshold:08x}" if threshold < 2**32 else key.isNotNull()


def sample_rows(
    rows: DataFrame,
    fraction: float = PLOT_FRACTION,
    seed: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return a deterministic sample of the rows that does not depend on partitioning.

    With `keys`, the key values are hashed, so rows with equal keys are kept or dropped together;
    null is treated as an empty string. Without `keys`, the input must be read from Parquet files,
    and each row is sampled independently by hashing its file name, file size and row index.
    """
    if keys:
        key_cols = (F.coalesce(F.col(key).cast("string"), F.lit("")) for key in keys)
        return rows.filter(
            in_hash_sample(F.concat_ws(":", F.lit(str(seed)), *key_cols), fraction)
        )
    metadata_cols = (
        f"_metadata.{name}" for name in ("file_name", "file_size", "row_index")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *metadata_cols), 11) / 2.0**53
    )
    return rows.filter(uniform_hash < fraction)


def sample_games(moves: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Sample whole games by hashing `game_id`, reproducibly across clusters and file layouts."""
    seeded_id = F.concat(F.lit(f"{seed}:"), "game_id")
    return moves.filter(is_non_empty("game_id") & in_hash_sample(seeded_id, fraction))
