"""Change detection for incoming batches with corrected, duplicate or late-arriving rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.operators.groups import latest_per_key
from plyworks.operators.lineage import (
    join_hint,
    materialized,
    observe_metrics,
    table_bytes,
)


@contextmanager
def newer_versions(
    delivered: DataFrame,
    look_up: Callable[[DataFrame], DataFrame],
    key: str,
    order: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the latest incoming row per key, if it is newer by `order` than the stored row.

    `look_up` returns the stored rows for a DataFrame of keys, which gets a broadcast hint if its
    measured size is small. The added `replaced` struct holds the stored row, or null for a new key.
    Nulls sort first. Replayed or stale rows produce no output. The result is only valid inside the
    `with` block.
    """
    stored_version = F.struct(
        *(F.col("replaced")[column].alias(column) for column in order)
    )
    is_newer = F.col("replaced").isNull() | (F.struct(*order) > stored_version)

    candidates = latest_per_key(delivered, [key], order)
    observed, metrics = observe_metrics(
        candidates, key_bytes=table_bytes(candidates.select(key))
    )
    with materialized(observed) as latest:
        stored = look_up(
            latest.select(key).hint(join_hint(latest, metrics.get["key_bytes"]))
        )
        replaced = stored.select(key, F.struct(*delivered.columns).alias("replaced"))
        newer = latest.join(replaced, key, "left").filter(is_newer)
        yield newer.select(*delivered.columns, "replaced")


def signed_changes(versions: DataFrame) -> DataFrame:
    """Convert `newer_versions` output into additions (`sign` 1) and retractions (`sign` -1)."""
    addition = F.struct(*versions.drop("replaced").columns).withField("sign", F.lit(1))
    retraction = F.col("replaced").withField("sign", F.lit(-1))
    return versions.select(F.inline(F.array(addition, retraction))).filter(
        F.col("sign").isNotNull()
    )
