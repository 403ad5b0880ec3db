"""Convert a stream of versioned records to a changelog, with each key's latest version in state."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def version_changes(
    stream_df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's newer version with `sign` 1 and retract any previous one with `sign` -1.

    Values must be non-null. A micro-batch only accesses the state of its own keys, so its cost does
    not grow with history. Each Arrow batch is deduplicated before the shuffle to limit key skew.
    """
    stream_df = stream_df.select(
        key, *order_cols, *stream_df.drop(key, *order_cols).columns
    )
    state_schema = stream_df.drop(key).schema
    change_schema = stream_df.drop(key, *order_cols).withColumn("sign", F.lit(1)).schema
    sort_keys = [(c, "descending") for c in order_cols]
    value_slice = slice(len(order_cols), None)

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(sort_keys)
            yield batch.filter(~batch[key].to_pandas().duplicated().to_numpy())

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(tuple(row[1:]) for pdf in pdfs for row in pdf.to_numpy().tolist())
        previous = state.getOption
        if previous is None or latest[: len(order_cols)] > previous[: len(order_cols)]:
            state.update(latest)
            retractions = [(*previous[value_slice], -1)] if previous else []
            yield pd.DataFrame(
                [(*latest[value_slice], 1), *retractions], columns=change_schema.names
            )

    grouped = stream_df.mapInArrow(keep_latest_per_key, stream_df.schema).groupBy(key)
    return grouped.applyInPandasWithState(
        update_state, change_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
