"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import Texts, expand_ranges, lengths_to_offsets, iter_slices
from plyworks.llm.frames import (
    content_key,
    map_texts,
    unused_column_name,
    text_or_empty,
)
from plyworks.llm.hamming import BITS, label_components
from plyworks.operators.lineage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Use the same seed as Spark's xxhash64 so that shingle hashes match those computed in SQL.
_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16


def _fingerprints(shingle_words: int, chunk: pa.Array) -> pa.Array:
    words, n_words = Texts.of_bytes(chunk).words()
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = expand_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, n_shingles)] - 1

    lowercased = words.units.tobytes().lower()
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = iter_slices(lowercased, starts[batch], ends[batch])
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )

    nonzero_counts = n_shingles[n_words > 0]
    shingle_offsets = lengths_to_offsets(nonzero_counts)[:-1]
    bits = np.zeros(len(nonzero_counts), np.uint64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, shingle_offsets)
        bits |= (2 * bit_counts > nonzero_counts).astype(np.uint64) << bit
    fingerprints = np.zeros(len(chunk), np.int64)
    fingerprints[n_words > 0] = bits.view(np.int64)
    return pa.array(fingerprints)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, with each bit set if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words
    hashes to 0. The text must not be null.
    """
    return map_texts(text, lambda: partial(_fingerprints, shingle_words), "long")


def _find_group_representatives(
    members: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's `label`, and each label's minimum member as `first`."""
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    labels = label_components(distinct, max_distance)
    return labels.drop("first"), labels.groupBy("label").agg(
        F.min("first").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's lowest id).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and every such
    pair is found. Null, empty and blank texts have fingerprint 0, which is matched like any other.
    Long texts are not truncated. All rows are returned, including duplicates, and sharing an id
    does not connect rows. `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives empty output.
    """
    fingerprint = simhash(text_or_empty(text), shingle_words).alias("fingerprint")
    members = materialize(docs.select(F.col(doc_id).alias("member"), fingerprint))
    labels, representatives = _find_group_representatives(members, max_distance)
    # Both sides of each join are materialized so adaptive query execution can split skewed groups.
    groups = materialize(
        labels.join(materialize(representatives), "label").select(
            "fingerprint", "first"
        )
    )
    grouped = members.join(groups, "fingerprint").select(
        "member", "fingerprint", "first"
    )
    return grouped.toDF(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text; among rows with the same id and text, an arbitrary one is kept. All texts with no words
    form one group.
    """
    row_key = content_key(F.isnull(doc_id), F.col(doc_id), text_or_empty(text))
    sort_fields = F.isnull(doc_id).alias("unnamed"), F.col(doc_id).alias("id")
    member = F.struct(*sort_fields, row_key.alias("key"))
    fingerprint = simhash(text_or_empty(text), shingle_words).alias("fingerprint")
    _, representatives = _find_group_representatives(
        docs.select(member.alias("member"), fingerprint), max_distance
    )
    key_fields = {unused_column_name(docs, field): field for field in ("high", "low")}
    retained_keys = representatives.select("first.key.*").toDF(*key_fields)
    join_keys = list(key_fields)
    keyed = docs.withColumns(
        {name: row_key[field] for name, field in key_fields.items()}
    )
    return (
        keyed.dropDuplicates(join_keys)
        .join(retained_keys, join_keys, "left_semi")
        .drop(*join_keys)
    )
