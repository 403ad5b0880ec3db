"""Deduplicate lines that appear in many documents, such as menus, notices and licences.

The distinct lines of the corpus are hash-partitioned into shards. In each shard a minimal perfect
hash indexes an array of fingerprints and an array of document counts, about six bytes per line in
total. Lines are looked up in these arrays, so no line is ever joined or shuffled as text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import to_list_array, to_struct_array
from plyworks.llm.frames import (
    TEXT_KEY,
    join_text_results,
    content_key,
    map_texts,
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
)
from plyworks.llm.perfect_hash import PerfectHash
from plyworks.operators.lineage import (
    join_hint,
    materialize,
    materialized,
    observe_metrics,
)

# Document counts are stored in one byte and saturate at this value.
MAX_COUNT = 255

# Arrays stored per shard. Only lines in multiple documents have an owner: the largest document id.
_SHARD_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "ranks": "<u4",
    "fingerprints": "<u4",
    "counts": "u1",
    "shared_slots": "<u4",
    "owners": "<i8",
}
_SHARD_SCHEMA = "shard int, load long, " + ", ".join(
    f"{name} binary" for name in _SHARD_ARRAY_DTYPES
)

# Every chunk probes every shard, so large chunks amortize the per-shard overhead.
_PROBE_CHUNK_BYTES = 1 << 22


def _numeric_doc_id(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def _hash_lines(
    chunk: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, line number and key hash for each key of at least `min_chars`."""
    lines = pc.split_pattern(
        chunk.cast(pa.large_binary()).view(pa.large_string()), "\n"
    )
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = map(
        xxhash.xxh3_128_digest, keys.view(pa.large_binary()).take(eligible).to_pylist()
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()[eligible]
    line_numbers = (eligible - lines.offsets.to_numpy()[text_indices]).astype(np.int32)
    return (
        text_indices,
        line_numbers,
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _line_hashes(text: Column, min_chars: int) -> Column:
    def kernel(chunk: pa.Array) -> pa.Array:
        text_indices, line_numbers, hashes = _hash_lines(chunk, min_chars)
        high, low = hashes.view(np.int64).T
        return to_list_array(
            to_struct_array(line_no=line_numbers, high=high, low=low),
            text_indices,
            len(chunk),
        )

    return map_texts(
        text, lambda: kernel, "array<struct<line_no int, high long, low long>>"
    )


def _hashes_to_numpy(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"], lines["low"]]).view(np.uint64)


def _line_shard_id(shard_count: int) -> Column:
    return F.pmod("high", F.lit(shard_count)).cast("int")


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _hashes_to_numpy(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    counts = lines["documents"].to_numpy()[slot_order]
    arrays = perfect_hash._asdict() | {
        "fingerprints": hashes[slot_order, 1],
        "counts": np.minimum(counts, MAX_COUNT),
        "shared_slots": np.flatnonzero(counts > 1),
        "owners": lines["owner"].to_numpy()[slot_order][counts > 1],
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], "load": [counts.sum()], **packed})


def _probe(
    shard: Mapping[str, bytes], hashes: np.ndarray, min_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and owners of the line hashes in at least `min_documents` documents."""
    arrays = (
        np.frombuffer(shard[name], dtype) for name, dtype in _SHARD_ARRAY_DTYPES.items()
    )
    *perfect_hash_arrays, fingerprints, counts, shared_slots, owners = arrays
    slots = PerfectHash(*perfect_hash_arrays).slots(hashes)
    is_indexed = (slots >= 0) & (fingerprints[slots] == hashes[:, 1].astype(np.uint32))
    common_indices = np.flatnonzero(is_indexed & (counts[slots] >= min_documents))
    return (
        common_indices,
        owners[np.searchsorted(shared_slots, slots[common_indices].astype(np.uint32))],
    )


@dataclass(frozen=True)
class LineIndex:
    """Materialized index shards, one per row, with the shard count and measured size."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    min_chars: int
    lines_per_shard: int


def build_line_index(
    docs: DataFrame,
    min_chars: int = 20,
    lines_per_shard: int = 250_000,
    text: str = "text",
    doc_id: str = "doc_id",
) -> LineIndex:
    """Index every distinct line key of at least `min_chars` code points.

    A key is the line with ASCII whitespace trimmed and A-Z lowercased. Ids are integers; rows with
    the same id count as one document, and null is treated as the lowest id.
    """
    doc_lines = docs.select(
        _numeric_doc_id(doc_id).alias("document"),
        F.inline(_line_hashes(text_or_empty(text), min_chars)),
    )
    lines = doc_lines.groupBy("high", "low").agg(
        F.count_distinct("document").alias("documents"),
        F.max("document").alias("owner"),
    )
    lines, line_metrics = observe_metrics(lines, lines=F.count("*"))
    with materialized(lines) as lines:
        shard_count = max(math.ceil(line_metrics.get["lines"] / lines_per_shard), 1)
        sharded_lines = lines.withColumn("shard", _line_shard_id(shard_count))
        n_partitions = min(shard_count, shuffle_partitions(lines))
        by_shard = sharded_lines.repartitionById(n_partitions, "shard").groupBy("shard")
        shards, size_metrics = observe_metrics(
            by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA),
            bytes=F.sum(sum(map(F.octet_length, _SHARD_ARRAY_DTYPES))),
        )
        shards = materialize(shards)
    return LineIndex(
        shards, shard_count, size_metrics.get["bytes"] or 0, min_chars, lines_per_shard
    )


def _probe_broadcast(text: Column, index: LineIndex, min_documents: int) -> Column:
    """Find each text's common lines using an index that is small enough to broadcast."""
    shards_by_id = {row["shard"]: row.asDict() for row in index.shards.collect()}
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(shards_by_id)
    shard_count = index.shard_count
    min_chars = index.min_chars

    def kernel(shards: dict, chunk: pa.Array) -> pa.Array:
        text_indices, line_numbers, hashes = _hash_lines(chunk, min_chars)
        shard_ids = hashes[:, 0].view(np.int64) % shard_count
        is_common = np.zeros(len(shard_ids), bool)
        owners = np.zeros(len(shard_ids), np.int64)
        for shard_id, shard in shards.items():
            probe_indices = np.flatnonzero(shard_ids == shard_id)
            hits, hit_owners = _probe(shard, hashes[probe_indices], min_documents)
            is_common[probe_indices[hits]], owners[probe_indices[hits]] = (
                True,
                hit_owners,
            )
        common_lines = to_struct_array(
            line_no=line_numbers[is_common], owner=owners[is_common]
        )
        return to_list_array(common_lines, text_indices[is_common], len(chunk))

    result_type = "array<struct<line_no int, owner long>>"
    return map_texts(
        text,
        lambda: partial(kernel, broadcast_shards.value),
        result_type,
        _PROBE_CHUNK_BYTES,
    )


def _probe_partitioned(
    docs: DataFrame, text: Column, index: LineIndex, min_documents: int
) -> DataFrame:
    """Find each distinct text's common lines by cogrouping its line hashes with the shards.

    Each shard is replicated in proportion to its load and the probes are salted across the
    replicas, so a line that appears in every document does not cause skew.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        hits = owners = np.zeros(0, np.int64)
        if len(probes) and len(shard):
            hits, owners = _probe(
                shard.to_pylist()[0], _hashes_to_numpy(probes), min_documents
            )
        return (
            probes.select([TEXT_KEY, "line_no"])
            .take(hits)
            .append_column("owner", [owners])
        )

    shards = index.shards.withColumn(
        "copies", F.ceil(F.col("load") / index.lines_per_shard)
    )
    replica_counts = shards.select("shard", "copies").hint(
        join_hint(shards, 48 * index.shard_count)
    )
    hashes = _line_hashes(text, index.min_chars)
    salted_probes = (
        docs.select(content_key(text).alias(TEXT_KEY), hashes.alias("hashes"))
        .select(TEXT_KEY, F.inline("hashes"))
        .distinct()
        .withColumn("shard", _line_shard_id(index.shard_count))
        .join(replica_counts, "shard")
        .withColumn("copy", F.pmod(F.xxhash64(TEXT_KEY, "line_no"), "copies"))
        .select(TEXT_KEY, "line_no", "high", "low", "shard", "copy")
    )
    replicated_shards = shards.select(
        F.col("shard").alias("home"),
        F.expr("explode(sequence(0, copies - 1)) AS copy"),
        *_SHARD_ARRAY_DTYPES,
    )
    common_lines = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_shards.groupBy("home", "copy"))
        .applyInArrow(
            probe_shard,
            salted_probes.select(TEXT_KEY, "line_no").schema.add("owner", "long"),
        )
    )
    return common_lines.groupBy(TEXT_KEY).agg(
        F.collect_list(F.struct("line_no", "owner"))
    )


def remove_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    index: LineIndex | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Drop lines whose key appears in at least `min_documents` documents.

    Each such line is kept only in the document with the largest id that contains it. The text
    column is rewritten, and `n_lines` (the original count) and `n_dropped` are added, overwriting
    any columns with those names; other columns are preserved. `index` defaults to
    `build_line_index(docs)` and may come from another corpus. It is broadcast only if its measured
    size allows.

    No rows are dropped. A null or empty text counts as one empty line and is returned as an empty
    string, as is a text whose lines are all dropped. Long texts are not truncated. Rows with the
    same id count as one document and keep or drop a line together; null is treated as the lowest
    id. Empty input returns no rows.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {MAX_COUNT}.")
    index = index or build_line_index(docs, text=text, doc_id=doc_id)
    common_col = unused_column_name(docs, "common")
    lines_col = unused_column_name(docs, "lines")
    text_col = text_or_empty(text)
    if join_hint(docs, index.size_bytes) == "broadcast":
        docs = docs.withColumn(
            common_col, _probe_broadcast(text_col, index, min_documents)
        )
    else:
        docs = join_text_results(
            docs,
            text_col,
            _probe_partitioned(docs, text_col, index, min_documents),
            common_col,
        )

    duplicate_lines = F.filter(
        common_col, lambda line: line["owner"] != _numeric_doc_id(doc_id)
    )
    dropped_line_nos = F.coalesce(duplicate_lines["line_no"], F.array())
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_line_nos
    )
    output_columns = {
        text: F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.get(lines_col, line_no)),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_line_nos).cast("long"),
    }
    return (
        docs.withColumn(lines_col, F.split(text_col, "\n"))
        .withColumns(output_columns)
        .drop(common_col, lines_col)
    )
