"""Detect documents that contain benchmark passages, even if reformatted or slightly edited."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.arrays import to_list_array, to_struct_array
from plyworks.llm.frames import (
    TEXT_KEY,
    join_text_results,
    content_key,
    map_texts,
    unused_column_name,
    text_or_empty,
)
from plyworks.llm.qgram_filter import PassageIndex, MatchTolerance
from plyworks.operators.lineage import materialize

# Alignments are computed in batches, which needs large chunks.
_CHUNK_BYTES = 1 << 20


def _match_chunk(index: PassageIndex, item_ids: pa.Array, chunk: pa.Array) -> pa.Array:
    doc_indices, item_indices, n_matched, n_passages, edits = index.search(chunk).T
    edits = edits.astype(np.int32)
    matches = to_struct_array(
        item_id=item_ids.take(item_indices), share=n_matched / n_passages, edits=edits
    )
    return to_list_array(matches, doc_indices, len(chunk))


def _search_benchmark_block(
    docs: DataFrame, text: Column, block: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Scan all documents once and return a row per text and matching item in the block."""
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block.toArrow())

    def create_kernel():
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_block.value.columns
        )
        return partial(_match_chunk, PassageIndex(texts, tolerance), item_ids)

    result_type = (
        f"array<struct<item_id {block.dtypes[0][1]}, share double, edits int>>"
    )
    matches = map_texts(text, create_kernel, result_type, _CHUNK_BYTES)
    doc_matches = docs.select(
        content_key(text).alias(TEXT_KEY), matches.alias("matches")
    )
    match_rows = materialize(
        doc_matches.select(TEXT_KEY, F.explode("matches").alias("match"))
    )
    broadcast_block.unpersist()
    return match_rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "matches",
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add an `output` column listing the benchmark items with at least one passage in the document.

    Each match has the `item_id`, the `share` of the item's passages that were found, and the
    minimum `edits` among them. Case, punctuation and whitespace are ignored, and no passage within
    `tolerance` is missed. The benchmark is split by measured size into blocks of about
    `block_bytes`; each block is broadcast for one pass over the documents.

    Matches are sorted by item, and a clean document gets an empty array. Null and empty texts never
    match, on either side. Long texts are not truncated. Duplicate documents get identical results
    and duplicate items count once; ids may be null. An existing `output` column is overwritten and
    all other columns are preserved. Empty input returns no rows, and an empty benchmark leaves
    every document clean.
    """
    item_texts = text_or_empty(item_text).cast("binary").alias("text")
    items = benchmark.select(F.col(item_id).alias("id"), item_texts).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + tolerance.passage_chars)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    text_col = text_or_empty(text)
    block_id = F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))
    block_matches = (
        _search_benchmark_block(docs, text_col, items.filter(block_id == n), tolerance)
        for n in range(n_blocks)
    )
    match_rows = reduce(DataFrame.union, block_matches)
    matches = match_rows.groupBy(TEXT_KEY).agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    return join_text_results(docs, text_col, matches, output).withColumn(
        output, F.coalesce(output, F.array())
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that have no `find_contamination` matches, preserving all columns."""
    matches_col = unused_column_name(docs)
    annotated = find_contamination(docs, benchmark, output=matches_col, **options)
    return annotated.filter(F.size(matches_col) == 0).drop(matches_col)
