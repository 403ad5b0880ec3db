import heapq
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from plyworks.llm import queries, sharding
from plyworks.llm.frames import text_or_empty
from tests.llm.samples import (
    create_documents_df,
    has_clashing_columns,
    edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)


def assign_text_shards(docs_df, num_shards):
    return sharding.assign_shards(
        docs_df,
        num_shards,
        sharding.record_size(),
        text_or_empty("text"),
        F.col("doc_id"),
    )


def assert_groups_intact_and_slots_contiguous(rows, get_group_key):
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shards_by_group[get_group_key(row)].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(sharding.difference(sizes, [0, 0]), sizes)) == [14, 16]
    assert sorted(np.bincount(sharding.difference(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert sharding.difference([3, 4], [9, 0]).tolist() == [1, 1]


def test_differencing_balances_better_than_greedy_largest_first():
    sizes = np.random.default_rng(1).integers(1, 10**6, 2000).tolist()
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_loads, greedy_loads[0] + size)
    assert 10 * np.ptp(
        np.bincount(sharding.difference(sizes, [0] * 8), sizes)
    ) < np.ptp(greedy_loads)


def test_query_balances_shards_by_bytes(spark, server_logs, table):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in table("documents")}
    rows = queries.balanced_shards(spark, server_logs).collect()
    assert sort_rows(row[:4] + row[6:] for row in rows) == sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_groups_intact_and_slots_contiguous(rows, lambda row: texts[row.doc_id])
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 24 and np.ptp(loads) < 0.001 * loads.mean()


def test_balances_skewed_groups_across_tasks_regardless_of_partitioning(spark):
    group_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END"
    skewed_df = spark.range(9000).selectExpr(
        "id", f"{group_expr} AS g", f"pmod(hash({group_expr}), 500) AS bytes"
    )
    skewed_df = skewed_df.withColumn("bytes", F.expr("if(g < 0, 250, bytes)"))
    rows, repartitioned_rows = (
        sharding.assign_shards(
            df, 6, F.col("bytes"), F.col("g"), F.col("id"), 1
        ).collect()
        for df in (skewed_df, skewed_df.repartition(5))
    )
    assert sort_rows(rows) == sort_rows(repartitioned_rows)
    assert_groups_intact_and_slots_contiguous(rows, lambda row: row.g)
    *other_loads, max_load = sorted(
        np.bincount([r.shard for r in rows], [r.bytes for r in rows])
    )
    assert max_load == 3000 * 250 and np.ptp(other_loads) < 0.0005 * np.mean(
        other_loads
    )


def test_assigns_shard_to_every_edge_case_row(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows())
    ).selectExpr("*", "'stale' AS shard")
    rows = assign_text_shards(docs_df, 24).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(edge_case_rows())
    assert all(map(has_clashing_columns, rows))
    assert_groups_intact_and_slots_contiguous(rows, lambda row: row.text or "")
    assert assign_text_shards(create_documents_df(spark, []), 24).count() == 0


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharding.write_shards(
        create_documents_df(spark, edge_case_rows()), str(tmp_path / "shards"), shards=3
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
