import pyarrow as pa
import pytest

from plyworks.llm.workers import buffer_results, map_parts


@pytest.mark.parametrize("size", [1, 1 << 20])
def test_buffer_results_consumes_all_input_before_yielding(size):
    batches = [pa.array([bytes([n]) * size]) for n in range(20)]
    batch_iter = iter(batches)
    results = buffer_results(batch_iter)
    first = next(results)
    assert not list(batch_iter)
    assert [first, *results] == batches


def test_map_parts_keeps_groups_intact_across_arrow_batches(spark, settings):
    def sum_ids(group):
        return pa.table({"total": [sum(group["id"].to_pylist())]})

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(100).selectExpr("id", "int(id % 7) AS part")
    totals = [row.total for row in map_parts(df, 2, sum_ids, "total long").collect()]
    assert sorted(totals) == sorted(sum(range(part, 100, 7)) for part in range(7))
