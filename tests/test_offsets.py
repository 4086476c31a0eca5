"""Test that ordered running totals keep partitions balanced."""

from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import spark_partition_id

from graphdocs.operators.ordering import with_offset
from tests.support import rows


def test_with_offset_sorts_at_most_one_block_per_partition(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    bag_df = spark.range(4_000).selectExpr(
        "'only' AS source", "id AS key", "1 + id % 3 AS copies"
    )
    offset_rows = rows(
        with_offset(bag_df, "source", ["key"]).select(
            "key", "offset", spark_partition_id().alias("task")
        )
    )
    assert [offset for _, offset, _ in offset_rows] == [
        0,
        *accumulate(1 + key % 3 for key in range(3_999)),
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in offset_rows).values())
        < 1.5 * 4_000 / 16
    )
