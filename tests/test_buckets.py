"""Test that a small number of large rows is distributed evenly across buckets."""

import pytest
from pyspark.sql import functions as F

from riskframe.session import get_parallelism
from riskframe.sources.buckets import materialize_bucketed


@pytest.mark.parametrize(("in_one_task", "spread"), [(False, 0), (True, 2)])
def test_assigns_unique_row_numbers_and_balances_buckets(spark, in_one_task, spread):
    n_buckets = get_parallelism(spark)
    df = spark.range(3 * n_buckets, numPartitions=1 if in_one_task else n_buckets)
    bucketed_df = materialize_bucketed(df, "number")
    assignments = bucketed_df.select(
        "id", "number", F.pmod(F.hash("number"), n_buckets)
    ).collect()
    ids, row_numbers, buckets = zip(*assignments)
    bucket_sizes = [buckets.count(bucket) for bucket in range(n_buckets)]
    assert sorted(ids) == list(range(3 * n_buckets))
    assert len(set(row_numbers)) == len(ids)
    assert max(bucket_sizes) - min(bucket_sizes) <= spread
