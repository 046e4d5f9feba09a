"""Tests for splitting rows into candidate matches and definite non-matches by key."""

import pytest
from pyspark.sql import functions as F

from peakledger.operators.sieve import split_by_candidate_keys
from tests.support import values


@pytest.mark.parametrize(
    ("counted", "exact_up_to"), [(300, 300), (300, 0), (100_000, 0)]
)
def test_split_is_disjoint_and_complete_with_no_false_negatives(
    spark, counted, exact_up_to
):
    df = spark.range(3000).withColumn("key", F.nullif("id", F.lit(1)))
    keys_df = spark.range(0, 3000, 10).toDF("key")
    candidate_ids, unmatched_ids = (
        values(split_df, "id")
        for split_df in split_by_candidate_keys(
            df, keys_df, ["key"], counted, exact_up_to
        )
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert set(range(0, 3000, 10)) <= set(candidate_ids) and len(candidate_ids) < 400
