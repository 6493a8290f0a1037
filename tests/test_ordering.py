"""Tests for ranks, running totals, quantiles and ntiles against single-partition equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, lit, row_number, when

from cohortwatch.operators import lookup
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.ordering import top_k_per_group, latest_per_key, sort_rows
from tests.builders import frame, collect_tuples
from tests.execution import physical_plan, get_partition_sizes

pytestmark = pytest.mark.usefixtures("many_slices")

LOGINS = [1, 2, 2, 2, 3, 4, 5, 6, 7, 9]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with tied values, a hot key, null keys and many rare keys."""
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice(["hot", "hot", None, f"rare {key}"]),
            rng.randrange(5),
            rng.randrange(3),
        )
        for key in range(600)
    ]
    return frame(spark, rows, "key BIGINT, team STRING, value INT, amount INT")


def assert_matches_window_functions(df, partition_cols):
    order_cols = [desc("value"), "key"]
    partition_window = Window.partitionBy(*partition_cols)
    ordered_window = partition_window.orderBy(*order_cols)
    expected = df.withColumns(
        {
            "rank": row_number().over(ordered_window),
            "n": count("*").over(partition_window),
            "next_amount": lead("amount").over(ordered_window),
            "cum_amount": F.sum("amount").over(ordered_window),
            "total_amount": F.sum("amount").over(partition_window),
        }
    )
    actual = sort_rows(df, order_cols, partition_cols).with_rank().with_next("amount")
    actual = actual.with_running_totals(amount="amount").frame()
    assert actual.columns == expected.columns
    assert collect_tuples(actual, "key") == collect_tuples(expected, "key")


@pytest.mark.parametrize("by", [[], ["team"]])
def test_sort_rows_matches_window_functions(skewed, by):
    assert_matches_window_functions(skewed, by)


def test_sort_rows_matches_window_functions_without_broadcast(skewed, nothing_is_small):
    assert_matches_window_functions(skewed, ["team"])


def test_hot_key_with_constant_value_is_spread_across_partitions(spark):
    df = spark.range(8000).withColumns({"team": lit("hot"), "value": lit(1)})
    sorted_rows = sort_rows(df, ["value", "id"], ["team"])
    assert max(get_partition_sizes(sorted_rows.with_rank().frame())) < 2000
    assert (
        max(get_partition_sizes(sorted_rows.with_running_totals(value="value").frame()))
        < 2000
    )


def test_ranking_sorted_rows_does_not_shuffle(skewed):
    ranked_df = sort_rows(skewed, ["key"], ["team"]).with_rank().frame()
    assert "Exchange" not in physical_plan(ranked_df).replace("BroadcastExchange", "")


def test_non_broadcast_lookup_join_salts_hot_key(spark, nothing_is_small):
    df = spark.range(8000).withColumn("team", when(col("id") > 0, "hot"))
    lookup_df = frame(
        spark, [("hot", 1), (None, 2), ("absent", 3)], "team STRING, number INT"
    )
    joined_df = join_lookup(df, lookup_df, ["team"], salt=hash_salt("id"))
    assert collect_tuples(joined_df.groupBy("number").count(), "number") == [
        (1, 7999),
        (2, 1),
    ]
    assert max(get_partition_sizes(joined_df)) < 2000


def test_lookup_over_broadcast_byte_limit_is_not_collected(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    wide_df = spark.range(2).withColumn("text", lit("x" * 1000))
    assert "LocalTableScan" not in physical_plan(
        join_lookup(spark.range(5), wide_df, ["id"])
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = top_k_per_group(skewed, 2, [desc("value"), "key"], ["team"])
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    expected_df = skewed.filter("team = 'hot'").orderBy(desc("value"), "key").limit(2)
    assert collect_tuples(
        top_df.filter("team = 'hot'").orderBy("rank").drop("rank")
    ) == collect_tuples(expected_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        (1, None, None, "start"),
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (2, None, None, "only"),
    ]
    df = frame(spark, rows, "key INT, day INT, serial INT, note STRING")
    assert collect_tuples(latest_per_key(df, "key", ["day", "serial"]), "key") == [
        rows[2],
        rows[3],
    ]
