"""Group-size diagnostics against plain Python on generated inputs."""

import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators import profiling

keys = st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=40)


def _frame(spark, values):
    return spark.createDataFrame([(v, i % 3) for i, v in enumerate(values)], "product_id STRING, w INT")


@settings(max_examples=25, deadline=None)
@given(keys)
def test_histogram_matches_definition(spark, values):
    sizes = {}
    for v in values:
        sizes[v] = sizes.get(v, 0) + 1
    n = list(sizes.values())
    lo, hi = min(n), max(n)
    rows = {r.bin: r for r in profiling.group_size_histogram(_frame(spark, values)).collect()}
    if lo == hi:
        assert list(rows) == [0] and rows[0].groups == len(n)
        assert rows[0].lower == rows[0].upper == lo
        return
    width = (hi - lo) / 10
    expected = [0] * 10
    for x in n:
        expected[min(math.floor((x - lo) / width), 9)] += 1
    assert [rows[b].groups for b in range(10)] == expected
    assert sum(expected) == len(n)
    assert math.isclose(rows[9].upper, hi)


@settings(max_examples=25, deadline=None)
@given(keys)
def test_skew_and_summary_match_definition(spark, values):
    df = _frame(spark, values)
    sizes = {}
    for v in values:
        sizes[v] = sizes.get(v, 0) + 1
    n = list(sizes.values())
    skew = profiling.partition_skew(df, [("product_id",)]).first()
    assert (skew.rows, skew.groups, skew.max_group) == (len(values), len(n), max(n))
    assert skew.skew >= 1.0 - 1e-12
    assert math.isclose(skew.skew, max(n) / (len(values) / len(n)))
    summary = profiling.group_size_summary(df, ["product_id"]).first()
    assert summary.groups == len(n) and summary.min == min(n) and summary.max == max(n)
    assert math.isclose(summary.mean, statistics.mean(n))
    if len(n) == 1:
        assert summary.stddev is None
    else:
        assert math.isclose(summary.stddev, statistics.stdev(n))


def test_empty_input(spark):
    empty = spark.createDataFrame([], "product_id STRING")
    skew = profiling.partition_skew(empty, [("product_id",)]).first()
    assert (skew.rows, skew.groups, skew.max_group, skew.mean_group, skew.skew) == (
        0, 0, 0, None, None)
    summary = profiling.group_size_summary(empty, ["product_id"]).first()
    assert (summary.groups, summary.mean, summary.stddev, summary.min, summary.max) == (
        0, None, None, None, None)
    assert profiling.group_size_histogram(empty).count() == 0


def test_key_set_arguments(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "product_id STRING, w INT")
    assert [r.key_set for r in profiling.partition_skew(df, "product_id").collect()] == [
        "product_id"]
    assert [r.key_set for r in profiling.partition_skew(df, ["product_id", "w"]).collect()] == [
        "product_id,w"]
    many = profiling.partition_skew(df, [("product_id",), ("w",)]).collect()
    assert sorted(r.key_set for r in many) == ["product_id", "w"]
