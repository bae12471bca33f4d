"""Check that optimized plans match their naive equivalents and mitigate key skew."""

import statistics
from collections import defaultdict
from itertools import accumulate
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, data_dir, final_plan, settings, table
from worthbook.analytics import totals
from worthbook.model import YEAR_END, YEAR_START
from worthbook.plans.components import connected_components
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.medians import exact_medians
from worthbook.plans.ordered import (
    SlicedWindowGroups,
    WindowGroups,
    first_per_group,
    choose_window_strategy,
)
from worthbook.plans.workspace import scratch_folder, shared_folder
from worthbook.quality.coverage import control_totals
from worthbook.quality.profiling import value_outliers
from worthbook.sources.tables import read_book

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_df(spark, num_rows=60_000):
    """Build a DataFrame with sequential ids in which half the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("groups", [WindowGroups, SlicedWindowGroups])
def test_window_functions_match_python_reference(spark, as_if_large, groups):
    rng = Random(0)
    keys = [rng.choice([1, 1, 1, None, 2, n + 9]) for n in range(500)]
    rows = [(key, n, rng.randint(-9, 9)) for n, key in enumerate(keys)]
    expected = []
    for key in {key for key, *_ in rows}:
        group_rows = [row for row in rows if row[0] == key]
        neighbours = [None, *[(amount,) for *_, amount in group_rows], None]
        running_sums = list(accumulate(amount for *_, amount in group_rows))
        for i, row in enumerate(group_rows):
            expected.append(
                (
                    *row,
                    neighbours[i],
                    neighbours[i + 2],
                    running_sums[i],
                    running_sums[-1],
                )
            )

    window = groups(["key"], ["position"])
    input_df = table(
        spark, "key int, position int, amount int", rng.sample(rows, len(rows))
    )
    lag_lead_df = window.with_following(
        window.with_previous(input_df, "amount"), "amount"
    )

    assert row_multiset(
        window.with_sums(lag_lead_df, amount=F.col("amount"))
    ) == row_multiset(expected)


def test_sliced_window_distributes_identical_rows_across_partitions(spark, as_if_large):
    duplicates = make_skewed_df(spark).select(
        F.lit(1).alias("key"), F.lit(2).alias("position")
    )
    numbered = SlicedWindowGroups(["key"], ["position"]).with_sums(
        duplicates, rows=F.lit(1)
    )
    partitions = (
        numbered.groupBy(F.spark_partition_id())
        .agg(F.collect_list("running_rows"))
        .collect()
    )
    assert max(len(row_numbers) for _, row_numbers in partitions) <= 60_000 / 4
    assert sorted(n for _, row_numbers in partitions for n in row_numbers) == list(
        range(1, 60_001)
    )


def test_sliced_window_is_chosen_only_for_skewed_keys(spark):
    assert isinstance(
        choose_window_strategy(make_skewed_df(spark), ["key"], ["id"]),
        SlicedWindowGroups,
    )
    assert isinstance(
        choose_window_strategy(make_skewed_df(spark), ["id"], ["key"]), WindowGroups
    )


def test_first_per_group_applies_limit_before_shuffle(spark):
    plan = final_plan(
        first_per_group(make_skewed_df(spark, 100), ["key"], [F.desc("id")])
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, as_if_large, how):
    df = make_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(1)))
    lookup = df.filter("id % 3 < 2").groupBy("key").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = join_skewed(df, lookup, "key", how=how)
        assert "skew=true" in final_plan(joined.groupBy("key").max())
        assert row_multiset(joined) == row_multiset(
            df.join(lookup, "key", how).select(*joined.columns)
        )


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, as_if_large, limit, is_broadcast):
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in final_plan(joined)) == is_broadcast


def test_medians_are_exact(spark, as_if_large):
    rng = Random(2)
    groups = {
        size: [rng.gauss(0, 9) for _ in range(size)] for size in (1, 2, 3, 200, 30_000)
    }
    groups[-1] = [1.0] * 5_000 + [3.0] * 5_000
    groups[-2] = [float(rng.randint(0, 4)) for _ in range(2_001)]
    df = table(
        spark, "key int, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )

    medians = dict(exact_medians(df.repartition(5), ["key"], "x").collect())

    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components_match_depth_first_search(spark):
    rng = Random(3)
    chain = rng.sample(range(1_000, 2_000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, leaf) for leaf in range(3_000, 3_200)],
        (-7, -7),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]

    actual = connected_components(table(spark, "one long, other long", edges))

    assert row_multiset(actual) == row_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_shared_folder_requires_checkpoint_dir_outside_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "local[2]":
        assert shared_folder(session).startswith("file:")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session)


def register_scans(spark, query):
    """Return the plan lines above each assets scan, nearest first, including checkpointed plans."""
    book = read_book(spark, data_dir("sf0.001"))
    plans = []
    original_checkpoint = type(book.assets).checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(final_plan(df))
        return original_checkpoint(df)

    with patch.object(type(book.assets), "checkpoint", capture_plan_and_checkpoint):
        plans.append(final_plan(query(book)))
    lines = "\n".join(plans).splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if "FileScan" in line and "asset#" in line
    ]
    return [lines[i - 1 :: -1] for i in scan_indices]


@pytest.mark.parametrize(
    "query",
    [
        control_totals,
        lambda book: totals.daily_book_value(book, YEAR_START, YEAR_END),
        lambda book: totals.book_rollup(book, YEAR_END),
        lambda book: totals.news_day_outcomes(book, YEAR_END.as_of),
    ],
)
def test_totals_scan_assets_once_and_aggregate_before_shuffle(
    spark, as_if_large, query
):
    (plan_lines,) = register_scans(spark, query)
    first_shuffle = next(i for i, line in enumerate(plan_lines) if "Exchange" in line)
    assert "partial_" in plan_lines[first_shuffle - 1]


def test_value_outliers_scans_assets_twice(spark, as_if_large):
    assert len(register_scans(spark, lambda book: value_outliers(book.assets))) == 2
