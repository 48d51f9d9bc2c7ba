"""Test the operators against brute-force implementations, using multi-partition inputs."""

import heapq
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from rollbook.operators import components, joins, repeats
from rollbook.operators.apportion import apportion
from rollbook.operators.clustering import cluster_patterns
from rollbook.operators.crossfit import LinearModel, cross_fit
from rollbook.operators.frequent import find_frequent_keys
from rollbook.operators.ranking import (
    with_row_number,
    with_running_total,
    top_percent_per_group,
)
from rollbook.operators.regression import fit_least_squares
from rollbook.operators.reshape import project
from rollbook.operators.sampling import stratified_sample
from rollbook.sources.literals import create_literal_table
from rollbook.sources.workspace import stage
from tests.support import assert_same_rows, assert_same_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def numbers(spark):
    """Return a factory for DataFrames with bigint columns."""
    return lambda columns, rows: create_literal_table(
        spark, dict.fromkeys(columns.split(), "bigint"), rows
    ).repartition(3)


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slices", [None, "-level"])
def test_running_total_handles_skew_null_groups_and_null_sort_values(numbers, slices):
    rng = random.Random(1)
    teams = [1, 1, 1, 2, None]
    levels = [None, 1, 2, 3]
    rows = [
        (key, rng.choice(teams), rng.choice(levels), rng.randint(-3, 9))
        for key in range(500)
    ]
    totals, expected = Counter(), []
    for key, group, _, value in sorted(
        rows, key=lambda row: (row[2] is not None, -(row[2] or 0), row[0])
    ):
        expected.append((key, group, totals[group]))
        totals[group] += value
    order = ["level DESC NULLS FIRST", "key"]
    result = with_running_total(
        numbers("key team level value", rows), "value", order, ["team"], slices
    )
    assert_same_rows(
        result.select("key", "before", "group_total").collect(),
        [(key, before, totals[group]) for key, group, before in expected],
    )


def test_row_number_distributes_large_group_across_partitions(spark):
    result = with_row_number(
        project(spark.range(20_000), "id", team="1"), ["id DESC"], ["team"]
    )
    assert result.filter("position + id = 20000").count() == 20_000
    assert largest_partition_share(result.filter("position > 0")) < 0.6


@pytest.mark.parametrize(
    ("size", "share", "kept"), [(100, 7, 7), (10, 10, 1), (11, 10, 2), (1, 10, 1)]
)
def test_top_percent_rounds_up_exactly(spark, size, share, kept):
    assert sorted(
        row.id
        for row in top_percent_per_group(spark.range(size), share, ["id"]).collect()
    ) == list(range(kept))


@pytest.fixture
def repeating(numbers):
    """Return three skewed DataFrames: key 1 is hot in the first two, and key 2 in the third."""
    rng = random.Random(2)

    def make_skewed_df(columns, hot_keys):
        keys = [rng.choice([None, *range(12)]) for _ in range(25)] + hot_keys
        return numbers(
            columns, [(key, rng.randint(0, 1), rng.randint(-5, 5)) for key in keys]
        )

    return [
        make_skewed_df("key a x", [1] * 60),
        make_skewed_df("key b y", [1] * 12),
        make_skewed_df("key c z", [2] * 30),
    ]


def test_preaggregated_join_matches_join_then_aggregate(repeating):
    grouped = joins.join_all(repeating, "key").groupBy("key", "a", "c")
    expected = grouped.agg(
        count("*").alias("n"), F.sum("z").alias("z"), F.sum("y").alias("y")
    )
    assert_same_table(
        joins.preaggregated_join(repeating, "key", ["a", "c"], ["z", "y"], count="n"),
        expected,
    )


def test_preaggregated_join_avoids_row_explosion(spark):
    tables = [project(spark.range(100_000), key="1L", **{name: "2"}) for name in "xyz"]
    assert_same_rows(
        joins.preaggregated_join(tables, "key", [], ["y"], count="n").collect(),
        [(1, 10**15, 2 * 10**15)],
    )


def test_salted_join_distributes_hot_keys_and_preserves_rows(
    repeating, numbers, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    lookup_df = numbers("key w", [(key, -key) for key in range(10)])
    unsalted = joins.join_all([*repeating, lookup_df], "key")
    salted = joins.salted_join(repeating, "key", [lookup_df])
    assert_same_table(salted, unsalted)
    assert largest_partition_share(salted) < 0.35 < largest_partition_share(unsalted)


def test_overlap_join_returns_each_overlapping_pair_once(numbers):
    rng = random.Random(3)

    def make_intervals():
        bounds = {
            team: sorted({0, 400, *rng.sample(range(120), 25)}) for team in (1, 2)
        }
        return [
            (team, start, stop, start)
            for team in bounds
            for start, stop in zip(bounds[team], bounds[team][1:])
        ]

    left, right = make_intervals(), make_intervals()
    overlaps = [
        (a[0], a[3], b[3], min(a[2], b[2]) - max(a[1], b[1]))
        for a in left
        for b in right
        if a[0] == b[0]
    ]
    result = joins.overlap_join(
        numbers("team start stop a", left),
        numbers("team start stop b", right),
        ["team"],
        8,
    )
    assert_same_rows(result.collect(), [pair for pair in overlaps if pair[3] > 0])


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converges_quickly_on_long_chain(
    numbers, monkeypatch, shuffled
):
    chain = random.Random(4).sample(range(200), 200) if shuffled else list(range(200))
    edges = [
        *zip(chain, chain[1:]),
        *((1009, leaf) for leaf in range(1000, 1009)),
        (2000, 2000),
    ]
    staged = []
    monkeypatch.setattr(components, "stage", lambda df: staged.append(df) or stage(df))
    result = components.connected_components(numbers("one other", edges)).collect()
    assert_same_rows(
        result,
        [(node, node // 1000 * 1000) for node in [*chain, *range(1000, 1010), 2000]],
    )
    assert len(staged) <= 14


def test_connected_components_distributes_edges_of_high_degree_node(
    spark, configured, monkeypatch
):
    shares = []

    def spy_spread_lookup(*args, **kwargs):
        joined = joins.spread_lookup(*args, **kwargs)
        shares.append(largest_partition_share(joined))
        return joined

    monkeypatch.setattr(components, "spread_lookup", spy_spread_lookup)
    # Use more partitions: with only eight salts, three can hash to the same partition.
    with configured({"spark.sql.shuffle.partitions": "32"}):
        result = components.connected_components(
            project(spark.range(1, 3000), one="0L", other="id")
        )
    assert_same_rows(result.groupBy("component").count().collect(), [(0, 3000)])
    assert max(shares) < 0.3


def allocate_seats_sequentially(claims, budget):
    heap = [
        (Fraction(seats, population), -population, key, seats)
        for key, _, population, seats in claims
    ]
    heapq.heapify(heap)
    allocations = Counter()
    for _ in range(budget):
        _, neg_population, key, seats = heap[0]
        allocations[key] += 1
        heapq.heapreplace(
            heap, (Fraction(seats + 1, -neg_population), neg_population, key, seats + 1)
        )
    return allocations


def test_apportion_matches_sequential_allocation(numbers):
    rng = random.Random(5)
    scenarios = {
        "mixed": ([(rng.randint(1, 400), rng.randint(0, 9)) for _ in range(80)], 150),
        "all tied": ([(30 * size, size) for size in (1, 2, 3) for _ in range(15)], 52),
        "more empty claims than seats": (
            [(rng.choice([5, 9]), 0) for _ in range(20)] + [(900, 1)],
            7,
        ),
        "one giant": ([(2 * 10**9, 3), (40, 0), (10**5, 1), (300, 2)], 30_000),
        "closer than doubles can tell": ([(10**9 + 1, 10**9), (10**9, 10**9 - 1)], 1),
        "no budget": ([(10, 0)], 0),
    }
    claims, budgets, expected = [], [], Counter()
    for team, (sizes, budget) in enumerate(scenarios.values()):
        team_claims = [
            (1000 * team + index, team, population, seats)
            for index, (population, seats) in enumerate(sizes)
        ]
        claims += team_claims
        budgets.append((team, budget))
        expected += allocate_seats_sequentially(team_claims, budget)
    result = apportion(
        stage(numbers("key team people held", claims)),
        numbers("team budget", budgets),
        "team",
        "key",
    )
    assert_same_rows(result.select("key", "won").collect(), expected.items())


def test_frequent_keys_are_exact_at_the_threshold(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 100 = 1 AND id > 1 THEN -2 WHEN id >= 7000 THEN -3 ELSE id END"
    df = project(spark.range(10_000, numPartitions=7), key=key_expr).union(
        project(spark.range(5000), key="NULL")
    )
    assert_same_rows(
        find_frequent_keys(df, "key", 100).collect(),
        [(-1, 100, 10_000), (-3, 2940, 10_000)],
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = project(spark.range(3000), "id", team="nullif(id % 3, 0)")

    def collect_sample(source_df, seed):
        return {
            tuple(row)
            for row in stratified_sample(source_df, ["team"], "id", 20, seed).collect()
        }

    baseline = collect_sample(df, seed=1)
    assert len(baseline) == 150
    assert baseline == collect_sample(df.orderBy(desc("id")).repartition(5), seed=1)
    assert baseline != collect_sample(df, seed=2)


def test_least_squares_recovers_coefficients_and_detects_collinearity(spark):
    df = project(
        spark.range(60), a="id % 7", b="id % 5", y="3 + 2 * (id % 7) - 0.5 * (id % 5)"
    )
    assert fit_least_squares(df, ["1", "a", "b"], "y").coefficients == pytest.approx(
        [3, 2, -0.5]
    )
    for collinear_term in ("a / 3 - b", "0.1", "0"):
        assert (
            fit_least_squares(df, ["1", "a", "b", collinear_term], "y").coefficients
            is None
        )


def test_cross_fit_prevents_label_leakage(spark):
    model = LinearModel(label="y", numbers=["x"], codes=["kind"], prior=0)

    def get_predictions(label_of_row_5):
        label = f"CASE id WHEN 5 THEN {label_of_row_5} WHEN 6 THEN NULL ELSE 2 * (id % 9) + 10 * (id % 2) END"
        df = project(
            spark.range(600), "id", x="id % 9", kind="nullif(id % 2, 0)", y=label
        )
        return {row.id: row.prediction for row in cross_fit(df, "id", model).collect()}

    baseline = get_predictions(20)
    perturbed = get_predictions(5000)
    assert baseline[5] == perturbed[5] == pytest.approx(20, abs=0.2)
    assert baseline[6] == pytest.approx(12, abs=0.2)
    assert baseline != perturbed


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_and_null_keys(spark, how):
    df = project(
        spark.range(900_000, numPartitions=64),
        key="array(7, NULL, id)[id % 3]",
        item="id % 2",
    )
    lookup_df = project(spark.range(2, 900_000, 5), key="id", item="0L")
    joined = joins.lookup_join(df, lookup_df, ["key", "item"], how)
    assert largest_partition_share(joined.filter("key = 7 OR key IS NULL")) < 0.3
    agg_exprs = ("count(*)", "count(key)", "sum(key + item)")
    assert (
        joined.selectExpr(*agg_exprs).first()
        == df.join(lookup_df, ["key", "item"], how).selectExpr(*agg_exprs).first()
    )


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_prefilter_keeps_all_or_no_rows_per_key(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = project(spark.range(3000), key="id % 1000", item="nullif(id % 2, 0)")
    filtered = joins.bloom_prefilter(df, df.filter("key < 10"), ["key", "item"])
    counts = dict(filtered.groupBy("key").count().collect())
    assert (
        set(range(10)) <= set(counts)
        and set(counts.values()) == {3}
        and len(counts) < 250
    )


def test_count_row_occurrences_bounds_partition_size_under_skew(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(joins, "HOT_ROWS", 1000)
    df = project(spark.range(30_000), key="if(id < 10000, NULL, id % 19990)", item="1")
    counts_df = repeats.count_row_occurrences(df)
    assert dict(counts_df.select("key", "size").collect()) == Counter(
        row.key for row in df.collect()
    )
    assert largest_partition_share(counts_df) < 1000 / 19_991


def test_spread_lookup_preserves_rows_and_avoids_skew(spark):
    df = project(spark.range(3000), "id", key="array('hot', NULL, string(id))[id % 3]")
    lookup_df = create_literal_table(
        spark, {"key": "string", "value": "int"}, [("hot", 1), ("5", 2), ("absent", 3)]
    )
    joined = joins.spread_lookup(df, lookup_df, "key", spread_by="id")
    assert_same_table(joined, df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined) < 0.3


def test_cross_fit_preserves_effects_of_rare_categories(spark):
    level_expr = "CASE WHEN id < 30 THEN 700 WHEN id < 60 THEN NULL ELSE id % 45 END"
    value_expr = "CASE WHEN id < 30 THEN 9 WHEN id < 60 THEN -9 ELSE 0 END"
    df = project(spark.range(5000), "id", level=level_expr, value=value_expr)
    predictions = cross_fit(
        df, "id", LinearModel(label="value", numbers=[], codes=["level"], prior=0)
    ).collect()
    assert all(
        row.prediction == pytest.approx(row.value, abs=0.6) for row in predictions
    )


@pytest.mark.parametrize("size", [12, 19, 21])
def test_cross_fit_is_accurate_on_small_datasets(spark, size):
    model = LinearModel(label="3 * id", numbers=["id"], codes=[], prior=0)
    assert all(
        abs(row.prediction - 3 * row.id) < 1
        for row in cross_fit(spark.range(size), "id", model).collect()
    )


def test_logistic_regression_converges_or_raises(spark, monkeypatch):
    label = "if(id < 2000, id % 10 > 0, id % 100 = 0)"
    model = LinearModel(
        label=label, numbers=["int(id < 2000)"], codes=[], prior=0.01, binary=True
    )
    predictions = (
        cross_fit(spark.range(50_000), "id", model)
        .filter("id IN (1, 9999)")
        .orderBy("id")
        .collect()
    )
    assert [row.prediction for row in predictions] == pytest.approx(
        [0.9, 0.01], rel=0.1
    )
    monkeypatch.setattr("rollbook.operators.crossfit._MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        cross_fit(spark.range(50_000), "id", model)


@pytest.mark.parametrize(
    ("size", "label"), [(1, "true"), (8, "id < 3"), (200, "false"), (200, "id % 9 > 4")]
)
def test_probabilities_stay_strictly_between_zero_and_one_on_degenerate_data(
    spark, size, label
):
    model = LinearModel(
        label=label, numbers=["id % 9", "1"], codes=[], prior=0.1, binary=True
    )
    assert all(
        0 < row.prediction < 1
        for row in cross_fit(spark.range(size), "id", model).collect()
    )


@pytest.mark.parametrize(
    "patterns",
    [[5], [0, 0, 255], [1, 2, 4, 8, 16, 32], [0] * 90 + [1, 2, 3, 4, 5, 6, 7]],
)
def test_few_points_give_as_many_clusters_as_possible(numbers, patterns):
    rows = cluster_patterns(
        numbers("pattern", [[pattern] for pattern in patterns]), "pattern", 8, 6
    ).collect()
    assert {row.cluster for row in rows} == set(range(min(6, len(set(patterns)))))
    assert np.isclose(
        sum(row.distance for row in rows), 0 if len(set(patterns)) <= 6 else 1
    )
