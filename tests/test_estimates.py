"""Test queries with no SQL equivalent against brute-force results, error bounds or held-out accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from rollbook.functions.amenities import AMENITIES, CORE_AMENITIES
from rollbook.operators.reshape import with_expressions
from rollbook.plans.enrolment import estimate_distinct_schools, build_school_sketches
from rollbook.queries import (
    enrolment,
    infrastructure,
    predictions,
    quality,
    retention,
    staffing,
    transitions,
)
from rollbook.sources.census import CensusYear
from rollbook.vocabulary import PUPIL_COUNT_COLUMNS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    connect_duckdb,
    read_csv_output,
    records,
    run_reference_sql,
    write_census,
)


def run_reference_as_pandas(folder, name):
    return run_reference_sql(folder, name).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    schools = records(run_reference_sql(data_dir, "school_staffing"))
    ptr_by_key = {
        (row["census_year"], row["pseudocode"]): row["ptr"] for row in schools
    }
    groups = defaultdict(list)
    for row in records(run_reference_sql(data_dir, "profile_rows")):
        if (ptr := ptr_by_key.get((row["census_year"], row["pseudocode"]))) is not None:
            groups[row["census_year"], "state", row["state"]].append(ptr)
            groups[row["census_year"], "nation", None].append(ptr)

    actual = collect_by_key(
        staffing.approx_ptr_quantiles(spark, data_dir),
        "census_year",
        "place_level",
        "state",
        "percentile",
    )
    assert set(actual) == {
        (*group, percentile)
        for group in groups
        for percentile in (10, 25, 50, 75, 90, 99)
    }
    for key, row in actual.items():
        values = sorted(groups[key[:3]])
        min_rank = bisect_left(values, row["ptr"]) + 1
        max_rank = bisect_right(values, row["ptr"])
        tolerance = 0.005 * len(values) + 1
        assert row["schools"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["percentile"] / 100
            <= max_rank + tolerance
        )


def test_approx_school_counts_are_within_five_percent(spark, data_dir):
    schools_by_group = defaultdict(set)
    for row in records(run_reference_sql(data_dir, "enrolment_rows")):
        key = row["item_group"], row["item_id"]
        if None not in (*key, row["pseudocode"]) and any(
            (row[column] or 0) > 0 for column in PUPIL_COUNT_COLUMNS
        ):
            for period in (str(row["census_year"]), "both"):
                schools_by_group[(*key, period)].add(row["pseudocode"])
    actual = collect_by_key(
        enrolment.approx_school_counts(spark, data_dir),
        "item_group",
        "item_id",
        "period",
    )
    assert {key: row["schools"] for key, row in actual.items()} == pytest.approx(
        {key: len(schools) for key, schools in schools_by_group.items()},
        rel=0.05,
        abs=2,
    )


def test_approx_school_counts_ignore_duplicates_order_and_partitioning(spark):
    def estimate_counts(df):
        enrolment_df = with_expressions(
            df,
            pseudocode="id",
            item_group=1,
            item_id=1,
            **dict.fromkeys(PUPIL_COUNT_COLUMNS, 1),
        )
        sketches = with_expressions(
            build_school_sketches(CensusYear.from_frames(2023, enroll=enrolment_df)),
            census_year=2023,
        )
        return {row.schools for row in estimate_distinct_schools(sketches).collect()}

    ids_df = spark.range(30_000, numPartitions=1)
    variants = [
        ids_df,
        spark.range(29_999, -1, -1, numPartitions=1),
        ids_df.repartition(40),
        ids_df.union(ids_df),
    ]
    assert len(set().union(*map(estimate_counts, variants))) == 1


def test_audit_sample_draws_five_percent_of_each_stratum_uniformly(spark, data_dir):
    strata = defaultdict(set)
    for row in records(run_reference_sql(data_dir, "profile_rows")):
        if row["census_year"] == 2023 and row["pseudocode"] is not None:
            strata[row["state"], row["district"], row["rural_urban_label"]].add(
                row["pseudocode"]
            )

    sample = collect_by_key(
        quality.school_audit_sample(spark, data_dir),
        "state",
        "district",
        "rural_urban_label",
        "draw_no",
    )
    sample_sizes = {
        stratum: math.ceil(len(codes) / 20) for stratum, codes in strata.items()
    }
    assert set(sample) == {
        (*stratum, i + 1) for stratum in strata for i in range(sample_sizes[stratum])
    }
    assert len({(key[:3], row["pseudocode"]) for key, row in sample.items()}) == len(
        sample
    )
    relative_ranks = []
    for key, row in sample.items():
        codes = sorted(strata[key[:3]])
        assert (row["stratum_schools"], row["weight"]) == (
            len(codes),
            len(codes) / sample_sizes[key[:3]],
        )
        relative_ranks.append((codes.index(row["pseudocode"]) + 0.5) / len(codes))
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_confidence_intervals_are_close_to_normal_approximation(spark, data_dir):
    school_states = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT pseudocode, state FROM profile_23 WHERE state <> ''")
        .df()
    )
    schools = (
        run_reference_as_pandas(data_dir, "school_cohorts")
        .query("c8_girls_23 != 0 or c9_girls_24 != 0")
        .merge(school_states)
    )
    schools_by_state = {
        state: state_df
        for state, state_df in schools.groupby("state")
        if state_df.c8_girls_23.sum() > 0
    }

    actual = collect_by_key(
        transitions.transition_rate_intervals(spark, data_dir), "state"
    )
    assert set(actual) == set(schools_by_state)
    for state, state_df in schools_by_state.items():
        x = state_df.c8_girls_23
        y = state_df.c9_girls_24
        row = actual[state]
        rate = y.sum() / x.sum() * 100
        assert (row["schools"], row["rate"]) == (len(state_df), pytest.approx(rate))
        assert row["rate_low"] <= row["rate"] <= row["rate_high"]
        if len(state_df) >= 100 and x.max() <= x.sum() / 10 and y.max() <= y.sum() / 10:
            std_error = math.sqrt(((100 * y - rate * x) ** 2).sum()) / x.sum()
            normal_interval = rate - 1.96 * std_error, rate + 1.96 * std_error
            assert (row["rate_low"], row["rate_high"]) == pytest.approx(
                normal_interval, abs=1.2 * std_error
            )


def test_regression_matches_numpy_least_squares(spark, data_dir):
    df = run_reference_as_pandas(data_dir, "school_master").merge(
        run_reference_as_pandas(data_dir, "school_cohorts")
    )
    df = df.query("total_enr_23 > 0 and total_tch > 0 and c8_girls_23 > 0")
    has_girls_toilet = (df.girls_toilet_func > 0).astype(int)
    terms = {
        "intercept": np.ones(len(df)),
        "girls_toilet": has_girls_toilet,
        "other_infra": df.infra_score - has_girls_toilet,
        "female_tch_pct": df.female_tch / df.total_tch * 100,
        "log_ptr": np.log(df.total_enr_23 / df.total_tch),
        "rural": df.rural_urban_label == "Rural",
        "has_grade_9": df.c9_girls_23 > 0,
    }
    coefficients = np.linalg.lstsq(
        np.column_stack(list(terms.values())).astype(float), df.girls_rate
    )[0]
    actual = collect_by_key(retention.retention_regression(spark, data_dir), "term")
    assert {term: row["coefficient"] for term, row in actual.items()} == pytest.approx(
        dict(zip(terms, coefficients))
    )
    assert {row["n"] for row in actual.values()} == {len(df)}


def test_clusters_converge_and_fit_as_well_as_any_amenity_pair_grouping(
    spark, data_dir, tmp_path
):
    flag_exprs = ", ".join(
        f"max(if({AMENITIES[name]}, 1, 0)) AS mean_{name}" for name in CORE_AMENITIES
    )
    features_sql = f"SELECT pseudocode, {flag_exprs} FROM facility_23 WHERE pseudocode IS NOT NULL GROUP BY pseudocode"
    features = (
        connect_duckdb(data_dir)
        .sql(features_sql)
        .df()
        .set_index("pseudocode")
        .sort_index()
    )

    actual = to_pandas(
        infrastructure.school_facility_clusters(spark, data_dir, str(tmp_path))
    )
    actual = actual.set_index("pseudocode").sort_index()
    assert list(actual.index) == list(features.index) and set(actual.cluster) == set(
        range(6)
    )
    centroids = features.groupby(actual.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        actual.distance, distances[np.arange(len(features)), actual.cluster]
    )
    assert np.allclose(actual.distance, distances.min(axis=1))
    for pair in combinations(features, 2):
        group_means = features.groupby(
            [features[name].to_numpy() for name in pair]
        ).transform("mean")
        assert actual.distance.sum() <= ((features - group_means) ** 2).to_numpy().sum()

    profiles = (
        read_csv_output(tmp_path / "facility_cluster_profiles")
        .set_index("cluster")
        .sort_index()
    )
    assert list(profiles.schools) == list(actual.groupby("cluster").size())
    assert np.allclose(profiles[centroids.columns], centroids)


def test_transfers_match_redeployment_plan(spark, data_dir, tmp_path):
    plan = collect_by_key(
        staffing.teacher_redeployment(spark, data_dir, str(tmp_path)), "pseudocode"
    )
    transfers = collect_by_key(
        staffing.teacher_transfers(spark, data_dir), "giving_school", "receiving_school"
    )
    net_changes = Counter()
    for (source, target), transfer in transfers.items():
        assert (
            transfer["teachers"] > 0
            and plan[source]["shortfall"] < 0 < plan[target]["shortfall"]
        )
        assert (
            len(
                {
                    (row["state"], row["district"])
                    for row in (transfer, plan[source], plan[target])
                }
            )
            == 1
        )
        net_changes.update(
            {source: -transfer["teachers"], target: transfer["teachers"]}
        )
    assert dict(net_changes) == {
        school: row["teacher_change"]
        for school, row in plan.items()
        if row["teacher_change"]
    }
    assert 0 < len(transfers) < len(net_changes)
    output_df = read_csv_output(tmp_path / "teacher_transfers").set_index(
        ["giving_school", "receiving_school"]
    )
    assert output_df.teachers.to_dict() == {
        pair: transfer["teachers"] for pair, transfer in transfers.items()
    }


def test_pupil_flows_reconcile_with_enrolment_and_balance_by_block_and_district(
    spark, data_dir
):
    flows = to_pandas(transitions.pupil_flow_estimate(spark, data_dir))
    pupil_counts = (
        run_reference_as_pandas(data_dir, "enrolment_long")
        .groupby(["census_year", "grade", "pseudocode", "gender"])
        .pupils.sum()
    )
    grade_totals = pupil_counts.clip(lower=0).groupby(["census_year", "grade"]).sum()
    assert (flows.c8_enr_23.sum(), flows.c9_enr_24.sum()) == (
        grade_totals[2023, 8],
        grade_totals[2024, 9],
    )
    assert not flows.duplicated(["pseudocode", "gender"]).any()

    outflows = flows[
        ["stayed", "moved_in_block", "moved_in_district", "dropped_out", "undetermined"]
    ]
    inflows = flows[
        ["stayed", "joined_from_block", "joined_from_district", "joined_from_elsewhere"]
    ]
    assert (outflows >= 0).all(axis=None) and np.allclose(
        outflows.sum(axis=1), flows.c8_enr_23
    )
    assert (inflows >= 0).all(axis=None) and np.allclose(
        inflows.sum(axis=1), flows.c9_enr_24
    )
    block_totals = flows.groupby(
        ["state", "district", "block", "gender"], dropna=False
    ).sum(numeric_only=True)
    assert np.allclose(block_totals.moved_in_block, block_totals.joined_from_block)
    flows_with_location = flows.query("state != '' and district != ''")
    district_totals = flows_with_location.groupby(["state", "district", "gender"]).sum(
        numeric_only=True
    )
    assert np.allclose(
        district_totals.moved_in_district, district_totals.joined_from_district
    )
    assert np.allclose(
        district_totals.dropped_out,
        (district_totals.c8_enr_23 - district_totals.c9_enr_24).clip(lower=0),
    )


def test_pupil_flows_allocate_within_block_first_and_are_undetermined_without_location(
    spark, tmp_path
):
    block_by_school = {1: "A", 2: "A", 3: "A", 4: "B"}
    profiles = [
        {"pseudocode": code, "state": "S", "district": "D", "block": block}
        for code, block in block_by_school.items()
    ]
    social_category = {"item_group": 1, "item_id": 1}
    folder = write_census(
        tmp_path,
        profile_23=profiles[:3],
        profile_24=profiles,
        enroll_23=[
            {"pseudocode": code, "c8_g": girls, **social_category}
            for code, girls in {1: 30, 2: 10, 3: 5, 5: 8}.items()
        ],
        enroll_24=[
            {"pseudocode": code, "c9_g": girls, **social_category}
            for code, girls in {3: 25, 4: 12}.items()
        ],
    )
    flows = transitions.pupil_flow_estimate(spark, folder).drop(
        "state", "district", "block", "gender"
    )
    assert_same_rows(
        flows.collect(),
        [
            (1, 30, 0, 0, 15.0, 9.0, 6.0, 0, 0.0, 0.0, 0.0),
            (2, 10, 0, 0, 5.0, 3.0, 2.0, 0, 0.0, 0.0, 0.0),
            (3, 5, 25, 5, 0.0, 0.0, 0.0, 0, 20.0, 0.0, 0.0),
            (4, 0, 12, 0, 0.0, 0.0, 0.0, 0, 0.0, 12.0, 0.0),
            (5, 8, 0, 0, 0.0, 0.0, 0.0, 8, 0.0, 0.0, 0.0),
        ],
    )


def test_forecast_covers_eligible_schools_and_meets_category_mean_baseline(
    spark, data_dir, tmp_path
):
    schools = (
        run_reference_as_pandas(data_dir, "sole_schools")
        .merge(run_reference_as_pandas(data_dir, "school_cohorts"))
        .query("c8_girls_23 > 0")
    )
    forecast_df = to_pandas(
        predictions.girls_transition_forecast(spark, data_dir, str(tmp_path))
    )
    joined_df = schools.merge(forecast_df, validate="1:1")
    assert len(joined_df) == len(schools) == len(forecast_df)
    assert (
        np.allclose(joined_df.actual_rate, joined_df.girls_rate)
        and joined_df.predicted_rate.between(0, 100).all()
    )

    def rmse(predicted):
        return math.sqrt(((predicted - joined_df.actual_rate) ** 2).mean())

    assert read_csv_output(tmp_path / "forecast_quality").rmse.item() == pytest.approx(
        rmse(joined_df.predicted_rate)
    )
    if len(joined_df) >= 1000:
        category_means = joined_df.groupby(
            "school_category", dropna=False
        ).actual_rate.transform("mean")
        assert rmse(joined_df.predicted_rate) <= 1.02 * rmse(category_means)


def test_closure_risk_is_calibrated_and_meets_school_size_auc_baseline(
    spark, data_dir, tmp_path
):
    schools = run_reference_as_pandas(data_dir, "sole_schools")
    risk_df = to_pandas(predictions.school_closure_risk(spark, data_dir, str(tmp_path)))
    joined_df = schools.merge(risk_df, validate="1:1")
    assert (
        len(joined_df) == len(schools) == len(risk_df)
        and joined_df.risk.between(0, 1).all()
    )
    next_year_codes = (
        connect_duckdb(data_dir)
        .sql("SELECT pseudocode FROM profile_24 WHERE pseudocode IS NOT NULL")
        .df()
        .pseudocode
    )
    assert (joined_df.closed != joined_df.pseudocode.isin(next_year_codes)).all()

    auc = compute_roc_auc(joined_df.risk, joined_df.closed)
    assert read_csv_output(tmp_path / "closure_quality").auc.item() == pytest.approx(
        auc
    )
    assert joined_df.risk.mean() == pytest.approx(joined_df.closed.mean(), rel=0.15)
    if joined_df.closed.sum() >= 100:
        assert auc >= compute_roc_auc(-joined_df.total_enr_23, joined_df.closed) - 0.02


def test_teacher_imputation_meets_pooled_ratio_baseline(spark, data_dir):
    reported_sql = "SELECT pseudocode, max(total_tch) AS known FROM teacher_23 WHERE total_tch >= 0 GROUP BY pseudocode"
    schools = run_reference_as_pandas(data_dir, "school_pupils").query(
        "census_year == 2023 and pupils > 0"
    )
    imputed_df = to_pandas(predictions.impute_teacher_counts(spark, data_dir))
    joined_df = schools.merge(imputed_df, validate="1:1").merge(
        connect_duckdb(data_dir).sql(reported_sql).df(), how="left"
    )
    assert (
        len(joined_df) == len(schools) == len(imputed_df)
        and (joined_df.total_enr_23 == joined_df.pupils).all()
    )
    assert (
        np.array_equal(joined_df.reported_tch, joined_df.known, equal_nan=True)
        and joined_df.known.isna().any()
    )
    assert (
        np.isfinite(joined_df.predicted_tch).all()
        and (joined_df.predicted_tch >= 0).all()
    )
    assert (
        joined_df.filled_tch == joined_df.known.fillna(joined_df.predicted_tch)
    ).all()

    reported_df = joined_df.dropna(subset="known")
    baseline = reported_df.pupils * reported_df.known.sum() / reported_df.pupils.sum()
    assert (reported_df.predicted_tch - reported_df.known).abs().median() <= (
        baseline - reported_df.known
    ).abs().median()


@pytest.mark.parametrize(
    "query",
    [
        predictions.girls_transition_forecast,
        predictions.school_closure_risk,
        predictions.impute_teacher_counts,
        infrastructure.school_facility_clusters,
        transitions.transition_rate_intervals,
    ],
)
def test_estimates_do_not_depend_on_partitioning(spark, sample_dir, request, query):
    def run_query():
        df = to_pandas(query(spark, sample_dir))
        return df.sort_values(df.columns[0], ignore_index=True)

    expected = run_query()
    request.getfixturevalue("like_a_cluster")
    pd.testing.assert_frame_equal(run_query(), expected, check_exact=True)
