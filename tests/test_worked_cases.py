"""Edge-case tests for individual queries, using synthetic schools and hand-calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from rollbook.plans.quality import validate_zero_teacher_ratios
from rollbook.queries import catalog
from rollbook.sources.literals import create_literal_table
from tests.messy import CODE_BOOK
from tests.support import TABLE_COLUMNS, assert_same_rows, write_census

SOCIAL_ROW = {"item_group": 1, "item_id": 1}


def make_school(code, before=None, after=None, **overrides):
    """Build a school's rows by table. Each year takes a dict of enrolment counts, a list of them, or None to skip it."""
    defaults = {
        "state": "S",
        "district": "D",
        "block": "B",
        "rural_urban": 1,
        "school_category": 1,
        "total_tch": 1,
    }
    rows = {}
    for year, counts in (("23", before), ("24", after)):
        if counts is not None:
            count_rows = counts if isinstance(counts, list) else [counts]
            rows[f"enroll_{year}"] = [
                {"pseudocode": code, **SOCIAL_ROW, **row} for row in count_rows
            ]
            for table in ("profile", "facility", "teacher"):
                rows[f"{table}_{year}"] = [
                    {"pseudocode": code, **defaults, **overrides}
                ]
    return rows


def make_return(return_id, code, filed, received, withdrawn=False, **counts):
    """Build an enrolment return filed and received on the first day of the given months of 2024."""
    times = {
        "filed_at": datetime(2024, filed, 1, tzinfo=UTC),
        "received_at": datetime(2024, received, 1, tzinfo=UTC),
    }
    row = {
        "return_id": return_id,
        "pseudocode": code,
        "withdrawn": withdrawn,
        **SOCIAL_ROW,
        **times,
        **counts,
    }
    return {"enroll_returns": [row]}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on test schools and returns, then checks selected columns of the filtered rows."""

    def assert_query_result(query_name, inputs, columns, expected, where="true"):
        tables = {
            table: [row for dataset in inputs for row in dataset.get(table, ())]
            for table in TABLE_COLUMNS
        }
        census_dir = write_census(
            tmp_path / query_name, **{**tables, "code_book": CODE_BOOK}
        )
        assert_same_rows(
            catalog()[query_name](spark, census_dir)
            .filter(where)
            .select(*columns.split())
            .collect(),
            expected,
        )

    return assert_query_result


def test_transfers_to_new_school_count_as_promoted(check):
    repeaters = {"item_group": 5, "c8_b": 2, "c9_b": 3}
    schools = [
        make_school(1, {"c8_g": 40, "c8_b": 20}, [{"c9_b": 15}, repeaters]),
        make_school(2, None, {"c9_g": 45}),
    ]
    columns = "gender promoted repeated dropped_out net_inflow dropout_pct"
    expected = [("Girls", 45, 0, 0, 5, 0.0), ("Boys", 12, 2, 6, 0, 30.0)]
    check("grade_flow_rates", schools, columns, expected, where="grade = 8")


def test_district_spellings_are_counted_across_state_spelling_variants(check):
    places = (
        [("Alpha", "North")] * 3 + [("ALPHA", "North")] * 3 + [("Alpha", "NORTH")] * 4
    )
    schools = [
        make_school(code, {}, state=state, district=district)
        for code, (state, district) in enumerate(places)
    ]
    expected = [("ALPHA", None, 3, "Alpha"), ("Alpha", "NORTH", 4, "North")]
    check(
        "place_spelling_variants",
        schools,
        "state district profile_rows usual_name",
        expected,
    )


def test_classroom_shortfall_excludes_hot_school_codes(check):
    rooms = {"total_class_rooms": 2, "classrooms_in_good_condition": 1}
    enrolment = [{"c1_b": 80}, {"c1_b": 81}, [{"c1_b": 100}] * 50]
    schools = [make_school(code, rows, **rooms) for code, rows in enumerate(enrolment)]
    columns = "schools crowded_schools rooms_to_build rooms_to_repair catch_all_codes catch_all_pupils"
    check("classroom_shortfall", schools, columns, [(2, 1, 1, 2, 1, 5000)])


def test_suspect_counts_require_positive_baseline(check):
    schools = [
        make_school(1, {"c1_b": 12, "c2_b": 120}),
        make_school(2, {"c11_g": 25}, {"c12_g": 250}),
        make_school(3, {"c11_g": 25}),
        make_school(4, {"c11_g": 60, "c11_b": 2}, {"c12_g": 58, "c12_b": 2}),
        make_school(5, {"c1_b": 12, "c2_b": 60}),
    ]
    expected = [(2023, 1, 2, "Boys", 120), (2024, 2, 12, "Girls", 250)]
    check(
        "suspect_enrolment_counts",
        schools,
        "census_year pseudocode grade gender pupils",
        expected,
    )


def test_non_null_ptr_without_teachers_is_violation(spark):
    dtypes = {"total_enr": "bigint", "total_tch": "int", "ptr": "double"}
    schema = {
        f"{name}_{year}": dtype
        for year in ("23", "24")
        for name, dtype in dtypes.items()
    }
    ratios_df = create_literal_table(
        spark, schema, [(30, 0, 0.0, 30, 0, None), (9, -1, -9.0, 9, 1, 9.0)]
    )
    assert_same_rows(
        validate_zero_teacher_ratios(ratios_df).collect(),
        [(2023, 0, 2, 39, 2), (2024, 1, 1, 30, 0)],
    )


def test_school_at_ptr_limit_is_compliant(check):
    schools = [
        make_school(1, {"c1_b": 60}, total_tch=2),
        make_school(2, {"c1_b": 61}, total_tch=2),
        make_school(3, {"c1_b": 5}, total_tch=None),
        make_school(4, {"c6_b": 35}, school_category=2, district=None),
        make_school(5, {"c9_b": 500}, school_category=3),
    ]
    columns = "district ptr_limit schools schools_without_teachers schools_violating pct_violating"
    check(
        "ptr_compliance",
        schools,
        columns,
        [("D", 30, 3, 1, 1, 50.0), (None, 35, 1, 0, 0, 0.0)],
    )


def test_equal_ratios_share_a_rank(check):
    specs = {
        1: (10, 1, "S"),
        2: (20, 2, "S"),
        3: (30, 1, "S"),
        4: (15, 1, None),
        5: (15, 0, "S"),
    }
    schools = [
        make_school(code, {"c1_b": n}, total_tch=teachers, state=state)
        for code, (n, teachers, state) in specs.items()
    ]
    expected = [
        (1, 15.0, 1, 1, 50.0),
        (2, 15.0, 1, 1, 50.0),
        (3, 15.0, 3, 4, 100.0),
        (4, 15.0, 1, 3, 75.0),
    ]
    check(
        "school_ptr_ranks",
        schools,
        "pseudocode district_ptr state_rank national_rank national_percentile",
        expected,
    )


def test_block_matching_district_coverage_is_not_lagging(check):
    toilets = [
        ("even", 1),
        ("even", 0),
        ("b", 0),
        ("B", 0),
        ("good", 1),
        ("good", 2),
        ("", 0),
    ]
    schools = [
        make_school(code, {"c1_g": 7}, block=block, total_girls_func_toilet=count)
        for code, (block, count) in enumerate(toilets)
    ]
    expected = [("B", 1, 7, 50.0), ("b", 2, 7, 50.0)]
    check(
        "lagging_blocks",
        schools,
        "block rank girls_without_toilet district_pct",
        expected,
    )


def test_peer_comparison_excludes_schools_without_peers(check):
    specs = {1: (4, 0, None), 2: (30, 1, None), 3: (6, 1, None), 4: (0, 0, 2)}
    schools = [
        make_school(
            code,
            {"c8_g": 10},
            {"c9_g": girls},
            total_girls_func_toilet=toilets,
            school_category=category,
        )
        for code, (girls, toilets, category) in specs.items()
    ]
    check(
        "toilet_peer_comparison",
        schools,
        "schools rate_without rate_of_peers gap_points",
        [(1, 40.0, 80.0, 40.0)],
    )


def test_projection_holds_grade_1_constant_and_applies_progression_ratios(check):
    schools = [
        make_school(
            1, {"c1_g": 10, "c2_g": 4}, {"c1_g": 20, "c2_g": 5, "c3_g": 6, "c4_g": 9}
        )
    ]
    expected = [
        (2025, 1, 20.0),
        (2025, 2, 10.0),
        (2025, 3, 7.5),
        (2026, 1, 20.0),
        (2026, 2, 10.0),
        (2026, 3, 15.0),
    ]
    check(
        "enrolment_projection",
        schools,
        "census_year grade pupils",
        expected,
        "pupils > 0 AND census_year < 2027",
    )


def test_late_arriving_older_return_does_not_override_withdrawal(check):
    inputs = [
        make_school(1, {"c8_g": 100}, [{"c9_g": 30}, {"c9_g": 20}]),
        make_school(2, {"c8_g": 100}, {"c9_g": 10}),
        make_return(1, 1, filed=10, received=10, c9_g=90),
        make_return(2, 1, filed=10, received=10, c9_g=70),
        make_return(3, 2, filed=11, received=11, withdrawn=True, c9_g=5),
        make_return(4, 2, filed=10, received=12, c9_g=99),
    ]
    expected_monthly = [
        (date(2024, 10, 1), 80, 20),
        (date(2024, 11, 1), 70, -10),
        (date(2024, 12, 1), 70, 0),
    ]
    check(
        "enrolment_as_of_month",
        inputs,
        "month_start total_enr_24 revision",
        expected_monthly,
    )
    check(
        "refresh_cohort_transitions",
        inputs,
        "enr_c9_girls_24 transition_rate_8_9_girls",
        [(70, 35.0)],
    )
    check(
        "merge_enrolment_returns",
        inputs,
        "pseudocode return_id enr_girls",
        [(1, 2, 70)],
    )


def test_states_tie_at_rate_cap_and_nulls_sort_last(check):
    cohorts = {
        "b": (10, 30),
        "Z": (10, 10),
        "low": (10, 1),
        "none": (0, 0),
        None: (10, 0),
    }
    schools = [
        make_school(code, {"c8_g": before}, {"c9_g": after}, state=state)
        for code, (state, (before, after)) in enumerate(cohorts.items())
    ]
    rankings = {"top": ["Z", "b", "low", "none"], "bottom": ["low", "Z", "b", "none"]}
    expected = [
        (side, rank, state)
        for side, states in rankings.items()
        for rank, state in enumerate(states, 1)
    ]
    check("top_bottom_states", schools, "side rank state", expected)


def test_gap_to_urban_is_null_without_urban_rate(check):
    schools = [
        make_school(1, [{"c8_g": 10}, {"item_id": 2, "c8_g": 10}], {"c9_g": 6}),
        make_school(2, {"c8_g": 10}, {"c9_g": 11}, rural_urban=2),
    ]
    expected = [
        ("Rural", "General", 60.0, 50.0),
        ("Urban", "General", 110.0, 0.0),
        ("Rural", "SC", 0.0, None),
    ]
    columns = "rural_urban_label social_category transition_rate gap_to_urban"
    check("area_social_transitions", schools, columns, expected, where="enr_23 > 0")


def test_transition_deficit_uses_pooled_general_and_obc_baseline(check):
    before = [
        {"c8_g": 10},
        {"item_id": 4, "c8_g": 30},
        {"item_id": 2, "c8_g": 10, "c8_b": 10},
    ]
    after = [
        {"c9_g": 10},
        {"item_id": 4, "c9_g": 22},
        {"item_id": 2, "c9_g": 5, "c9_b": 9},
    ]
    schools = [
        make_school(1, before, after),
        make_school(2, {"item_id": 2, "c8_g": 10}, state=""),
    ]
    expected = [
        ("S", "Girls", 30.0),
        ("S", "All", 10.0),
        (None, "Girls", 55.0),
        (None, "All", 100 / 3),
    ]
    check(
        "sc_st_transition_deficit",
        schools,
        "state gender deficit_points",
        expected,
        "deficit_points IS NOT NULL",
    )


def test_water_coverage_counts_only_yes_code(check):
    water_codes = {1: 1, 2: 2, 4: None}
    schools = [
        make_school(size, {"c1_b": size}, drinking_water_available=value)
        for size, value in water_codes.items()
    ]
    columns = "school_count schools_with_water total_enr_23 pupils_without_water"
    check(
        "district_water_coverage",
        [*schools, {"teacher_23": [{"pseudocode": 4}]}],
        columns,
        [(4, 1, 11, 10)],
    )


def test_equal_poverty_shares_get_same_band(check):
    pupil_counts = {1: (1, 10), 2: (2, 20), 3: (5, 10), 4: (9, 10)}
    schools = [
        make_school(
            code,
            [
                {"c1_b": total_pupils},
                {"item_group": 3, "item_id": 13, "c1_b": bpl_pupils},
            ],
        )
        for code, (bpl_pupils, total_pupils) in pupil_counts.items()
    ]
    expected = [
        ("BPL", 1, 2, 15.0),
        ("BPL", 3, 1, 10.0),
        ("BPL", 4, 1, 10.0),
        ("BPL", 0, 1, 50.0),
        ("EWS", 0, 5, 20.0),
    ]
    check(
        "poverty_gradient",
        [*schools, make_school(5, {"c1_b": 50})],
        "pupil_group band schools ptr",
        expected,
    )


def test_segregation_indices_for_two_schools(check):
    schools = [
        make_school(1, [{"c1_b": 30}, {"item_id": 2, "c1_b": 10}]),
        make_school(2, [{"c1_b": -5}, {"item_id": 2, "c1_b": 10}]),
        make_school(3, {"c1_b": 0}),
    ]
    expected = [
        ("General", 2, 0.5, 0.75),
        ("SC", 2, 0.5, 0.625),
        ("ST", 2, None, None),
        ("OBC", 2, None, None),
    ]
    check(
        "social_segregation",
        schools,
        "social_category schools dissimilarity isolation",
        expected,
    )


def test_filter_applies_only_to_fact_tables_with_its_column(check):
    schools = [
        make_school(
            1, [{"c8_g": 30}, {"item_id": 2, "c8_g": 10}], {"item_id": 2, "c9_g": 5}
        ),
        make_school(2, {"c8_g": 10}, {"c9_g": 15}, rural_urban=2, school_category=3),
    ]
    expected = [
        ("nation", 2, 50, 25.0, 40.0),
        ("urban_primary", 0, 10, 0.0, 150.0),
        ("rural_sc_st", 1, 10, 40.0, 50.0),
    ]
    check(
        "dashboard_selections",
        schools,
        "selection school_count enr_c8_girls_23 ptr girls_transition_8_9",
        expected,
    )


def test_null_districts_count_in_state_totals_but_have_no_report_card(check):
    district_counts = {
        "A": (10, 1),
        "B": (20, 2),
        "C": (40, 1),
        "D": (25, 0),
        None: (5, 1),
    }
    schools = [
        make_school(code, {"c1_b": pupils}, total_tch=teachers, district=district)
        for code, (district, (pupils, teachers)) in enumerate(district_counts.items())
    ]
    expected = [
        ("A", 10.0, 20.0, 1),
        ("B", 10.0, 20.0, 1),
        ("C", 40.0, 20.0, 3),
        ("D", None, 20.0, None),
    ]
    check(
        "district_report_cards",
        schools,
        "district value state_value state_rank",
        expected,
        "indicator = 'ptr'",
    )


def test_school_has_amenity_if_any_row_for_year_reports_it(check):
    def make_library(year, code, value):
        return {
            f"facility_{year}": [{"pseudocode": code, "library_availability": value}]
        }

    schools = [
        make_school(code, {}, {}, library_availability=2) for code in range(1, 6)
    ] + [make_school(6, None, {})]
    libraries = [
        make_library(23, 1, 1),
        make_library(24, 1, 1),
        make_library(24, 2, 1),
        make_library(24, 3, 1),
        make_library(23, 4, 1),
    ]
    inputs = [*schools, *libraries, make_library(24, 5, 9), make_library(24, 6, 1)]
    check(
        "facility_changes",
        inputs,
        "kept gained lost lacking",
        [(1, 2, 1, 1)],
        where="amenity = 'library'",
    )


def test_district_change_is_not_counted_as_closure_or_opening(check):
    moved = [
        make_school(1, {"c1_b": 10}),
        make_school(1, None, {"c1_b": 12}, district=None),
    ]
    others = [
        make_school(2, {"c1_b": 5}, {"c2_b": 4}),
        make_school(3, {"c1_g": 7}),
        make_school(4, None, {"c1_g": 3}),
    ]
    expected = [
        ("D", "moved_out", 1, -10),
        (None, "moved_in", 1, 12),
        ("D", "stayed", 1, -1),
        ("D", "closed", 1, -7),
        ("D", "opened", 1, 3),
    ]
    check(
        "enrolment_change_breakdown",
        moved + others,
        "district status schools enr_change",
        expected,
    )


def test_block_without_grade_9_has_required_transfers_and_null_ratio(check):
    schools = [
        make_school(1, {"c8_b": 10, "c8_g": 20}, {"c9_g": 0}),
        make_school(2, {"c8_g": 10}, {"c9_g": 20}),
        make_school(3, {"c8_b": 8}, block="Remote"),
        make_school(4, {"c1_b": 9}, {"c9_b": 9}, block="Young"),
    ]
    columns = (
        "block secondary_schools pupils_must_move movers_per_secondary transition_rate"
    )
    check(
        "secondary_access_gaps",
        schools,
        columns,
        [("B", 1, 30, 30.0, 50.0), ("Remote", 0, 8, None, 0.0)],
    )


def test_key_audit_counts_null_and_zero_as_distinct_versions(check):
    duplicates = {
        1: [{"c1_b": None}, {"c1_b": None}, {"c1_b": 0}],
        2: [{"item_id": None}] * 2,
        None: [{}] * 2,
    }
    schools = [make_school(code, rows) for code, rows in duplicates.items()] + [
        make_school(3, [{}, {"item_id": 2}])
    ]
    expected = [("enroll_23", 1, 1, 3, 2), ("enroll_23", 2, None, 2, 1)]
    check(
        "source_key_audit",
        schools,
        "table_name pseudocode item_id row_count versions",
        expected,
    )


def test_missing_teacher_row_excludes_school_only_in_base_year(check):
    school_without_teacher_rows = {
        **make_school(1, [{"c1_b": 4}] * 2, {"c1_b": 5}),
        "teacher_23": [],
        "teacher_24": [],
    }
    columns = "census_year in_teacher in_enrolment in_policy_fact schools pupils"
    expected = [
        (2023, False, True, False, 1, 8),
        (2024, False, True, True, 1, 5),
        (2023, True, False, False, 1, 0),
    ]
    check(
        "school_coverage_audit",
        [school_without_teacher_rows, make_school(2, {"item_group": 5, "c1_b": 9})],
        columns,
        expected,
    )


def test_disadvantaged_enrolment_ignores_item_group_and_may_exceed_total(check):
    bpl_row = {"item_group": None, "item_id": 13, "c1_b": 10, "c2_g": 5}
    schools = [
        make_school(1, [{"c1_b": 10}, bpl_row]),
        make_school(2, {"item_group": 3, "item_id": 32, "c1_g": 2}, district="E"),
    ]
    expected = [("D", "BPL", 10, 5, 10, 150.0), ("E", "EWS", 0, 2, 0, None)]
    check(
        "disadvantaged_enrolment",
        schools,
        "district pupil_group boys girls all_pupils share_pct",
        expected,
    )


def test_bottleneck_tie_resolves_to_lower_grade(check):
    schools = [
        make_school(
            1,
            {"cpp_g": 10, "c3_g": 10, "c7_g": 20},
            {"c1_g": 15, "c4_g": 5, "c8_g": 10},
        )
    ]
    columns = "gender from_grade progression_pct is_bottleneck"
    predicate = "progression_pct IS NOT NULL OR is_bottleneck"
    expected = [
        ("Girls", 0, 150.0, False),
        ("Girls", 3, 50.0, True),
        ("Girls", 7, 50.0, False),
    ]
    check("grade_progression", schools, columns, expected, where=predicate)
