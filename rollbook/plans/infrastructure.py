"""School infrastructure gaps and their correlations with other metrics."""

from pyspark.sql import DataFrame

from rollbook.functions.amenities import (
    AMENITIES,
    CORE_AMENITIES,
    SCORE_DEFINITIONS,
    amenity_bitmask,
)
from rollbook.functions.codes import has_location_names
from rollbook.functions.columns import (
    aliased_columns,
    sum_columns,
    text,
    sum_or_zero,
    sum_columns_or_zero,
)
from rollbook.functions.ratios import capped_percent, ceil_div, to_percent, ratio
from rollbook.functions.statistics import linear_trend
from rollbook.operators.clustering import cluster_patterns
from rollbook.operators.joins import join_all
from rollbook.operators.ranking import (
    with_row_number,
    over,
    top_n_per_group,
    top_percent_per_group,
)
from rollbook.operators.reshape import (
    with_expressions,
    project,
    union_by_name,
    summarise,
    explode_records,
)
from rollbook.plans.cleaning import HAS_SCHOOL_ID
from rollbook.plans.dashboard import INFRA_POINTS
from rollbook.plans.places import get_distinct_school_places
from rollbook.plans.schools import (
    GIRLS_COHORT,
    GIRLS_RATE,
    count_base_year_pupils,
    build_weighted_schools,
    weighted_sums,
)
from rollbook.sources.census import Census
from rollbook.sources.workspace import stage
from rollbook.vocabulary import (
    AREA,
    BLOCK_KEY,
    DISTRICT_KEY,
    GIRLS_8_9,
    SCHOOL_CODE,
    STATE_KEY,
)

# Round means and rates to this many decimals before ranking, so that summation order cannot break a tie.
_RANK_DECIMALS = 6


def compute_district_scores(segments: DataFrame) -> DataFrame:
    """Compute each named district's school and pupil totals and the unweighted mean of its segments' average scores.

    Every segment has equal weight here. See ``compute_district_metrics`` for the school-weighted mean.
    """
    districts = segments.filter(has_location_names(DISTRICT_KEY)).groupBy(*DISTRICT_KEY)
    mean_score = aliased_columns(avg_infra_score_23="avg(avg_infra_score_23)")
    return districts.agg(
        *sum_columns_or_zero("school_count", "total_enr_23"), *mean_score
    )


def get_lowest_scoring_districts(segments: DataFrame, limit: int = 5) -> DataFrame:
    """Return the lowest-scoring rows of ``compute_district_scores``. Null scores sort last; ties are broken by name."""
    districts = compute_district_scores(segments)
    ranked_df = top_n_per_group(
        districts,
        limit,
        [f"round(avg_infra_score_23, {_RANK_DECIMALS}) NULLS LAST", *DISTRICT_KEY],
    )
    return ranked_df.selectExpr("rank", *districts.columns)


def compute_district_metrics(segments: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each named district's enrolment, school-weighted mean ``infra_score`` and capped ``girls_transition``."""
    combined_df = union_by_name(
        [
            project(
                segments,
                *DISTRICT_KEY,
                "school_count",
                "total_enr_23",
                points=INFRA_POINTS,
            ),
            project(cohorts, *DISTRICT_KEY, GIRLS_8_9.earlier, GIRLS_8_9.later),
        ]
    )
    measures = aliased_columns(
        total_enr_23=sum_or_zero("total_enr_23"),
        infra_score=ratio(sum_or_zero("points"), sum_or_zero("school_count")),
        girls_transition=capped_percent(
            sum_or_zero(GIRLS_8_9.later), sum_or_zero(GIRLS_8_9.earlier)
        ),
    )
    return (
        combined_df.filter(has_location_names(DISTRICT_KEY))
        .groupBy(*DISTRICT_KEY)
        .agg(*measures)
    )


def select_priority_districts(
    district_metrics: DataFrame, percent: int = 10
) -> DataFrame:
    """Select the bottom ``percent`` of ``compute_district_metrics``, separately by score and girls' transition rate."""
    metric_records = (
        {"metric": text(metric), "value": metric}
        for metric in ("infra_score", "girls_transition")
    )
    metric_values = explode_records(
        district_metrics, DISTRICT_KEY, metric_records
    ).filter("value IS NOT NULL")
    lowest_districts = top_percent_per_group(
        metric_values,
        percent,
        [f"round(value, {_RANK_DECIMALS})", *DISTRICT_KEY],
        ["metric"],
    )
    return lowest_districts.selectExpr("metric", "rank", *DISTRICT_KEY, "value")


def compute_score_correlations(district_metrics: DataFrame) -> DataFrame:
    """Correlate the score from ``compute_district_metrics`` with enrolment and with the girls' transition rate."""
    outcomes = {
        "total_enr_23": "total_enr_23",
        "girls_transition_rate": "girls_transition",
    }
    trend_records = (
        {"outcome": text(name), **linear_trend("infra_score", column)}
        for name, column in outcomes.items()
    )
    return summarise(district_metrics, trend_records).selectExpr("outcome", "n", "r")


def compute_area_amenity_gaps(
    census: Census, amenities: tuple[str, ...] = ("library", "playground", "comp_lab")
) -> DataFrame:
    """Compute the share of schools with each amenity per area, and its percentage-point gap below the urban share."""
    flag_columns = [f"has_{amenity}" for amenity in amenities]
    area_totals = (
        build_weighted_schools(census, [AREA], flag_columns)
        .groupBy(AREA)
        .agg(*sum_columns("schools", *flag_columns))
    )
    amenity_records = (
        {"amenity": text(name), "schools": "schools", "schools_with": f"has_{name}"}
        for name in amenities
    )
    shares = with_expressions(
        explode_records(area_totals, [AREA], amenity_records),
        pct_schools=to_percent(ratio("schools_with", "schools")),
    )
    urban_share = f"max(if({AREA} = 'Urban', pct_schools, NULL)) {over(['amenity'])}"
    return with_expressions(shares, gap_to_urban=f"{urban_share} - pct_schools")


def compute_water_coverage(census: Census) -> DataFrame:
    """Count schools with drinking water and pupils in schools without it, per district in the school master."""
    schools = build_weighted_schools(
        census,
        DISTRICT_KEY,
        ["has_water"],
        ["total_enr_23"],
        {"has_water": ["drinking_water"]},
    )
    return schools.groupBy(*DISTRICT_KEY).agg(
        *aliased_columns(
            school_count="sum(schools)",
            schools_with_water="sum(has_water)",
            pct_schools_water=to_percent(ratio("sum(has_water)", "sum(schools)")),
            total_enr_23="sum(total_enr_23 * schools)",
            pupils_without_water="sum(total_enr_23 * (schools - has_water))",
        )
    )


def score_bands(census: Census) -> DataFrame:
    """Summarize school size, staffing and the girls' transition rate by score, for each of ``SCORE_DEFINITIONS``."""
    count_columns = ("total_enr_23", *GIRLS_COHORT)
    schools = build_weighted_schools(
        census,
        list(SCORE_DEFINITIONS),
        ["total_tch"],
        count_columns,
        scores=SCORE_DEFINITIONS,
    )
    totals_by_scores = schools.groupBy(*SCORE_DEFINITIONS).agg(
        *weighted_sums(*count_columns), *sum_columns("total_tch")
    )
    measures = ("schools", "total_tch", *count_columns)
    long_df = explode_records(
        totals_by_scores,
        measures,
        ({"definition": text(name), "infra_score": name} for name in SCORE_DEFINITIONS),
    )
    return project(
        long_df.groupBy("definition", "infra_score").agg(*sum_columns(*measures)),
        "definition",
        "infra_score",
        "schools",
        "total_enr_23",
        mean_enrolment=ratio("total_enr_23", "schools"),
        ptr=ratio("total_enr_23", "total_tch"),
        tr_8_9_girls=GIRLS_RATE,
    )


def lagging_blocks(census: Census) -> DataFrame:
    """Find the named blocks whose share of schools with a girls' toilet is below their district's.

    Blocks are ranked within each district by the number of girls in schools without one.
    """
    schools = build_weighted_schools(
        census, BLOCK_KEY, ["has_girls_toilet"], ["total_girls_23"]
    ).filter(has_location_names(BLOCK_KEY))
    agg_exprs = aliased_columns(
        schools="sum(schools)",
        equipped="sum(has_girls_toilet)",
        girls_without_toilet="sum((schools - has_girls_toilet) * total_girls_23)",
    )
    block_totals = stage(schools.groupBy(*BLOCK_KEY).agg(*agg_exprs))
    district_totals = block_totals.groupBy(*DISTRICT_KEY).agg(
        *aliased_columns(all_schools="sum(schools)", all_equipped="sum(equipped)")
    )
    is_below_district_share = "CAST(equipped AS DECIMAL(18)) * all_schools < CAST(all_equipped AS DECIMAL(18)) * schools"
    lagging_blocks = block_totals.join(
        stage(district_totals), list(DISTRICT_KEY)
    ).filter(is_below_district_share)
    return project(
        with_row_number(
            lagging_blocks, ["girls_without_toilet DESC", "block"], DISTRICT_KEY
        ),
        *BLOCK_KEY,
        rank="int(position)",
        schools="schools",
        girls_without_toilet="girls_without_toilet",
        pct_schools_girls_toilet=to_percent(ratio("equipped", "schools")),
        district_pct=to_percent(ratio("all_equipped", "all_schools")),
    )


def compute_classroom_needs(
    census: Census, max_class_size: int = 40, max_rows: int = 12
) -> DataFrame:
    """Count classrooms to repair, and to build so that no school exceeds ``max_class_size``, per named district.

    Need is computed per school, because spare rooms in one school do not offset a shortage in another. Only schools
    with pupils and a reported room count are included. For multiple facility rows, the maximum values are used.

    A school reports one row per social category. A code with more than ``max_rows`` rows represents many centres, as in
    distance learning, whose pupils do not use its classrooms. These codes and their pupils are counted separately.
    """
    room_counts = (
        census.base.facility.filter("total_class_rooms >= 0")
        .groupBy(SCHOOL_CODE)
        .agg(
            *aliased_columns(
                rooms="max(total_class_rooms)", good="max(classrooms_in_good_condition)"
            )
        )
    )
    pupil_counts = count_base_year_pupils(census, "total_enr_23", "rows_23").filter(
        "total_enr_23 > 0"
    )
    school_districts = get_distinct_school_places(
        census.base.profile, DISTRICT_KEY
    ).filter(has_location_names(DISTRICT_KEY))
    schools = with_expressions(
        join_all([pupil_counts, room_counts, school_districts], SCHOOL_CODE),
        needed=ceil_div("total_enr_23", max_class_size),
    )

    def sum_excluding_catch_all(expr: str) -> str:
        return f"sum(if(rows_23 <= {max_rows:d}, {expr}, 0L))"

    return schools.groupBy(*DISTRICT_KEY).agg(
        *aliased_columns(
            schools=sum_excluding_catch_all("1"),
            classrooms=sum_excluding_catch_all("rooms"),
            pupils_per_classroom=ratio(
                sum_excluding_catch_all("total_enr_23"),
                sum_excluding_catch_all("rooms"),
            ),
            crowded_schools=sum_excluding_catch_all("int(needed > rooms)"),
            rooms_to_build=sum_excluding_catch_all("greatest(needed - rooms, 0)"),
            rooms_to_repair=sum_excluding_catch_all(
                "if(good BETWEEN 0 AND rooms, rooms - good, 0)"
            ),
            catch_all_codes=f"count(*) - {sum_excluding_catch_all('1')}",
            catch_all_pupils=f"sum(total_enr_23) - {sum_excluding_catch_all('total_enr_23')}",
        )
    )


def amenity_changes(census: Census) -> DataFrame:
    """Count the schools that kept, gained, lost or still lack each amenity, per next-year state.

    Only schools in both facility tables are included. A school has an amenity if any of its rows reports it.
    """
    bitmask_expr = amenity_bitmask(AMENITIES)
    yearly_bitmasks = union_by_name(
        project(
            year.facility_with_water,
            SCHOOL_CODE,
            **{f"bits_{year.suffix}": bitmask_expr},
        )
        for year in census
    )
    schools = yearly_bitmasks.groupBy(SCHOOL_CODE).agg(
        *aliased_columns(had="bit_or(bits_23)", has="bit_or(bits_24)")
    )
    schools_with_state = schools.filter("had IS NOT NULL AND has IS NOT NULL").join(
        get_distinct_school_places(census.next.profile, STATE_KEY), SCHOOL_CODE
    )
    outcome_masks = {
        "kept": "had & has",
        "gained": "~had & has",
        "lost": "had & ~has",
        "lacking": "~had & ~has",
    }
    count_exprs = {
        f"{outcome}_{amenity}": f"sum(getbit({mask}, {bit}))"
        for bit, amenity in enumerate(AMENITIES)
        for outcome, mask in outcome_masks.items()
    }
    amenity_records = (
        {
            "amenity": text(amenity),
            **{outcome: f"{outcome}_{amenity}" for outcome in outcome_masks},
        }
        for amenity in AMENITIES
    )
    return explode_records(
        schools_with_state.groupBy(*STATE_KEY).agg(*aliased_columns(**count_exprs)),
        STATE_KEY,
        amenity_records,
    )


def cluster_schools_by_amenities(
    facility: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Assign each school an amenity cluster (0 is the least equipped) and its distance from the centroid.

    A school has an amenity if any of its rows reports it. ``pattern`` is its ``CORE_AMENITIES`` bitmask.
    """
    bitmasks = project(
        facility.filter(HAS_SCHOOL_ID),
        SCHOOL_CODE,
        bits=amenity_bitmask(CORE_AMENITIES),
    )
    schools = stage(
        bitmasks.groupBy(SCHOOL_CODE).agg(*aliased_columns(pattern="bit_or(bits)"))
    )
    return cluster_patterns(schools, "pattern", len(CORE_AMENITIES), num_clusters)


def summarize_clusters(clustered_schools: DataFrame) -> DataFrame:
    """Compute the size and the share of schools with each amenity per ``cluster_schools_by_amenities`` cluster."""
    share_exprs = {
        f"mean_{amenity}": f"avg(getbit(pattern, {bit}))"
        for bit, amenity in enumerate(CORE_AMENITIES)
    }
    return clustered_schools.groupBy("cluster").agg(
        *aliased_columns(schools="count(*)", **share_exprs)
    )
