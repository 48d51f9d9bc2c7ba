"""School-level risk predictions and estimates.

Models are cross-fitted: each school is scored by a model trained on other schools, using only base-year
features. The predictions are therefore out-of-sample and can also be used to evaluate the model.
"""

import math

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns
from rollbook.functions.ratios import ratio
from rollbook.operators.crossfit import LinearModel, cross_fit
from rollbook.operators.ranking import with_running_total
from rollbook.operators.reshape import with_expressions, project
from rollbook.plans.schools import (
    GIRLS_COHORT,
    GIRLS_RATE,
    count_base_year_pupils,
    sole_schools,
)
from rollbook.sources.census import Census
from rollbook.sources.workspace import stage
from rollbook.vocabulary import AREA, SCHOOL_CODE


def _log_bucket(count_col: str, buckets_per_doubling: int) -> str:
    """Return SQL that buckets a count on a log scale. Counts below 1 fall into the lowest bucket."""
    return f"int(log2(greatest({count_col}, 1)) * {buckets_per_doubling})"


_IS_RURAL = f"int({AREA} = 'Rural')"
_TEACHES_GRADE_9 = "int(c9_enr_23 > 0)"

# A school without grade 9 cannot retain any girls, so every numeric feature is multiplied by the grade 9 indicator.
TRANSITION_MODEL = LinearModel(
    label="actual_rate",
    numbers=[
        f"{_TEACHES_GRADE_9} * {feature}"
        for feature in (
            "1",
            f"round(least(greatest({ratio('enr_c9_girls_23', 'enr_c8_girls_23')}, 0), 1), 1)",
            "int(enr_c9_girls_23 > 1.5 * enr_c8_girls_23)",
            _log_bucket("enr_c8_girls_23", 1),
            "has_girls_toilet",
            "infra_score",
            _IS_RURAL,
        )
    ],
    codes=["school_category"],
    prior=50,
)

CLOSURE_MODEL = LinearModel(
    label="closed",
    numbers=[f"{_log_bucket('total_enr_23', 3)} / 3", "infra_score", _IS_RURAL],
    codes=["managment"],
    prior=0.05,
    binary=True,
)

# The label is log-transformed teachers per pupil, which limits the impact of data entry errors.
TEACHER_MODEL = LinearModel(
    label="if(reported_tch IS NULL, NULL, ln(greatest(reported_tch, 0.5D) / total_enr_23))",
    numbers=[
        f"coalesce(round(ln({ratio('rooms', 'total_enr_23')}), 1), 0)",
        "int(rooms IS NULL)",
    ],
    codes=[_log_bucket("total_enr_23", 2), "school_category"],
    prior=math.log(1 / 30),
)


def predict_transition_rates(census: Census) -> DataFrame:
    """Return the actual and predicted girls' grade 8-to-9 rate for each single-row school with grade 8 girls."""
    feature_cols = [AREA, "school_category", "has_girls_toilet", "infra_score"]
    schools_df = sole_schools(
        census, feature_cols, [*GIRLS_COHORT, "enr_c9_girls_23", "c9_enr_23"]
    ).filter("enr_c8_girls_23 > 0")
    predictions_df = cross_fit(
        stage(with_expressions(schools_df, actual_rate=GIRLS_RATE)),
        SCHOOL_CODE,
        TRANSITION_MODEL,
    )
    return project(
        predictions_df,
        SCHOOL_CODE,
        "actual_rate",
        predicted_rate="least(greatest(prediction, 0D), 100D)",
    )


def forecast_quality(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the held-out RMSE and MAE of ``predict_transition_rates`` and the RMSE of a mean baseline."""
    return project(
        predictions_df,
        schools="count(*)",
        rmse="sqrt(avg(pow(predicted_rate - actual_rate, 2)))",
        mae="avg(abs(predicted_rate - actual_rate))",
        rmse_of_mean="stddev_pop(actual_rate)",
    )


def predict_closure_risk(census: Census) -> DataFrame:
    """Flag single-row schools missing from the next year's profile as ``closed`` and predict each school's closure ``risk``."""
    schools_df = sole_schools(
        census, [AREA, "managment", "infra_score"], ["total_enr_23"]
    )
    next_year_df = with_expressions(
        census.next.profile.selectExpr(SCHOOL_CODE).distinct(), listed="true"
    )
    labelled_df = project(
        schools_df.join(next_year_df, SCHOOL_CODE, "left"),
        *schools_df.columns,
        closed="listed IS NULL",
    )
    return project(
        cross_fit(stage(labelled_df), SCHOOL_CODE, CLOSURE_MODEL),
        SCHOOL_CODE,
        "closed",
        risk="prediction",
    )


def closure_quality(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the held-out calibration and exact ROC AUC of ``predict_closure_risk``."""
    counts_by_risk_df = predictions_df.groupBy("risk").agg(
        *aliased_columns(shut="count_if(closed)", running="count_if(NOT closed)")
    )
    return project(
        with_running_total(
            counts_by_risk_df, "running", ["risk"], slices="floor(100 * ln(risk))"
        ),
        schools="coalesce(sum(shut + running), 0)",
        closed_share=ratio("sum(shut)", "sum(shut + running)"),
        mean_risk=ratio("sum(risk * (shut + running))", "sum(shut + running)"),
        auc=ratio(
            "sum(shut * (before + running / 2))", "double(sum(shut)) * sum(running)"
        ),
    )


def imputed_teachers(census: Census) -> DataFrame:
    """Return reported, predicted and imputed teacher counts for each base-year school with pupils.

    ``filled_tch`` is the reported count, or the prediction if the row is missing or the count is null or negative.
    """
    year = census.base
    lookup_dfs = [
        year.teacher.filter("total_tch >= 0")
        .groupBy(SCHOOL_CODE)
        .agg(*aliased_columns(reported_tch="max(total_tch)")),
        year.facility.filter("total_class_rooms > 0")
        .groupBy(SCHOOL_CODE)
        .agg(*aliased_columns(rooms="max(total_class_rooms)")),
        year.profile.groupBy(SCHOOL_CODE).agg(
            *aliased_columns(school_category="min(school_category)")
        ),
    ]
    schools_df = count_base_year_pupils(census, "total_enr_23").filter(
        "total_enr_23 > 0"
    )
    for lookup_df in lookup_dfs:
        schools_df = schools_df.join(lookup_df, SCHOOL_CODE, "left")
    predictions_df = project(
        cross_fit(stage(schools_df), SCHOOL_CODE, TEACHER_MODEL),
        SCHOOL_CODE,
        "total_enr_23",
        "reported_tch",
        predicted_tch="total_enr_23 * exp(prediction)",
    )
    return with_expressions(
        predictions_df, filled_tch="coalesce(double(reported_tch), predicted_tch)"
    )
