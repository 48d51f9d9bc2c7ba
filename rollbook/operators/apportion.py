"""Seat apportionment using a highest averages method."""

from pyspark.sql import DataFrame

from rollbook.functions.columns import aliased_columns
from rollbook.operators.ranking import with_row_number
from rollbook.operators.reshape import with_expressions, project, union_by_name
from rollbook.sources.workspace import stage

_PASSES = 2
_STEPS = 32
# Relative margin used to widen the bounds. It is far larger than any floating-point rounding error.
_MARGIN = "1e-9"


def apportion(
    claims: DataFrame, budgets: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Allocate each group's ``budget`` as if each seat went in turn to the claim with the most ``people`` per seat.

    ``claims`` must have a unique ``key``, a non-null ``group_col``, a positive ``people`` count and the seats
    already ``held``. It is read several times, so stage it first. Claims with no seats take priority, and ties
    are broken by more people, then by lower key. Returns the claims that receive seats, with the count in ``won``.

    This allocation raises all claims to a common seats-per-person level. That level is first bracketed
    using aggregates only. Seats below the lower bound are guaranteed, so only the few between the bounds
    are exploded and ranked as exact fractions.
    """
    bounds = stage(_bracket_level(claims, budgets.filter("budget > 0"), group_col))
    seat_ranges = project(
        claims.join(bounds, group_col),
        *claims.columns,
        "budget",
        certain=_seats_to_reach(f"low * (1 - {_MARGIN})"),
        possible=_seats_to_reach(f"high * (1 + {_MARGIN})"),
    )
    remaining = seat_ranges.groupBy(group_col).agg(
        *aliased_columns(remaining="min(budget) - sum(certain)")
    )
    candidate_seats = project(
        seat_ranges.filter("possible > certain"),
        *claims.columns,
        seats="explode(sequence(held + certain, held + possible - 1))",
    )
    # 26 decimal places distinguish any two fractions with denominators below 10^13.
    seats_per_person = "CAST(seats AS DECIMAL(38, 26)) / CAST(people AS DECIMAL(19, 0))"
    ranked_seats = with_row_number(
        candidate_seats, [seats_per_person, "people DESC", key], [group_col]
    )
    allocations = [
        project(seat_ranges.filter("certain > 0"), *claims.columns, won="certain"),
        project(
            ranked_seats.join(remaining, group_col).filter("position <= remaining"),
            *claims.columns,
            won="1L",
        ),
    ]
    return (
        union_by_name(allocations)
        .groupBy(*claims.columns)
        .agg(*aliased_columns(won="sum(won)"))
    )


def _seats_to_reach(level: str) -> str:
    """Return SQL for the additional seats a claim needs to reach a seats-per-person level."""
    return f"greatest(ceil(people * ({level})) - held, 0)"


def _bracket_level(claims: DataFrame, budgets: DataFrame, group_col: str) -> DataFrame:
    """For each group, find a ``low`` level that costs less than the budget and a ``high`` level that exhausts it."""
    claim_counts = claims.groupBy(group_col, "people", "held").agg(
        *aliased_columns(copies="count(*)")
    )
    totals = claims.groupBy(group_col).agg(
        *aliased_columns(all_people="sum(people)", all_held="sum(held)")
    )
    # The common level cannot exceed the one reached by redistributing all seats proportionally.
    upper_bound = f"(all_held + budget) / all_people * (1 + {_MARGIN})"
    bounds = project(
        totals.join(budgets, group_col), group_col, "budget", low="0D", high=upper_bound
    )
    for _ in range(_PASSES):
        steps = with_expressions(bounds, step=f"explode(sequence(1, {_STEPS - 1}))")
        levels = with_expressions(steps, level=f"low + (high - low) * step / {_STEPS}")
        costs = (
            claim_counts.join(levels, group_col)
            .groupBy(*bounds.columns, "level")
            .agg(*aliased_columns(cost=f"sum(copies * {_seats_to_reach('level')})"))
        )
        bounds = costs.groupBy(group_col, "budget").agg(
            *aliased_columns(
                low="max(if(cost < budget, level, low))",
                high="min(if(cost < budget, high, level))",
            )
        )
    return bounds
