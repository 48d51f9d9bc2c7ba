"""Safe division expressions for counts. They differ in how they handle a non-positive divisor:

======================  ================  ============  =====
function                negative divisor  positive / 0  0 / 0
======================  ================  ============  =====
``ratio``               null              null          null
``signed_ratio``        divides           null          null
``ratio_zero_if_empty`` divides           null          0
``ratio_or_zero``       divides           0             0
``capped_percent``      null              null          null
``saturating_percent``  divides           100           null
======================  ================  ============  =====

None of them raises in ANSI mode or returns infinity or NaN.
"""


def ratio(part: str, whole: str) -> str:
    """Return ``part / whole`` if ``whole`` is positive, otherwise null."""
    return f"if(({whole}) > 0, ({part}) / ({whole}), NULL)"


def signed_ratio(part: str, whole: str) -> str:
    """Return ``part / whole``, or null if ``whole`` is 0."""
    return f"try_divide({part}, {whole})"


def ratio_zero_if_empty(part: str, whole: str) -> str:
    """Return ``part / whole``, with 0 if both counts are 0 and null if only ``whole`` is 0."""
    return f"if(({part}) = 0, 0D, {signed_ratio(part, whole)})"


def ratio_or_zero(part: str, whole: str) -> str:
    """Return ``part / whole``, defaulting to 0 when undefined, as dashboard cards expect."""
    return f"coalesce({signed_ratio(part, whole)}, 0D)"


def to_percent(ratio_expr: str) -> str:
    """Convert a ratio to a percentage."""
    return f"({ratio_expr} * 100)"


def growth_percent(before: str, after: str) -> str:
    """Return the percentage change, or null unless ``before`` is positive and ``after`` is non-null."""
    return to_percent(ratio(f"{after} - {before}", before))


def capped_percent(later: str, earlier: str) -> str:
    """Return a transition rate capped at 100, because incoming pupils can outnumber those who left.

    The rate is null unless ``earlier`` is positive. A null ``later`` yields 100, matching how the cohort fact
    table has always reported missing cohorts; coalesce it to 0 first to get a rate of 0 instead.
    """
    return f"if(({earlier}) > 0, least(({later}) / ({earlier}) * 100, 100D), NULL)"


def saturating_percent(later: str, earlier: str) -> str:
    """Return a transition rate capped at 100. Growth from a zero baseline also yields 100."""
    zero_baseline_rate = f"if(({later}) > 0, 100D, NULL)"
    return f"if(({earlier}) = 0, {zero_baseline_rate}, least(({later}) / ({earlier}) * 100, 100D))"


def ceil_div(count: str, size: object) -> str:
    """Return the ceiling of ``count / size`` using exact integer arithmetic. Neither input may be negative."""
    return f"((bigint({count}) + {size} - 1) DIV {size})"
