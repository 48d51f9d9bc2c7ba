"""Expressions to decode census codes and to validate and normalise location names."""

from collections.abc import Iterable, Mapping

from rollbook.functions.columns import all_of, text
from rollbook.vocabulary import AREAS, SOCIAL_CATEGORIES


def decode(column: str, labels: Mapping[int, str], otherwise: str | None = None) -> str:
    """Map a code to its label, falling back to ``otherwise`` for null or unmapped codes."""
    cases = " ".join(
        f"WHEN {code:d} THEN {text(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE {'NULL' if otherwise is None else text(otherwise)} END"


def is_in(column: str, codes: Iterable[int]) -> str:
    """Check whether the column value is one of the given codes."""
    in_list = ", ".join(f"{code:d}" for code in codes)
    return f"{column} IN ({in_list})" if in_list else "false"


def has_location_names(location_columns: Iterable[str]) -> str:
    """Check that every location column is non-null and non-empty. Whitespace is not trimmed."""
    return all_of(
        f"{column} IS NOT NULL AND {column} != ''" for column in location_columns
    )


def loosely_spelled(name: str) -> str:
    """Normalise a name for matching: uppercase it, replace "&" with "AND" and keep only letters and digits."""
    non_alphanumeric = text(r"[^\p{L}\p{M}\p{N}]")
    return f"regexp_replace(replace(upper({name}), '&', 'AND'), {non_alphanumeric}, '')"


AREA_LABEL = decode("rural_urban", AREAS, otherwise="Unknown")
SOCIAL_CATEGORY = decode("item_id", SOCIAL_CATEGORIES)
