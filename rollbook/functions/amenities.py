"""Amenity predicates and the infrastructure score derived from them."""

from collections.abc import Iterable

# Predicate on a facility row for each amenity. Code 1 means "yes"; non-functional electricity is code 3.
AMENITIES = {
    "electricity": "electricity_availability = 1",
    "library": "library_availability = 1",
    "playground": "playground_available = 1",
    "internet": "internet = 1",
    "comp_lab": "comp_ict_lab_yn = 1",
    "drinking_water": "drinking_water_available = 1",
    "girls_toilet": "total_girls_func_toilet > 0",
    "boys_toilet": "total_boys_func_toilet > 0",
    "smart_tv": "smart_class_tv_tot > 0",
}

# Drinking water is excluded unless requested, because its column is optional in the facility schema.
CORE_AMENITIES = tuple(amenity for amenity in AMENITIES if amenity != "drinking_water")


def _scored_amenities_without(excluded: str) -> tuple[str, ...]:
    return tuple(
        amenity for amenity in AMENITIES if amenity not in ("smart_tv", excluded)
    )


# The three seven-point score definitions in use. The fact tables use the first.
SCORE_DEFINITIONS = {
    "without_water": _scored_amenities_without("drinking_water"),
    "without_internet": _scored_amenities_without("internet"),
    "without_library": _scored_amenities_without("library"),
}
STANDARD_SCORE = SCORE_DEFINITIONS["without_water"]


def has(amenity: str) -> str:
    """Return 1 if a facility row has the amenity, otherwise 0 (including for null)."""
    return f"if({AMENITIES[amenity]}, 1, 0)"


def infra_score(amenities: Iterable[str] = STANDARD_SCORE) -> str:
    """Count how many of the given amenities a facility row has."""
    return "(" + " + ".join(map(has, amenities)) + ")"


def amenity_bitmask(amenities: Iterable[str]) -> str:
    """Encode a facility row as a bitmask where bit ``i`` is set if it has the ``i``-th amenity."""
    return (
        "("
        + " + ".join(
            f"{has(amenity)} * {1 << bit}" for bit, amenity in enumerate(amenities)
        )
        + ")"
    )
