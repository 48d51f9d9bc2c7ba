"""Generate a small census dataset with many data quality issues. All names and counts are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from rollbook.vocabulary import PUPIL_COUNT_COLUMNS

INT32_MAX = 2**31 - 1
HOT_SCHOOL_CODE = 7

STATES = [
    "Alpha",
    "Alpha",
    "Alpha",
    "ALPHA",
    "Bêta",
    "Bêta",
    "Gamma ",
    "Delta",
    "Epsilon",
    "Zeta",
    "NA",
    "",
]
DISTRICTS = [
    "North",
    "North",
    "South",
    "null",
    ' East, "old" ',
    "West\\side\nhills",
    "ज़िला",
    "\U0001f3eb",
    "Ａ",
    "",
]
CODE_BOOK = [
    {"code_set": "school_category", "code": 1, "label": "Primary", "ptr_limit": 30},
    {
        "code_set": "school_category",
        "code": 2,
        "label": "Upper primary",
        "ptr_limit": 35,
    },
    {"code_set": "school_category", "code": 3, "label": "Secondary", "ptr_limit": None},
    {"code_set": "school_category", "code": 4, "label": "Suspended", "ptr_limit": 0},
    {"code_set": "managment", "code": 1, "label": "Government", "ptr_limit": None},
    {"code_set": "managment", "code": 2, "label": "Government", "ptr_limit": 5},
    {"code_set": "managment", "code": 3, "label": "Private Aided", "ptr_limit": None},
    {"code_set": "school_type", "code": 9, "label": "Government", "ptr_limit": None},
]
ANEMIA = {
    "ALPHA": 61.5,
    "alpha": 40.0,
    "BÊTA": 55.25,
    "GAMMA": 70.0,
    "DELTA": 48.0,
    "NA": 66.0,
    "OMEGA": 35.0,
}


def generate_messy_census(
    seed: int = 1, num_schools: int = 400
) -> dict[str, list[dict]]:
    """Return rows by table name, including nulls, duplicates, conflicts, negative and extreme counts, and one hot key."""
    rng = random.Random(seed)

    def random_count(typical_max: int) -> int:
        return rng.choices(
            [0, rng.randint(1, typical_max), -rng.randint(1, typical_max), INT32_MAX],
            [300, 670, 30, 0.3],
        )[0]

    def make_profile(code: int) -> dict:
        return {
            "pseudocode": code,
            "state": rng.choice(STATES),
            "district": rng.choice(DISTRICTS[: rng.choice([2, 3, len(DISTRICTS)])]),
            "block": rng.choice(["B1", "B2", "B3", "b1", ""]),
            "rural_urban": rng.choice([1, 1, 1, 2, 9]),
            "school_category": rng.choice([1, 1, 1, 2, 2, 3, 4, 99]),
            "school_type": rng.choice([1, 3, 3]),
            "managment": rng.choice([1, 1, 2, 3, 9]),
            "remarks": rng.choice([None, None, "", "checked"]),
        }

    def make_facility(code: int) -> dict:
        availability_columns = [
            "electricity_availability",
            "library_availability",
            "playground_available",
            "internet",
        ]
        count_columns = [
            "total_class_rooms",
            "classrooms_in_good_condition",
            "smart_class_tv_tot",
        ]
        return {
            "pseudocode": code,
            **{
                name: rng.choice([1, 1, 2, 3])
                for name in [
                    *availability_columns,
                    "comp_ict_lab_yn",
                    "drinking_water_available",
                ]
            },
            **{
                name: random_count(4)
                for name in [
                    *count_columns,
                    "total_girls_func_toilet",
                    "total_boys_func_toilet",
                ]
            },
        }

    def make_teacher(code: int) -> dict:
        return {
            "pseudocode": code,
            "total_tch": rng.randint(-1, 14),
            "male": random_count(5),
            "female": random_count(5),
        }

    def make_enrolment(code: int) -> dict:
        group, item = rng.choice(
            [(1, 1), (1, 2), (1, 3), (1, 4)] * 3
            + [(1, 5), (3, 13), (4, 32), (1, 13), (5, 1)]
        )
        return {
            "pseudocode": code,
            "item_group": group,
            "item_id": item,
            **{name: random_count(9) for name in PUPIL_COUNT_COLUMNS},
        }

    def inject_errors(rows: list[dict], make_row) -> list[dict]:
        sampled_rows = [row for row in rows if rng.random() > 0.04]
        duplicates = rng.sample(sampled_rows, len(sampled_rows) // 25)
        conflicts = [
            make_row(row["pseudocode"])
            for row in rng.sample(sampled_rows, len(sampled_rows) // 25)
        ]
        hot_key_rows = [
            make_row(HOT_SCHOOL_CODE) for _ in range(len(sampled_rows) // 100 + 2)
        ]
        rows_with_nulls = [
            {
                name: None if rng.random() < 0.03 else value
                for name, value in row.items()
            }
            for row in sampled_rows + conflicts + hot_key_rows
        ]
        return rng.sample(
            rows_with_nulls + duplicates, len(rows_with_nulls) + len(duplicates)
        )

    def make_filing(return_id: int) -> dict:
        # Filing times cluster around a month boundary with frequent ties; some filings arrive exactly 24 hours later.
        offset_hours = rng.choice([-700, -3, -1, 0, 2, 500, 2300])
        filed_at = datetime(2024, 11, 1, tzinfo=timezone.utc) + timedelta(
            hours=offset_hours
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(minutes=70),
                timedelta(1),
                timedelta(1, 0, 1),
                timedelta(29),
            ]
        )
        code = rng.choice(
            [HOT_SCHOOL_CODE, rng.randrange(40), rng.randrange(num_schools + 40)]
        )
        metadata = {
            "withdrawn": rng.random() < 0.25,
            "filed_at": filed_at,
            "received_at": filed_at + delay,
        }
        return {
            **make_enrolment(code),
            "c9_b": rng.choice([None, 3]),
            "return_id": return_id,
            **metadata,
        }

    profiles_23 = [make_profile(code) for code in range(num_schools)]
    profiles_24 = [
        row if rng.random() < 0.96 else make_profile(row["pseudocode"])
        for row in profiles_23[5:]
    ]
    profiles_24 += [make_profile(code) for code in range(num_schools, num_schools + 15)]
    tables = {}
    for suffix, profiles in (("23", profiles_23), ("24", profiles_24)):
        codes = [row["pseudocode"] for row in profiles]
        tables[f"profile_{suffix}"] = inject_errors(profiles, make_profile)
        tables[f"facility_{suffix}"] = inject_errors(
            [make_facility(code) for code in codes], make_facility
        )
        tables[f"teacher_{suffix}"] = inject_errors(
            [make_teacher(code) for code in codes], make_teacher
        )
        tables[f"enroll_{suffix}"] = inject_errors(
            [make_enrolment(code) for code in codes * 3], make_enrolment
        )
    filings = [
        make_filing(return_id)
        for return_id in rng.sample(range(10 * num_schools), num_schools)
    ]
    return {
        **tables,
        "enroll_returns": filings + rng.choices(filings, k=num_schools // 8),
        "state_anemia": [
            {"state": state, "child_anemia_rate_pct": rate}
            for state, rate in ANEMIA.items()
        ],
        "code_book": CODE_BOOK,
    }
