"""Generate small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the corrupted text. Values and timestamps are sampled from short
lists, so that ties, duplicates and rounding midpoints are common.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.support import HEADER, timestamp_at_hour

MEMBERS = [
    "AT",
    "BE",
    "CZ",
    "DE",
    "EL",
    "PK",
    "PM",
    "SE",
    "pl",
    "",
    "ÅX",
    "￮",
    "😀",
    "A,B",
]
OTHER_COUNTRIES = [
    ("EU27_2020", "Everyone", 0, 1, None),
    ("NO", "Outside", 0, 0, "north"),
    ("BOTH", "n" * 61, 1, 1, "north"),
    ("NOFLAG", None, 1, None, "south"),
    ("ELEVENCHARS", "😀" * 60, 2, 0, None),
    ("T_HAB", "Also a unit", 0, 0, None),
    ("SILENT", "Never reports", 1, 0, "south"),
]
REPORTING_COUNTRIES = [
    *MEMBERS,
    "PL",
    "EU27_2020",
    "NO",
    "BOTH",
    "NOFLAG",
    "ZZ",
    " de ",
    "åx",
]

INDICATORS = [
    (
        "GHG_PC",
        "Gases",
        "t",
        "lower",
        '"GHG"',
        "t",
        "t",
        "emissions",
        "TOTX4_MEMO",
        "T_HAB",
    ),
    (
        "REN_SHARE",
        "Share",
        "%",
        "higher",
        'Rene"wable',
        "%",
        "p.p.",
        "renewables",
        "REN",
        "PC",
    ),
    (
        "007",
        None,
        None,
        "lower",
        "EMİSSIONS",
        None,
        None,
        "emissions",
        "TOTX4_MEMO",
        "T_HAB",
    ),
    (
        "a/b=c %20",
        "Odd",
        "u",
        "LOWER",
        "energy emissions",
        "",
        "",
        "renewables",
        "",
        "PC",
    ),
    ("", "Blank", "u", "higher", None, "u", None, None, None, None),
    ("UNUSED", "No data", "u", None, "", "u", "u", "emissions", None, "T_HAB"),
]
REPORTED_INDICATORS = [row[0] for row in INDICATORS[:-1]] + ["ghg_pc"]

VALUES = [
    None,
    None,
    0,
    0.001,
    0.005,
    -0.004,
    1,
    1,
    1.1,
    2,
    2,
    3,
    4.125,
    8,
    10,
    -2,
    2097.152,
    95,
]
EXTREME_VALUES = [999999999.999, -999999999.999, 0.001, 0, 2097.151, -2097.153]

FIELDS = [
    *[
        "10.5 ",
        " 7",
        "1.0005",
        "-1.0005",
        "-0.0004",
        "007.10",
        "9.1 e",
        "3  bep",
        "8.25\r",
    ],
    *[
        ":",
        ": ",
        ": c",
        "",
        "\\N",
        " \\N",
        "n/a",
        "12,5",
        "6.8 E",
        "−4",
        "5 ",
        "1e3",
        "+2",
    ],
    *[
        ".5",
        "5.",
        "٣",
        "999999999.9994",
        "999999999.9995",
        "9" * 45,
        "0" * 45 + "1",
        '"4"',
        "4e",
    ],
]
SERIES_KEYS = [
    "A,TOTX4_MEMO,T_HAB",
    "Q,TOTX4_MEMO,T_HAB",
    "A,REN,PC",
    "A,REN,PC,X",
    "A,,PC",
]
BAD_KEYS = [
    "",
    "PL",
    "A,TOTX4_MEMO,T_HAB",
    '"A,REN,PC,PL',
    "a,ren,pc,pl",
    "A,REN,PC,PL ",
    ",,,",
]
HEADERS = [
    HEADER,
    HEADER,
    "﻿" + HEADER,
    HEADER + "\t2025",
    "key\t2011\tremark\t 2009 \t2011\t20133",
    "2013",
    "",
]


def generate_edge_case_tables(
    seed: int, focus_is_member: bool = True
) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    members = [
        (code, code, 1, 0, rng.choice(["north", "south", "", None])) for code in MEMBERS
    ]
    countries = [
        ("PL", " Focusland", int(focus_is_member), 0, "north"),
        *members,
        *OTHER_COUNTRIES,
    ]
    return {
        "tsv_files": _generate_downloads(rng),
        "stg_emissions": _generate_staging(rng),
        "stg_renewables": _generate_staging(rng),
        "dim_country": countries,
        "dim_indicator": INDICATORS,
        "fact_indicator_value": _generate_fact(rng),
        "value_revisions": _generate_revisions(rng),
        "country_updates": _generate_country_updates(rng, countries),
        "country_population": [
            (rng.choice(REPORTING_COUNTRIES), rng.randint(2012, 2024), population)
            for population in rng.choices(
                [None, 0, -5, 1, 700, 38_000_000, 2**62], k=300
            )
        ],
        "country_borders": [
            (rng.choice(REPORTING_COUNTRIES), rng.choice([*REPORTING_COUNTRIES, None]))
            for _ in range(70)
        ],
        "report_selections": _generate_selections(rng),
        "country_attributes": [
            (
                code,
                *rng.choices(
                    [0, 0, 12.5, 40, 40, 77.125, 950], k=2 if code == "SE" else 3
                ),
            )
            for code in REPORTING_COUNTRIES
        ],
    }


def _generate_fact(rng: Random) -> list[tuple]:
    rows = []
    for indicator in REPORTED_INDICATORS:
        for country in REPORTING_COUNTRIES:
            value_pool = EXTREME_VALUES if indicator == "007" else VALUES
            value_pool = rng.choice(
                [
                    value_pool,
                    value_pool,
                    value_pool[2:],
                    value_pool[2:],
                    [rng.choice(value_pool)],
                ]
            )
            row_counts = rng.choice(
                [[1], [1], [1, 1, 1, 2], [0, 1, 1, 1, 3], [0] * 9 + [1]]
            )
            for year in [1999, *range(2012, 2026)]:
                values = rng.choices(value_pool, k=rng.choice(row_counts))
                rows += [(country, year, indicator, value) for value in values]
    rng.shuffle(rows)
    return rows


def _generate_key(rng: Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(BAD_KEYS)
    return f"{rng.choice(SERIES_KEYS)},{rng.choice(['PL', 'PL', 'AT', *REPORTING_COUNTRIES])}"


def _generate_staging(rng: Random) -> list[tuple]:
    fields = [*FIELDS, None, "12\n", "\t3"]
    lines = [(_generate_key(rng), *rng.choices(fields, k=12)) for _ in range(80)]
    return [*lines, *lines[:5], (None, "1")]


def _generate_downloads(rng: Random) -> list[tuple]:
    def generate_tsv() -> str:
        field_counts = rng.choice([[12], [12, 12, 0, 3, 14]])
        lines = [
            "\t".join(
                [_generate_key(rng), *rng.choices(FIELDS, k=rng.choice(field_counts))]
            )
            for _ in range(rng.randint(1, 15))
        ]
        lines += rng.sample([lines[0], "", " \t ", "\r", HEADER, "# no comment"], 2)
        rng.shuffle(lines)
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join([rng.choice(HEADERS), *lines]) + rng.choice(
            ["", line_ending]
        )

    contents = [
        None,
        "",
        "\n",
        HEADER,
        HEADER + "\r\n \r\n",
        *(generate_tsv() for _ in range(30)),
    ]
    datasets = ["emissions", "emissions", "renewables", "renewables", "archive"]
    return [
        (file_id, rng.choice(datasets), timestamp_at_hour(rng.randint(0, 5)), text)
        for file_id, text in enumerate(contents)
    ]


def _generate_revisions(rng: Random) -> list[tuple]:
    mid_year_hour = 181 * 24
    rows = []
    for revision_id in rng.sample(range(-50, 1000), 400):
        published_at = timestamp_at_hour(
            rng.choice([-1, 0, 23.999, 24, mid_year_hour - 24, mid_year_hour, 5000])
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 24, 800]), microseconds=rng.randint(0, 1)
        )
        cell_key = (
            rng.choice(["PL", "PL", "PL", "AT", "", "NO", "NEW", None]),
            rng.choice([1999, 2013, 2014, 2014, 2024, 2030, None]),
            rng.choice(["GHG_PC", "GHG_PC", "GHG_PC", "007", "FRESH", None]),
        )
        change = (rng.choice(VALUES + EXTREME_VALUES[:2]), rng.random() < 0.2, None)
        rows.append(
            (revision_id, published_at, published_at + delay, *cell_key, *change)
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_country_updates(rng: Random, countries: list[tuple]) -> list[tuple]:
    codes = ["PL", "AT", "at", "NEW", " ", "", None, "😀" * 10, "ELEVENCHARS"]
    flags = [0, 1, 0, 1, 1, 2, None]
    updates = [
        (rng.choice(codes), rng.choice(["Name", None]), *rng.choices(flags, k=2), None)
        for _ in range(40)
    ]
    updates += countries[2:]
    return [
        (update_id, timestamp_at_hour(rng.randint(0, 3)), *row)
        for update_id, row in enumerate(updates)
    ]


def _generate_selections(rng: Random) -> list[tuple]:
    def sample_codes(known_codes: list[str]) -> list | None:
        size = rng.choice([None, 0, 1, 1, 1, 2, 4])
        return (
            None
            if size is None
            else rng.choices([*known_codes, None, "NOWHERE"], k=size)
        )

    year_bounds = [None, None, 1900, 2005, 2013, 2018, 2024, 2030]
    return [
        (
            selection_id,
            sample_codes(REPORTED_INDICATORS),
            *rng.choices(year_bounds, k=2),
            sample_codes(REPORTING_COUNTRIES),
        )
        for selection_id in range(250)
    ]
