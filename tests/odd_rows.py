"""Small edge-case tables with missing values, ties, duplicates and malformed text. All rows are synthetic."""

import math
import random
from datetime import datetime

from tallyframe.sources import tables

NAN, INF = math.nan, math.inf
RATES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -3.0,
    0.5,
    1.5,
    2.0,
    7.25,
    7.25,
    7.25,
    12.5,
    29.5,
    30.0,
    60.0,
    477.5,
]
MEASURES = dict.fromkeys(
    ["severe_wasting", "wasting", "overweight", "stunting", "underweight"], RATES
)
WORK_TYPES = [
    "Private",
    "private",
    "children",
    "Govt_job",
    "Govt_job ",
    "Self-employed",
    "Never_worked",
    "",
    None,
]
# The first name is spelt with a composed accent (NFC) and the second with a decomposed one (NFD).
COUNTRIES = [
    "S\u00e3o Vale",
    "Sa\u0303o Vale",
    " Norra ",
    "NORRA",
    'The "Isles", North',
    "",
    None,
]


def _generate_random_rows(key: str, n_rows: int, **choices: list) -> list[dict]:
    """Generate rows by sampling each column from its choices, with shuffled ids that can exceed 32 bits."""
    rng = random.Random(key)
    ids = rng.sample([*range(-5, n_rows), *range(2**40, 2**40 + n_rows)], n_rows)
    return [
        {key: i, **{name: rng.choice(values) for name, values in choices.items()}}
        for i in ids
    ]


def make_survey_line(
    iso="XAA", year="2011", stunting="25.5", notes="", index="7", sample_size='"1,071"'
) -> str:
    return f"{index},{iso},Norra,2010-11,{year},1,0,0,2,{sample_size},2.6,,3.4,{stunting},NA,{notes},Office,Title,T,413.9"


def make_phone_line(battery="1500", price_range="1", weight="140", tail="") -> str:
    return f"{battery},1,1.5,0,4,1,32,0.5,{weight},4,10,600,1200,2000,12,6,11,1,0,1,{price_range}{tail}"


# Synthetic CSV lines, both valid and deliberately malformed.
SURVEY_LINES = [
    make_survey_line(),
    make_survey_line(),
    make_survey_line(iso=" XAB ", year=" 2012 ", stunting=" 1e1 "),
    make_survey_line(iso='"XAB"', year='"+2012"', stunting='" .5 "'),
    *(make_survey_line(iso=iso) for iso in ("NA", "", '""', '" NA "', "xaa", "\tXAA")),
    *(
        make_survey_line(year=year)
        for year in ("2011.0", "99999999999", "-1", "0002011", "\u0662\u0660")
    ),
    *(
        make_survey_line(stunting=rate)
        for rate in (
            "NaN",
            "Infinity",
            "1e999",
            "<0.1",
            '"12,5"',
            "-",
            "5.",
            "1d",
            "0x1p3",
        )
    ),
    *(
        make_survey_line(index=index)
        for index in ("9223372036854775807", "9223372036854775808")
    ),
    *(
        make_survey_line(notes=note)
        for note in (
            '"a ""b"", c"',
            '""""',
            '"back\\"',
            "C:\\new",
            '"' + 'x""' * 9000 + '"',
        )
    ),
    *(
        make_survey_line(notes=note)
        for note in ('stray " quote', '"closed" early', '"never closed', "one,more")
    ),
    "",
    "1,XAA,short",
    "," * 19,
]
PHONE_LINES = [
    *(
        make_phone_line(str(500 + 90 * i), str(i * 7 % 4), str(80 + 37 * i % 200))
        for i in range(24)
    ),
    *(
        make_phone_line(battery)
        for battery in (
            " 1638 ",
            "\t9e2",
            "+.5",
            "",
            "?",
            "NaN",
            "1e999",
            "1.8GHz",
            '"5"',
            "1f",
        )
    ),
    *(
        make_phone_line(price_range=label)
        for label in ("high", "1.5", "1.0", "", "-2", "+0", "00", "9" * 30)
    ),
    *(make_phone_line(tail=tail) for tail in ("\r", ",extra,fields", " ")),
    make_phone_line().replace(",", ";"),
    "1,2,3",
    "",
    " \t\r",
    "export stalled, retrying " * 400,
]
CSV_SAMPLES = [
    '\ufeff"Land\nname",,x,x,c,d,e,f\r\n004,2.0,1,NA,,4.5,<0.1,1.2e3\r\n\r\n"Two\r\n""lines""",2.5,1,2,3,4,5,"6"\r\n',
    'a,b,c,d,e,f,g,h\nstray " quote,1,1,2,3,4,5,6\nshort,1\n Norra , 3 ,1,2,3,4,5,6\n"cut off,1,2',
    "only,a,header",
    "",
    None,
]

_INTERVIEW_ROWS = _generate_random_rows(
    "interview_id",
    150,
    state_code=["S01", "S01", "S02", "s01", "", None],
    interviewed_at=[
        datetime(2018, 1, 1),
        datetime(2018, 8, 31, 23, 59, 59),
        datetime(2018, 9, 1),
        None,
    ],
    **{
        name: [1, 2, 2, 3, 77, 99, None]
        for name in tables.HEALTH_INTERVIEWS.names[3:13]
    },
    q_income=[None],
    q_seat_belt=[1],
    m_age=[None, 18, 19, 20, 77, 99],
    m_height=[170, 170, 171, -5],
    m_weight=[70, 80, 80, 2_000_000_000],
    m_sick_days=[0, 0, 0, 30, None],
    arthritis=[0, 0, 0, 1, 1, 1, 77, None],
)
_FILES = [*"abcdefgh" * 4, "C", "i", " d", "", None]
_RANKS = [*range(1, 9)] * 4 + [0, 9, 2**31 - 1, None]

EDGE_CASE_ROWS = {
    tables.NUTRITION_SURVEYS: [
        *_generate_random_rows(
            "survey_id",
            150,
            iso=["XAA", "XAA", "XAA", "XAB", "xaa", "\u00c4", "NA", "", None],
            country=COUNTRIES,
            ref_year=[1989, 2010, 2011, 2011, None],
            income_class=[0, 1, 1, 3, -1, 9, None],
            **MEASURES,
        ),
        {
            "survey_id": 2**50,
            "ref_year": 2018,
            "income_class": 2,
            "stunting": 4.0,
            "wasting": 0.1,
        },
        {
            "survey_id": 2**51,
            "ref_year": 2018,
            "income_class": 2,
            "stunting": 5.0,
            "wasting": 0.1,
            "underweight": 1.0,
        },
    ],
    tables.SURVEY_CSV_LINES: [
        {
            "line_id": 2**33 + i,
            "file_name": f"delivery_{i % 5}.csv",
            "line_no": 1 + i // 5,
            "raw_line": line,
        }
        for i, line in enumerate([make_survey_line(iso="Header")] * 5 + SURVEY_LINES)
    ],
    tables.DISTRICT_RATES: _generate_random_rows(
        "district_id",
        120,
        country=COUNTRIES,
        income_class=[0, 0, 2, 2, 3, -1, 2**31 - 1, None],
        **{**MEASURES, "overweight": [4.1, None], "severe_wasting": [NAN]},
        population=[None, NAN, INF, -1.0, 0.0, *[0.25, 1.0, 3.5] * 8, 60.0, 5000.0],
    ),
    tables.DISTRICT_SHEETS: [
        {"sheet_id": i, "file_name": str(i), "content": text}
        for i, text in enumerate(CSV_SAMPLES)
    ],
    tables.STROKE_RECORDS: _generate_random_rows(
        "record_id",
        900,
        gender=["Male", ' "padded", quoted ', "two\nlines", "back\\slash", "", None],
        age=[NAN, None],
        work_type=WORK_TYPES,
        residence_type=["Urban", "Urban", "Rural", "urban", "", None],
        avg_glucose_level=[
            None,
            NAN,
            INF,
            55.0,
            80.5,
            80.5,
            91.25,
            104.0,
            130.0,
            271.7,
        ],
        bmi=[
            "N/A",
            "n/a",
            "",
            None,
            "NaN",
            "27,4",
            "1e999",
            *["18", " 22.5 ", "2.75e1", "+31.", "96.1"] * 3,
        ],
        smoking_status=[*["never", "former"] * 20, "Never", "", None],
        stroke=[0, 0, 0, 0, 1, 1, 9, None],
    ),
    tables.ENDGAME_POSITIONS: _generate_random_rows(
        "position_id",
        260,
        **dict.fromkeys(["wking_file", "wrook_file", "bking_file"], _FILES),
        **dict.fromkeys(["wking_rank", "wrook_rank", "bking_rank"], _RANKS),
        outcome=[
            "zero",
            "two",
            "three",
            "three",
            "four",
            "four",
            "Two",
            "one ",
            "draw",
            "all",
            "",
            None,
        ],
    ),
    tables.PHONE_TRAIN_LINES: [
        {"line_id": i, "raw_line": line} for i, line in enumerate(PHONE_LINES)
    ],
    tables.PHONE_TEST_LINES: [
        {"line_id": -i, "raw_line": line} for i, line in enumerate(PHONE_LINES[12:] * 2)
    ],
    tables.HOUSES: _generate_random_rows(
        "house_id",
        101,
        f0=[None, NAN, INF, -0.0, 0.0, *[5000.0, 7000.0] * 8, 1e9],
        f1=[1.0, 5.0, 10.0],
        **{f"f{i}": [7.0] for i in range(2, 10)},
        above_median=[0, 0, 0, 1, 1, 1, -1, None],
    ),
    tables.HEALTH_INTERVIEWS: _INTERVIEW_ROWS
    + _INTERVIEW_ROWS[:20]
    + _INTERVIEW_ROWS[:1] * 80,
}
