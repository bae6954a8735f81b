"""A small synthetic test dataset full of edge cases and intentionally corrupt records.

Values are sampled from short lists and timestamps from a coarse grid, so ties, nulls, duplicates and exact
boundary values all occur frequently. The first value of each list appears in about half of the rows.
"""

import random
from datetime import date, timedelta

from blotter.schemas import MESSAGE_PROPERTIES
from tests.support.records import (
    at,
    make_incident,
    make_line,
    make_message,
    make_payload,
)

_STRING_VALUES = {
    "block": [
        "010XX N OAK ST",
        "011XX N OAK ST",
        "012XX N OAK ST",
        "015XX N OAK ST",
        "016XX N OAK ST",
        "010XX N OAK ST ",
        "000XX ÉLM 🚓",
        "999XX ÉLM 🚓",
        "010XX ",
        "XX UNKNOWN",
        "",
        None,
    ],
    "iucr": ["0110", "0220", "0330", "0440", "110", " 0220 ", "9999", "", None],
    "primary_type": [
        "THEFT",
        "NARCOTICS",
        "Narcotics",
        "NARCOTICS ",
        "théft",
        "",
        None,
    ],
    "description": [
        "PLAIN",
        "A, B",
        'SO-CALLED "X"',
        '"QUOTED"',
        "TWO\r\nLINES",
        "{braces}",
        "long " * 900,
        "",
        None,
    ],
    "location_description": [
        "STREET",
        "SCHOOL, PRIVATE, YARD",
        "PRESCHOOL",
        "school",
        "PRIVATE LOT",
        "",
        None,
    ],
    "beat": ["0111", "0222", "0733", "111", "", None],
    "district": ["001", "002", "007", "7", "07", "001 ", "٠٠١", "", None],
    "ward": ["1", "2", "", None],
    "community_area": ["1", "30", None],
    "fbi_code": ["06", None],
}
_DAYS = [
    at(day)
    for day in (
        "2020-02-20",
        "2021-03-08",
        "2021-12-25",
        "2022-03-08",
        "2022-09-25",
        "2022-11-28",
    )
]
_RECENT_DAYS = [
    at(day)
    for day in ("2022-03-08", "2023-01-01", "2023-03-08", "2023-10-30", "2024-02-24")
]
_DELAY_DAYS = [0, 1, 2, 7, 8, 30, 365, 366, 369, 372, -3]
_LAST_ARRIVAL = at("2024-03-12")

_BAD_LINES = [
    "",
    "a,b",
    '"',
    make_line(occurred_at="02/30/2023 01:00:00 AM"),
    make_line(case_number="C,1"),
    make_line(ward='"1'),
]
_BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "{}",
    f"[{make_payload()}]",
    make_payload()[:-9],
    make_payload() + "}",
    make_payload().replace('"', "'"),
    make_payload(Date="2023-1-10 12:00:00"),
    make_payload(Arrest=None),
    make_payload(without=["Primary_Type"], primary_type="THEFT"),
]
_CODE_HEADER = "IUCR,GROUP,WORDING,INDEX"
_CODE_LINES = [
    _CODE_HEADER,
    '0110,THEFT,"A, B",N',
    "0220,,,I,true",
    "110,X,Y,I",
    '0330,X,Y,"I"',
    "0440,X,Y,",
    ",X,Y,I",
]
_EDITIONS = {
    date(2021, 3, 10): [_CODE_HEADER, "0110,X,Y,I", "0220,X,Y,N", "0330,X,Y,"],
    date(2022, 3, 10): [_CODE_HEADER, "0110,X,Y,N", "0110,X,Y,N", "0110,X"],
    date(2022, 12, 1): [_CODE_HEADER, "110,X,Y,I", "0220,X,Y,I", "0330,X,Y,"],
    date(2023, 3, 10): [_CODE_HEADER, "0110,X,Y,I", ""],
    date(2023, 11, 5): _CODE_LINES,
}


def make_edge_case_tables(seed=0):
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    edition_lines = [
        (effective_date, line)
        for effective_date, lines in _EDITIONS.items()
        for line in lines
    ]
    return {
        "incidents": [_random_incident(rng, str(i)) for i in range(600)],
        "incident_lines": _lines(rng),
        "incident_messages": _random_messages(rng),
        "offense_codes": [
            ("0110", "Theft", "PLAIN", "I", True),
            ("0220", "NARCOTICS", None, "N", False),
            ("0330", None, None, "i", True),
            ("0440", "THEFT", "", None, None),
        ],
        "offense_code_lines": list(enumerate(_CODE_LINES)),
        "offense_code_editions": [(i, *entry) for i, entry in enumerate(edition_lines)],
    }


def _biased_choice(rng, values):
    return values[0] if rng.random() < 0.4 else rng.choice(values)


def _random_string_fields(rng):
    return {
        column: _biased_choice(rng, values) for column, values in _STRING_VALUES.items()
    }


def _random_timestamp(rng, start_dates):
    """Return a random timestamp, which may fall in the spring DST gap or autumn overlap of the test session's time zone."""
    seconds = _biased_choice(rng, [0, 1, 5400, 9000, 43200, 86399])
    return rng.choice(start_dates) + timedelta(days=rng.randrange(12), seconds=seconds)


def _random_incident(rng, incident_id):
    occurred_at = _random_timestamp(rng, _DAYS) + timedelta(
        microseconds=_biased_choice(rng, [0, 0, 1, -1])
    )
    return make_incident(
        id=incident_id,
        case_number=rng.choice([None, "", f"C{rng.randrange(150)}"]),
        occurred_at=occurred_at if rng.random() < 0.95 else None,
        arrest=_biased_choice(rng, [False, True, None]),
        domestic=_biased_choice(rng, [True, False, None]),
        **_random_string_fields(rng),
    )


def _random_line(rng):
    def format_csv_field(value):
        value = " ".join((value or "").splitlines())
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or '"' in value
            else value
        )

    return make_line(
        id=_biased_choice(rng, ["590", "", *map(str, range(560, 660))]),
        occurred_at=f"{_random_timestamp(rng, _RECENT_DAYS):%m/%d/%Y %I:%M:%S %p}",
        arrest=_biased_choice(rng, ["false", "true", "TRUE", "t", " true", ""]),
        domestic=rng.choice(["true", "false"]),
        **{
            column: format_csv_field(value)
            for column, value in _random_string_fields(rng).items()
        },
    ) + rng.choice(["", ",", ',1,"(2, 3)"'])


def _lines(rng):
    header = ",".join(MESSAGE_PROPERTIES.values())
    line_pool = [_random_line(rng) for _ in range(200)] + _BAD_LINES
    multiline_parts = make_line(id="700", description='"TWO\nLINES, HERE"').split("\n")
    lines_by_file = {
        "january.csv": [header, *line_pool[:120], *multiline_parts],
        "february=2 %.csv": [
            header,
            *line_pool[100:],
            *rng.choices(line_pool, k=40),
            multiline_parts[0],
        ],
        "": [multiline_parts[1], line_pool[0]],
        "nothing.csv": [header],
    }
    file_line_pairs = (
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    )
    return [(i, file_name, line) for i, (file_name, line) in enumerate(file_line_pairs)]


def _random_message(rng, message_id):
    occurred_at = _random_timestamp(rng, _RECENT_DAYS)
    base_time = rng.choice([occurred_at, at(occurred_at.date().isoformat())])
    delay = timedelta(
        days=_biased_choice(rng, _DELAY_DAYS),
        microseconds=_biased_choice(rng, [0, 1, -1]),
    )
    payload = make_payload(
        ID=_biased_choice(rng, ["590", 591, "", None, *map(str, range(570, 670))]),
        Date=str(occurred_at),
        Arrest=_biased_choice(rng, [False, True, "True", "yes", 1]),
        Domestic=rng.choice([True, False]),
        Extra=rng.choice([None, 1.5, [1], {"Date": "never"}]),
        **{
            MESSAGE_PROPERTIES[column]: value
            for column, value in _random_string_fields(rng).items()
        },
    )
    payload = _BAD_PAYLOADS[message_id] if message_id < len(_BAD_PAYLOADS) else payload
    return make_message(
        message_id,
        min(base_time + delay, _LAST_ARRIVAL),
        payload,
        key=_biased_choice(rng, ["001", "002", "", None]),
    )


def _random_messages(rng):
    originals = [_random_message(rng, i) for i in range(300)]
    retries = [
        make_message(
            300 + i,
            min(row["arrived_at"] + timedelta(days=10 * i), _LAST_ARRIVAL),
            row["payload"],
        )
        for i, row in enumerate(rng.sample(originals, 40))
    ]
    partitioned = [
        {
            **row,
            "topic_partition": rng.randrange(3),
            "partition_offset": 2**18 + rng.randrange(-90, 90),
        }
        for row in originals + retries
    ]
    delivered = partitioned + rng.choices(partitioned, k=40) + [partitioned[100]] * 30
    rng.shuffle(delivered)
    return delivered
