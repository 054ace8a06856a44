"""Small test tables covering edge cases and malformed rows. All names and corrupted lines are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_visit_line

MAX_ID = 2**63 - 1

_TITLES = [
    None,
    "",
    "the_of_AND",
    "?!...",
    "Two\nlines\r\nin_one",
    "\x01the\x02 \x01war\x02 \x03",
    "tab\tinside\t",
    'quote"d back\\slash car^et br]acket pi|pe',
    "Café Cafe\u0301 CAFÉ ЖУК",
    "\U0001f600 \uff5e no\u00a0break zero\u200bwidth en–dash sun\U0001f31eset",
    "war " * 300,
]

_LINKS = [
    None,
    "",
    " : :",
    "# source: targets",
    "1: 2 n/a",
    "1: 12.0",
    "1: 2\t3",
    "1: 2\n",
    "1: \t2",
    "1: - 3",
    "1: 4-5",
    "1: ١",
    f"1: {MAX_ID + 1}",
    f"{MAX_ID}: {-MAX_ID - 1} {MAX_ID - 1} 3",
    "::007 :+8  -0 ",
    "100:",
    "101: 101",
    "102: 103 103 104",
    "102: 103 103 104",
    *(f"{page}: 1 2 3 4 5" for page in range(110, 114)),
    "114: 1 2 3 4 5 6",
    "115: 1 2 3 4 6 7 8 9 10",
    "116: 1 2 3 4 6 7 8 9 11",
    "117: " + " ".join(map(str, range(40))),
    "118: " + " ".join(map(str, range(2, 40))),
]

_TIMES = [
    "03/07/2024 09:05:59 PM",
    "3/7/24 9:05",
    "3/7/2024",
    "2/30/2024 9:05",
    "13/1/2024 9:05",
    "0/0/2024 99:99",
    "3/7/2024 24:00",
    "3/7/2024 9:75",
    "3/10/2024 2:30",
    "3/ 7/20 24 9: 5",
    "1/1/1500 0:00",
    "n/a",
    " ",
    "",
]


def _format_time(timestamp: datetime) -> str:
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02}"


def _random_link_line(rng: random.Random) -> str:
    targets = [rng.choice([3, rng.randrange(45)]) for _ in range(rng.randrange(9))]
    return f"{rng.choice([5, *rng.sample(range(50), 2)])}: " + " ".join(
        map(str, targets)
    )


def _random_visit_line(rng: random.Random) -> str:
    start = datetime(2024, 5, 20) + timedelta(
        days=rng.randrange(60), hours=rng.randrange(8, 12)
    )
    last_names = [
        "VAN DYK",
        "VANDYK",
        " VANDIK",
        "VANDYKE",
        "Vandyk",
        "VÁNDYK",
        "V",
        "\U0001f600",
        "",
    ]
    name = (
        f"{rng.choice(last_names)},{rng.choice(['EVA', 'MAX'])},{rng.choice(['', 'A'])}"
    )
    return make_visit_line(
        rng.choice([name, name, "GUEST,UNNAMED,"]),
        rng.choice(
            [
                "OFFICE,TOURS",
                "OFFICE,TOURS",
                "KIM,LEE",
                "RAY,ANN",
                "DE VRIES,JO",
                "OZ,AL",
                ",",
            ]
        ),
        start=_format_time(start),
        end=_format_time(start + timedelta(hours=rng.choice([-1, 0, 1, 1, 2, 50]))),
        booked=_format_time(start - timedelta(hours=rng.randrange(-5, 500))),
        appointment=rng.choice(
            ["", "U0", "U0", "U1", f"U{rng.randrange(40)}", f"U{rng.randrange(9)}"]
        ),
        cancelled=rng.choice(["", "", "", "", " ", "C"]),
        building=rng.choice(["MAIN HALL", "ANNEX", ""]),
    )


def messy_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    vocabulary = ["War", "war", "Peace", "of", "The", "is", "Ring", "lord", "&"]
    titles = [
        "\ufeffmark",
        *_TITLES,
        *("_".join(rng.choices(vocabulary, k=4)) for _ in range(90)),
    ]
    recrawl_lines = [
        *_LINKS[:13],
        "102:",
        "900: 100",
        *(_random_link_line(rng) for _ in range(30)),
    ]
    recrawl_rows = [
        (
            line_number,
            rng.choice([None, datetime(2024, 10, 1), datetime(2024, 11, 1)]),
            line,
        )
        for line_number, line in enumerate(recrawl_lines)
    ]
    visits = [
        "\ufeff" + make_visit_line(),
        None,
        "",
        "A,B,C",
        ",,,,,,x,,,,,x",
        make_visit_line(issued=""),
        make_visit_line(issued=" "),
        make_visit_line('"DOE, JR",JOHN,A'),
        make_visit_line("TAB\tBED,NEW\nLINE,\r"),
        *(make_visit_line(start=start) for start in _TIMES),
        *[make_visit_line("COPY,CAT,")] * 40,
        *(_random_visit_line(rng) for _ in range(600)),
    ]
    counts = [
        "war\t3",
        "war\t3",
        "War\t+4",
        " war\t1",
        "\t7",
        f"big\t{2**40}",
        "less\t-2",
        "nil\t0",
    ]
    malformed_counts = [
        None,
        "",
        "war",
        "war\t",
        "war\t 1",
        "war\t1\n",
        "war\t1.5",
        "war\t1\t1",
        f"war\t{2**63}",
    ]
    return {
        "title_lines": list(enumerate(titles)),
        "documents": [
            (n, text, rng.choice(["en", "EN", None])) for n, text in enumerate(titles)
        ],
        "delimiter_lines": [("_ -–\\]^|",), ("",), (None,), ("..?\U0001f31e",)],
        "stop_words": [
            ("of",),
            ("of",),
            ("The",),
            ("is ",),
            ("",),
            (None,),
            ("&",),
            ("the",),
        ],
        "count_lines": [(line,) for line in counts + malformed_counts],
        "link_lines": list(
            enumerate([*_LINKS, *(_random_link_line(rng) for _ in range(70))])
        ),
        "recrawl_lines": recrawl_rows + recrawl_rows[::4],
        "league_lines": [
            (n,)
            for n in ("3", "003", "7", "+8", "100", "999", "#4", " 5", "6\n", "", None)
        ],
        "visit_lines": [
            (
                3 * n,
                rng.choice(["north", "south", None]),
                date(2024, 5, 1) + timedelta(n % 90),
                line,
            )
            for n, line in enumerate(visits)
        ],
    }
