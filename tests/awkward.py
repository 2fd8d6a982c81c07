"""Edge-case test tables. All rows, including the corrupted text, are synthetic."""

import random
from datetime import date

from tests.support import (
    LOOKUP_ROWS,
    STATE_FILE_HEADER,
    make_large_loan,
    make_loan,
    loan_line,
    make_line_rows,
)

BOM = "\N{BYTE ORDER MARK}"
JULY = date(2020, 7, 1)
AUGUST = date(2020, 8, 1)
SEPTEMBER = date(2020, 9, 1)

_CHOICES = {
    "city": [
        "ELM",
        "elm ",
        "ELMS",
        "  E LM",
        "ÉLM",
        "OAK  HILL",
        "Oak Hill",
        "",
        "N/A",
        "X" * 900,
    ],
    "state": ["AA", "AA", "AA", "BB", "BB", "CC", "DD", "TT", "aa", "AA ", "", "a/b=%"],
    "zip": ["00101", "00105", "00110", "101", "00101-1234"],
    "naics_code": ["311111", "332111", "722511", "722513"] * 4
    + ["722512", "722599", "729911", "999990", "551111", "7", "", " 722511"],
    "business_type": [f"Form {letter}" for letter in "ABCDEFGHIJKé😀"],
    "race_ethnicity": ["Unanswered", "unanswered", "Heritage A", ""],
    "gender": ["Unanswered", "Led by Women"],
    "veteran": ["Unanswered", "Served"],
    "non_profit": [None, None, "Y", "N", ""],
    "jobs_retained": [0, 1, 1, 2, 3, 5, 8, -3],
    "date_approved": [
        "04/15/2020",
        "04/19/2020",
        "04/20/2020",
        "02/29/2020",
        "01/01/1900",
    ]
    * 2
    + [
        "02/30/2020",
        "4/15/2020",
        "04/15/2020\n",
        "12/31/2099",
        "01/01/2100",
        "00/10/2020",
        "N/A",
    ],
    "lender": [
        "First Bank",
        "FIRST BANK",
        'Bank "B", Ltd.',
        "Crédit",
        "Ｚ Bank",
        "😀 Bank",
        "",
    ],
    "cd": ["AA-01", "AA-", "BB-02"],
}
_AMOUNTS = [
    21_500,
    21_500,
    "100.10",
    "300.30",
    5_000,
    "149999.99",
    0,
    -250,
    "0.01",
    72_000,
]


def build_edge_case_tables() -> dict[str, list]:
    """Generate all twelve tables deterministically."""
    rng = random.Random(7)

    def sample_fields() -> dict:
        return {
            name: None if rng.random() < 0.02 else rng.choice(values)
            for name, values in _CHOICES.items()
        }

    loans = [
        make_loan(rng.choice([*_AMOUNTS * 4, None]), **sample_fields())
        for _ in range(600)
    ]
    loans += [make_loan()] * 300
    loans += [
        make_loan(500, state="ZERO", lender="Plus"),
        make_loan(-500, state="ZERO", lender="Minus"),
        make_loan(7, state="ONE", naics_code="332112"),
        make_loan(1, state="WIDE", jobs_retained=2**31 - 1, city=None),
        make_loan(
            "9999999999999999.99", state="WIDE", jobs_retained=-(2**31), city=None
        ),
        *(make_loan(f"0.{cents:02d}", state="EDGE") for cents in range(0, 31, 3)),
        *(
            make_loan(state="TIE", lender=name, jobs_retained=n)
            for n, name in enumerate("BCA", 1)
        ),
        *(
            make_loan(state="QB", business_type=value)
            for value in ("Held Estate", "held estate", None)
        ),
        *(
            make_loan(state="QB", city=city)
            for city in ("", None, " A, B ", 'say "hi"', "a\nb", "\\")
        ),
        dict.fromkeys(make_loan()),
        dict.fromkeys(make_loan()),
    ]

    names = [
        "ACME",
        "acme ",
        "BOLT  CO",
        "Bolt Co",
        "CRÈME",
        "DYE",
        "EEL",
        "",
        "n/a",
        None,
    ]
    addresses = ["1 MAIN ST", " 1  main st", "2 SIDE RD", "3 LOW WAY", "", "N/A", None]
    bands = [
        "a $5M",
        "b $5M",
        "c $1M",
        "d $350k",
        "e $150k",
        "E $150k",
        "?",
        "e",
        "",
        None,
    ]
    large_loans = [
        make_large_loan(*map(rng.choice, (names, addresses, bands)), **sample_fields())
        for _ in range(200)
    ]
    for link in range(40):
        large_loans += [
            make_large_loan(f"N{(link + n) * 7 % 41}", f"{link} RD") for n in (0, 1)
        ]

    reissues = []
    releases = [
        ("AA", JULY),
        ("AA", SEPTEMBER),
        ("BB", AUGUST),
        (None, JULY),
        (None, AUGUST),
    ]
    for state, release_date in [*releases, ("", AUGUST), ("a/b=%", JULY)]:
        for row in loans:
            if row["state"] == state and rng.random() < 0.9:
                correction = {"jobs_retained": 9} if rng.random() < 0.1 else {}
                reissues.append({"released_on": release_date, **row, **correction})
    reissues += [
        {"released_on": AUGUST, **make_loan(state="NEW")},
        {"released_on": AUGUST, **make_loan(None, state="ONE", jobs_retained=None)},
    ]

    return {
        "loans": loans,
        "large_loans": large_loans,
        "loan_reissues": reissues,
        "loan_lines": _loan_lines(),
        "lookup_lines": _lookup_lines(),
        "sector_codes": [*LOOKUP_ROWS["sector_codes"], ("81", "Unused")],
        "group_codes": [
            *LOOKUP_ROWS["group_codes"],
            ("5511", "Orphans"),
            ("3322", "Forges"),
        ],
        "industry_codes": [
            *LOOKUP_ROWS["industry_codes"],
            ("722513", "Pet Feed"),
            ("332112", "Anvils"),
            ("551111", "Holding"),
            ("729999", "No Group"),
        ],
        "state_counts": [
            ("AA", 10),
            ("BB", 400),
            ("CC", 0),
            ("ZERO", 3),
            ("ONE", 9),
            ("NIL", -1),
        ],
        "sector_counts": [("Making", 8), ("Food", 6000), ("Uncoded", 2)],
        "group_counts": [("Feed", 0), ("Forges", 8), ("Orphans", 1)],
        "industry_counts": [
            ("Pet Feed", None),
            ("iron forges", 3),
            ("Diners", 6),
            ("Anvils", 2),
        ],
    }


def _loan_lines() -> list[tuple]:
    amounts = [
        "",
        '""',
        '"12.5"',
        "-0.5",
        "1.",
        ".5",
        "1.234",
        "+1",
        " 1",
        "1e3",
        '"$12,400"',
        "١",
    ]
    jobs = [
        "",
        "007",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "2.5",
        "ten",
        "1 ",
    ]
    cities = [
        '"A, B"',
        '"say ""hi"""',
        '""""',
        '"open',
        'mid"dle',
        '"a"b',
        ' "a"',
        "a\rb",
        "#\\",
    ]
    edge_case_lines = [
        *(loan_line(amount) for amount in [*amounts, "9" * 16, "9" * 17]),
        *(loan_line(jobs_retained=number) for number in [*jobs, "0" * 30 + "1"]),
        *(loan_line(city=city) for city in [*cities, '"' + 'x""' * 20_000 + '"']),
        *(loan_line(city=city) for city in ('"\0"', "a\uffffb", BOM)),
        *(loan_line(state=state) for state in ("", "aa", "AA ", "a/b=%", "É" * 300)),
        *(loan_line() + suffix for suffix in (",", "\r", "\r\r", STATE_FILE_HEADER)),
        *(BOM + loan_line(), BOM + BOM + loan_line(), loan_line()[:30], "," * 13),
        *("", "\r", BOM, " ", STATE_FILE_HEADER, "LoanAmount,"),
    ]
    large_header = (
        "LoanRange,BusinessName,Address," + STATE_FILE_HEADER.partition(",")[2]
    )
    large_prefixes = ('a $5M,"ACME, INC.",1 ST', "?,B,", ",,", '"",C,2 ST', "too,few")
    rows = make_line_rows(
        {
            "small/AA-001.csv": [BOM + STATE_FILE_HEADER + "\r", *edge_case_lines],
            "small/BB-001.csv": [
                STATE_FILE_HEADER,
                *[loan_line("80.25", state="BB")] * 3,
            ],
            "small/CC-001.csv": [STATE_FILE_HEADER],
            "large/all-001.csv": [
                large_header,
                *map(loan_line, large_prefixes),
                large_header,
                "",
            ],
            "notes/types.csv": [
                "a,b,c,d,e",
                "1,2147483648,1,1,",
                f"-2,3,{'9' * 20},x,",
                '"3",,2.5,,',
            ],
            "notes/single.csv": ["only", "1", "", "only", "1,2"],
        }
    )
    return [*rows, ("small/headless.csv", 2, loan_line())]


def _lookup_lines() -> list[tuple]:
    return make_line_rows(
        {
            "sector_codes.csv": [
                "31,Header\r",
                "31,Making\r",
                '72,"Food, Drink"\r',
                "72,",
                "09,A",
            ],
            "industry_codes.csv": [
                "h",
                "722512,Named",
                "1,First",
                "1,Last",
                ",None",
                '"",x',
                "2",
            ],
            "state_counts.csv": [
                "h,h",
                "AA,010",
                "BB,n/a",
                'CC,"1,250"',
                'DD,"7"',
                "EE,-1",
                "FF,",
            ],
            "industry_counts.csv": [
                "h,h",
                "Pet Feed,4",
                f"A,{'9' * 18}",
                f"B,{'9' * 19}",
                "C,1,2",
            ],
            f"../{'é' * 200}_counts.csv": ["h,h", "", BOM + "k,1"],
        }
    )
