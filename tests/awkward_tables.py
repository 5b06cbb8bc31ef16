"""Small test tables of edge-case values. All data is synthetic, and much of it is intentionally malformed."""

import random
from datetime import date, datetime, timedelta

from tests.support import posting

HOT_DISTRIBUTOR_ID = 77

COUNTRIES = [
    None,
    "",
    "us",
    "US ",
    " US",
    "US,CA",
    "NA",
    "日本",
    'a"b',
    '"',
    "two\nlines",
    "c\r",
    "#1",
    "a\\",
    "～",
    "😀",
]
DISTRIBUTORS = [None, -5, 20, 100, 130, 165, 202, 203, 301, 305, 999, 2**63 - 1]
DATES = [
    *(
        None,
        "",
        " \t",
        "N/A",
        "2018-09-05",
        "9/5/18",
        "13/1/2018",
        "2/29/2018",
        "0/0/0000",
        "1/1/0000",
        "9/5/20181",
    ),
    *(
        "009/5/2018",
        "x9/5/2018",
        "９/５/２０１８",
        " 9/5/2018",
        "\n9/5/2018",
        "9/5/2018\n2",
        "9/5/2018T10:00",
    ),
    *(
        "1/1/0001",
        "10/10/1582",
        "2/29/1900",
        "2/29/2016",
        "12/30/2011",
        "12/31/9999",
        "12/31/2015",
        "12/31/2017",
    ),
    *(
        "6/30/2018 23:59:59",
        "7/1/2018",
        "8/31/2018",
        "9/30/2017",
        "9/30/2018",
        "10/1/2018",
        "10/31/2018",
        "11/1/2018",
    ),
]
AMOUNTS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,234.50",
        "(12.50)",
        "12.50 CR",
        "-",
        ".",
        "1e",
        "0x10",
        "1_000",
        "1d",
        "１２",
    ),
    *(
        "5.",
        ".5",
        "+5",
        " 5 ",
        "\t-5\n",
        "\x015",
        "-0.00",
        "0.125",
        "0.135",
        "2.675",
        "-0.001",
        "0.0000005",
        "1.5E+2",
    ),
    *(
        "1,234",
        "-0,140",
        "1.234,5",
        "1,234,567",
        "12,34.5",
        "(1,234.5)",
        "7 dr",
        "7-",
        "-7 CR",
        "(7",
        "1,2,3",
    ),
    *(
        "-1e-400",
        "0e50",
        "1e22",
        "9999999999999999999999.9999995",
        "8884917688675.945001",
        "-8884917688675.94",
    ),
]
RANGES = [
    *(
        None,
        "",
        ",",
        "2018Q3,",
        "\t2018M9 ,2018M09, 2018M09..2018M09",
        "2017M11-2018M01",
        "2017Q4-2018Q01",
    ),
    *(
        "2018Q1, 2018M01..2018M03, 2018M1-2018M3",
        "2016Q3..2017Q2, 2017Q1..2018Q4",
        "2018M13,2018M00,2018Q5, 2018Q2",
    ),
    *(
        "2018M06-2018M01",
        "2018M01-2018Q2",
        "2018m01",
        "2018M01to2018M03",
        "2018M01 - 2018M03",
        "2018Ｑ１",
        "2018Q1\n",
    ),
    *(
        "0000M01..9999M12",
        "0000Q4-0001Q1",
        "9999M11-9999M12",
        "2018M99-2018M01",
        "1582Q4",
    ),
]

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2018, 3, 11, 2, 30, 0, 999999)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "ledger": _ledger(rng),
        "ledger_corrections": _corrections(rng),
        "landing_files": _landing_files(rng),
        "range_requests": _requests(rng),
        "report_runs": _runs(),
        "distributors": _distributors(),
        "balance_types": [(1, "Trade"), (2, None), (250, "Unused")],
        "branch_files": _branch_files(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2016, 1, 1) + timedelta(
        days=rng.randrange(1049), hours=rng.choice([0, 6])
    )


def _random_ledger_values(rng: random.Random, reference_time: datetime) -> tuple:
    """Generate values for the five ledger columns, skewed so that a third of the rows share one account."""
    trx_date = reference_time - timedelta(
        days=rng.choice([-3, 0, 0, 0, 4, 5, 6, 30, 31, 200])
    )
    trx_dt = (
        rng.choice(DATES)
        if rng.random() < 0.2
        else f"{trx_date.month}/{trx_date.day}/{trx_date.year}"
    )
    amount = (
        rng.choice(AMOUNTS)
        if rng.random() < 0.15
        else rng.choice(["5", "-5.0", "12.345", "-7.125", "0.005", "0"])
    )
    if rng.random() < 1 / 3:
        return trx_dt, "US", HOT_DISTRIBUTOR_ID, 1, amount
    country = rng.choice(COUNTRIES) if rng.random() < 0.3 else "US"
    return (
        trx_dt,
        country,
        rng.choice(DISTRIBUTORS),
        rng.choice([None, 1, 1, 2, 10]),
        amount,
    )


def _ledger(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        loaded_at = _random_timestamp(rng)
        trx_id = None if rng.random() < 0.1 else rng.randrange(2000)
        rows.append(
            (
                trx_id,
                *_random_ledger_values(rng, loaded_at),
                rng.choice([None, "", "order #12", "確認済み"]),
                loaded_at,
            )
        )
    rows += [(*row[:-1], _random_timestamp(rng)) for row in rng.sample(rows, 80)]
    rows += [
        posting(
            "8/8/2018",
            "2.50",
            trx_id=5000,
            dist_id=HOT_DISTRIBUTOR_ID,
            loaded_at=DST_GAP_TIMESTAMP,
        )
    ] * 120
    rows += [
        posting(
            "8/9/2018",
            "-2.5",
            trx_id=5001,
            dist_id=HOT_DISTRIBUTOR_ID,
            loaded_at=DST_GAP_TIMESTAMP,
        )
    ] * 70
    rows += [posting(trx_dt, loaded_at=datetime(2018, 10, 6)) for trx_dt in DATES]
    first_run_at = datetime(2018, 10, 1, 6)
    rows += [
        posting("9/5/2018", amount, dist_id=i, loaded_at=first_run_at)
        for i, amount in enumerate(AMOUNTS)
    ]
    rows += [
        posting("9/5/2018", country=country, dist_id=None, bal_type_id=None)
        for country in COUNTRIES
    ]
    rng.shuffle(rows)
    return rows


def _corrections(rng: random.Random) -> list[tuple]:
    rows = []
    for correction_id in rng.sample(range(-300, 300), 400):
        trx_id = rng.choice(
            [
                None,
                5000,
                9000,
                rng.randrange(60),
                rng.randrange(60),
                rng.randrange(2000),
            ]
        )
        operation = rng.choice(["U", "U", "U", "D", "D", "u", "X", None])
        corrected_at = datetime(2018, 1, rng.randint(1, 3))
        rows.append(
            (
                correction_id,
                trx_id,
                operation,
                *_random_ledger_values(rng, _random_timestamp(rng)),
                corrected_at,
            )
        )
    return rows + rng.sample(rows, 60)


def _landing_files(rng: random.Random) -> list[tuple]:
    header = "TRX_ID,TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,MEMO"
    lines = [
        "1,9/5/2018,US,007,1,10.005,plain",
        '2,"9/5/2018","US,CA","7","1"," -2.5 ","said ""no"", twice"',
        "3,12/31/2017 23:59,NA,122.0,,1e2",
        "4,1/1/2016,,T-122,10",
        '5,9/6/2018,"",20,2,"1,000.00",x,surplus,',
        '6,9/7/2018,日本,100,2,4,"cut off, in the memo',
        '7,9/7/2018,"cut off, in a key',
        "8,9/7/2018, US ,2147483648,9223372036854775808,NaN,",
        ",,,,,,",
        header,
        "9 rows exported",
    ]
    full_csv = "\n".join([header, *lines])
    data_files = {
        "plain.csv": full_csv + "\n",
        "sub folder/crlf (2).csv": "\ufeff" + full_csv.replace("\n", "\r\n\r\n") + "\r",
        "a/b/c/d/e/deep+%20.csv": "\n\r\n" + full_csv,
        "_hidden/.dotted.csv": full_csv,
        "glob[1]*?{a,b}.csv": full_csv,
        "time:12#1/ü.csv": full_csv + "\n",
        "folder.csv/inner.csv": 'bal_amt,"Dist_Id",DIST_ID,trx_dt,bal_type_id,trx_iso_cntry_cd\n5,+1,2,1/2/2018,-3,US',
        "counted.csv": "\n".join([header, *lines[:2], header, "", "2 rows exported"]),
        "cut off.csv": "\n".join([header, *lines[:2], "3,12/31/20"]),
        "short last line.csv": "\n".join([header, *lines[:4], ""]),
        ".csv": header,
        "header only.csv": header + "\r\n",
        "empty.csv": "",
        "also empty.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        "semicolons.csv": full_csv.replace(",", ";"),
        "no type.csv": "TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_AMT\n1/1/2018,US,1,2\n",
        "upper.CSV": full_csv,
        "notes.txt": full_csv,
    }
    files = {
        **data_files,
        **{f"{name}.done": rng.choice(["", "ok"]) for name in data_files},
    }
    files |= {
        "unmarked.csv": full_csv,
        "unmarked.done": "",
        "unmarked.csv.DONE": "",
        "unmarked.csv.done.done": "",
    }
    files |= {"orphan.csv.done": full_csv, "unmarked.csv.tmp": full_csv}
    timestamps = [
        datetime(2016, 5, 1),
        datetime(2017, 1, 1),
        datetime(2017, 12, 31, 23),
        datetime(2018, 11, 1),
    ]
    return [(name, rng.choice(timestamps), text) for name, text in files.items()]


def _branch_files(rng: random.Random) -> list[tuple]:
    header = 'TRX_DT,"TRX_ISO_CNTRY_CD",DIST_ID,BAL_TYPE_ID,BAL_AMT,MEMO'
    postings = [
        "9/5/2018,US,007,1,10.005,",
        '1/2/2017,"US,CA",7,,-2.5,"a ""b"""',
        "N/A,日本,,1,3",
        "1/2/2017,,,,x,",
    ]
    postings += [
        ",,,,,",
        header.lower(),
        " 1 rows exported",
        "0000000000001 rows exported",
        "1 rows exported,",
    ]

    def generate_export_lines() -> list[str]:
        lines = rng.choices(postings, k=rng.randrange(6))
        trailer = f"{abs(len(lines) + rng.choice([0, 0, 0, 1, -1])):0{rng.choice([1, 6, 12])}d} rows exported"
        lines += rng.choices(["", " \t", header], k=rng.randrange(3))
        return [*rng.sample(lines, len(lines)), trailer]

    def generate_file_content() -> str:
        lines = [
            header,
            *(
                line
                for _ in range(rng.randrange(4))
                for line in generate_export_lines()
            ),
            "",
        ]
        text = rng.choice(["", "﻿", " \n\n"]) + rng.choice(["\n", "\r\n"]).join(lines)
        return text[: len(text) - rng.choice([0, 0, 0, 1, 5, 20, 24, 30])]

    files = {f"branch {i % 3}/{i}.csv": generate_file_content() for i in range(60)}
    files |= {f"{name}.done": "" for name in list(files)[3:]}
    return [(name, datetime(2018, 1, 1), text) for name, text in files.items()]


def _requests(rng: random.Random) -> list[tuple]:
    requests = [
        (dist_id, text)
        for text in RANGES
        for dist_id in (
            HOT_DISTRIBUTOR_ID,
            HOT_DISTRIBUTOR_ID,
            1,
            rng.choice(DISTRIBUTORS),
        )
    ]
    return [
        (i, *request, DST_GAP_TIMESTAMP if i % 7 == 0 else _random_timestamp(rng))
        for i, request in enumerate(requests)
    ]


def _runs() -> list[tuple]:
    run_at = datetime(2018, 10, 1, 13, 4, 5, 7999)
    run_options = [
        ("in", "finance", "last", "month", None, None, run_at),
        ("in", "finance", "last", "month", None, None, run_at),
        ("in", "../outside", "LAST", "Quarter", None, "../..", run_at),
        ("in", "/absolute", "UpTo", "month", None, "", DST_GAP_TIMESTAMP),
        ("", "", "all", "quarter", None, "year end/50%", run_at),
        ("in", "early", "upto", "quarter", None, "_x", datetime(1999, 1, 1)),
        ("in", "early", "last", "month", None, "_x", datetime(1999, 1, 1)),
        (None, "audit", "soon", "month", None, None, run_at),
        ("in", None, "last", "month", None, None, run_at),
        *(
            ("in", "audit", mode, "month", None, None, run_at)
            for mode in (None, "", "last ")
        ),
        *(
            ("in", "audit", "last", freq, None, None, run_at)
            for freq in (None, "", "week")
        ),
        ("in", "audit", "ytd", None, "2018Q1", None, run_at),
        ("in", "audit", None, "monthly", "2018Q1", None, run_at),
        *(
            ("in", "audit", "all" if i % 2 else None, None, text, f"R{i}", run_at)
            for i, text in enumerate(RANGES)
        ),
    ]
    return [(run_id, *run) for run_id, run in enumerate(run_options)]


def _distributors() -> list[tuple]:
    parents = {
        HOT_DISTRIBUTOR_ID: None,
        20: HOT_DISTRIBUTOR_ID,
        100: 20,
        -5: 12345,
        2**63 - 1: -5,
        1: 1,
        2: 1,
    }
    parents |= {n: n - 1 for n in range(101, 170)}
    parents |= {201: 202, 202: 203, 203: 204, 204: 205, 205: 201, 3: 305, 301: 203}
    parents |= {n: n - 1 for n in range(302, 306)}
    home_countries = ["US", None, "JP"]
    return [
        (dist_id, parent, home_countries[dist_id % 3], date(2010, 1, 1))
        for dist_id, parent in parents.items()
    ]
