"""A small synthetic banking dataset that exercises edge cases.

One account and one transaction ID each cover about a third of the ledger, to simulate skew.
Timestamps cluster on whole hours around a daylight-saving gap, so ties and exact window boundaries
are common, and amounts cluster around the thresholds. The CSV data includes malformed lines.
"""

import random
from datetime import date, datetime, timedelta

from tallyward import schemas
from tests.helpers import write_tables

NAN, INFINITY = float("nan"), float("inf")
ACCOUNT_IDS = [
    "",
    "a01",
    "A01 ",
    "Ä",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
ACCOUNT_IDS += [f"A{n:02}" for n in range(54)]
HOT_ACCOUNT_ID = "A07"
TEXTS = [None, "", " ", "Acme", " ACME  ", "acmé", "#1", "NA"]
TEXTS += ['a "b", c', "back\\", "x\ny", "x\r\ny"]
COUNTRIES = [None, "US", "US", "US", "GB", "GB", "NA", "IR", "ir", "SY", ""]
AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -5.0,
    -0.0,
    0.0,
    0.005,
    0.01,
    1.015,
    24.99,
    25.0,
]
AMOUNTS += [2500.0, 3333.34, 5000.0, 9999.99, 9999.995, 10000.0, 123456789.125]
BASE_DATES = [datetime(2025, 3, 8), datetime(2025, 6, 29), datetime(1969, 12, 30)]


def write(output_dir, seed=1):
    """Write all source tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    tables = {
        "accounts": [
            {"account_id": account_id, **_random_account_attributes(rng)}
            for account_id in ACCOUNT_IDS
        ],
        "ledger": _make_ledger(rng),
        "fx_rates": _make_fx_rates(),
        "fx_quotes": _with_duplicates(
            rng, [_make_fx_quote(rng, n) for n in range(150)]
        ),
        "account_updates": _with_duplicates(
            rng, [_make_account_update(rng, n) for n in range(400)]
        ),
        "legacy_accounts": [_make_legacy_record(rng, n) for n in range(90)],
        "account_links": _with_duplicates(rng, _make_account_links(rng)),
        "account_reviews": [_make_review(rng, n) for n in range(120)],
        **_make_csv_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_account_id(rng, *unknown_ids):
    return (
        HOT_ACCOUNT_ID
        if rng.random() < 1 / 3
        else rng.choice([*ACCOUNT_IDS[:-5], *unknown_ids])
    )


def _random_timestamp(rng):
    hours = rng.randrange(72) if rng.random() < 0.8 else rng.randrange(5000)
    return rng.choice(BASE_DATES) + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_account_attributes(
    rng, ratings=("LOW", "LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH")
):
    return {
        "client_name": rng.choice(TEXTS),
        "account_type": rng.choice([None, "RETAIL", "RETAIL"]),
        "jurisdiction": rng.choice(COUNTRIES),
        "risk_rating": rng.choice(ratings),
        "onboarding_date": rng.choice([None, date(2020, 2, 29)]),
        "kyc_status": rng.choice(
            [None, "", "verified", "VERIFIED", *schemas.KYC_STATUSES]
        ),
    }


def _make_ledger(rng):
    rows = []
    for n in range(3000):
        event_time = _random_timestamp(rng)
        row = {
            "account_id": _random_account_id(rng, None, "NEW1", "NEW2"),
            "txn_time": None if rng.random() < 0.05 else event_time,
            "amount": (
                rng.choice(AMOUNTS)
                if rng.random() < 0.5
                else rng.randrange(900_000) / 100
            ),
            "currency": rng.choice(
                [*["USD"] * 9, "EUR", "ARS", "NAN", "NEG", "PLN", "usd", None]
            ),
            "transaction_type": rng.choice(
                [None, "wire", "WIRE", *["CASH_EQUIVALENT"] * 2]
            ),
            "counterparty_country": rng.choice(COUNTRIES),
            "received_at": event_time
            + timedelta(hours=rng.choice([-1, 0, 0, 24, 25, 72, 73, 900])),
            "memo": rng.choice(TEXTS),
        }
        if rows and rows[-1]["txn_time"] and rng.random() < 0.1:
            delay = timedelta(seconds=rng.choice([0, 120, 120.000001]))
            row = rows[-1] | {"txn_time": rows[-1]["txn_time"] + delay}
        candidate_ids = (
            ["T0"] * 7 + [f"T{n}"] * 11 + [f"T{rng.randrange(3000)}"] * 2 + [None]
        )
        rows.append(
            row
            | {"ledger_seq": 7 * n - 50, "transaction_id": rng.choice(candidate_ids)}
        )
    return rows


def _make_fx_rates():
    as_of_date = date(2025, 6, 1)
    rates = [
        ("USD", 1.0, date(2030, 1, 1)),
        ("EUR", 1.27, as_of_date),
        ("ARS", None, as_of_date),
    ]
    rates += [("NAN", NAN, as_of_date), ("NEG", -0.5, None), ("OLD", 2.0, as_of_date)]
    return [dict(zip(schemas.FX_RATES.names, rate)) for rate in rates]


def _make_fx_quote(rng, quote_id):
    return {
        "quote_id": quote_id,
        "currency": rng.choice(["USD", "EUR", "EUR", "ARS", "NEG", "PLN"]),
        "usd_rate": rng.choice(
            [None, NAN, INFINITY, 0.0, -1.0, 0.8, 1.0, 1.0, 1.25, 1.2501]
        ),
        "as_of_date": date(2025, 3, 9)
        + timedelta(days=rng.choice([*range(9), 13, 18, 113])),
    }


def _make_account_update(rng, update_id):
    return {
        "update_id": update_id,
        "account_id": _random_account_id(rng, "NEW1", "NEW2", "NEW3"),
        "effective_at": _random_timestamp(rng),
        "is_deleted": rng.random() < 0.2,
        **_random_account_attributes(rng, ["LOW", "LOW", "LOW", "HIGH", "low", None]),
        **rng.choice([{}, {"jurisdiction": None, "kyc_status": None}]),
    }


def _make_legacy_record(rng, record_seq):
    record = _random_account_attributes(rng, ["LOW", "MED", None])
    account_id = _random_account_id(rng, None, None, None, "GONE")
    return record | {
        "record_seq": record_seq,
        "account_id": account_id,
        "domicile": record["jurisdiction"],
    }


def _make_account_links(rng):
    chain = list(zip(ACCOUNT_IDS[14:34], ACCOUNT_IDS[15:35]))
    cycles = [
        (ACCOUNT_IDS[34], ACCOUNT_IDS[30]),
        (ACCOUNT_IDS[4], ACCOUNT_IDS[5]),
        (ACCOUNT_IDS[5], ACCOUNT_IDS[4]),
        (ACCOUNT_IDS[3], ACCOUNT_IDS[3]),
    ]
    links = [(*edge, "OWNED_BY") for edge in chain + cycles]
    for _ in range(25):
        target_id = rng.choice(
            [
                HOT_ACCOUNT_ID,
                HOT_ACCOUNT_ID,
                HOT_ACCOUNT_ID,
                None,
                "GONE",
                *ACCOUNT_IDS[40:46],
            ]
        )
        links.append(
            (
                rng.choice(ACCOUNT_IDS[:3] + ACCOUNT_IDS[36:]),
                target_id,
                rng.choice([None, "OWNED_BY"]),
            )
        )
    return [
        dict(zip(schemas.ACCOUNT_LINKS.names, (n, *link)))
        for n, link in enumerate(links)
    ]


def _make_review(rng, review_id):
    return {
        "review_id": review_id,
        "account_id": _random_account_id(rng, "GONE"),
        "reviewed_at": datetime(2026, 1, rng.randint(1, 2)),
        "escalated": rng.choice([None, True, False]),
    }


def _make_csv_tables(rng):
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.5",
        '"2025-03-09 03:00:00.123456"',
        "",
    ] * 4
    timestamps += [
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09",
        "0000-01-01 00:00:00",
    ]
    timestamps += [
        "2025-03-09 02:30:00.1234567",
        "2025-03-09 02:30:00Z",
        "2025-03-09 23:59:60",
    ]
    amounts = ["10", "-0", "007.50", '"12000.25"', "", '""'] * 4
    amounts += ['"1,250.00"', "1e3", "+1", ".5", "5.", " 5", "NaN", "٣"]
    notes = ["", "NA", " x ", '"a,""b"""', '""""', "back\\"] * 3 + [
        '"open',
        'a"b',
        '"a"b',
        "a,b",
    ]

    def make_lines(template):
        return [
            template.format(
                id=rng.choice([f"T{rng.randrange(900)}"] * 9 + [""]),
                account=rng.choice(["007", "7", '"08"', "", "9"]),
                time=rng.choice(timestamps),
                amount=rng.choice(amounts),
                currency=rng.choice(["USD", "USD", "EUR", "", "PLN"]),
                note=rng.choice(notes),
            )
            for _ in range(200)
        ]

    header = "transaction_id,account_id,timestamp,amount,currency,memo"
    default_template = "{id},{account},{time},{amount},{currency},{note}"
    ledger_files = {
        "usual": [header, *make_lines(default_template), "", header, " "],
        "reordered": [
            "\N{BYTE ORDER MARK}"
            '"currency",amount,counterparty_country,timestamp,account_id,transaction_id,amount',
            *make_lines("{currency},{amount},{note},{time},{account},{id},ignored"),
        ],
        "only header": [header],
        "wrong case": [header.title(), *make_lines(default_template)[:3]],
        "broken header": [header + ',"', *make_lines(default_template)[:3]],
        "empty header": ["", header, *make_lines(default_template)[:3]],
    }
    account_files = {
        "short": [
            "account_id,client_name,risk_rating,jurisdiction",
            "007,,HIGH,NA",
            ",n,LOW,IR",
        ],
        "long": [
            "desk,onboarding_date,jurisdiction,risk_rating,client_name,account_id,kyc_status",
            'd,2024-02-29,US,LOW,"x, ""y""",7,VERIFIED',
            "d,,US,MEDIUM, z ,08,",
            "d,2023-02-29,US,LOW,no such day,9,VERIFIED",
        ],
    }
    rate_files = {
        "rates": ["usd_rate,currency", "1,USD", ",EUR", "2.5,", '"0,26",PLN', "1"]
    }
    return {
        "ledger_csv": make_csv_line_rows(ledger_files),
        "accounts_csv": make_csv_line_rows(account_files),
        "fx_csv": make_csv_line_rows(rate_files),
    }


def make_csv_line_rows(lines_by_file):
    """Build ``schemas.CSV_LINES`` rows from a mapping of file names to their lines."""
    lines = [
        (name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    return [
        dict(zip(schemas.CSV_LINES.names, (n, *line))) for n, line in enumerate(lines)
    ]
