"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa

from lendscope.schema import (
    CHANGE_SCHEMA,
    LOAN_COLUMNS,
    LOAN_PURPOSES,
    LOAN_SCHEMA,
    NUMBER_COLUMNS,
    PAYMENT_FREQUENCIES,
)
from tests.support import Record, change, loan, parse_utc, write_parquet

TEXT = pa.string()
NUMBER = pa.float64()
WHOLE = pa.int64()
SCHEMAS = {
    "loans": LOAN_SCHEMA,
    "loan_updates": CHANGE_SCHEMA,
    "legacy_loans": pa.schema(
        {
            "loan_id": TEXT,
            "customer_id": TEXT,
            "loan_amount": NUMBER,
            "interest_rate": NUMBER,
            "start_date": TEXT,
            "end_date": TEXT,
            "credit_score": WHOLE,
            "debt_to_income_ratio": NUMBER,
        }
    ),
    "loan_csv_lines": pa.schema(
        {"file_name": TEXT, "line_no": WHOLE, "line_text": TEXT}
    ),
    "loan_outcomes": pa.schema(
        {"loan_id": TEXT, "observed_on": pa.date32(), "defaulted": pa.bool_()}
    ),
    "config_rules": pa.schema(
        {
            "rule_id": WHOLE,
            "rule_set": TEXT,
            "rule_kind": TEXT,
            "column_name": TEXT,
            "weight": NUMBER,
        }
    ),
    "events": pa.schema(
        {
            "event_id": WHOLE,
            "ts": pa.timestamp("us"),
            "user_id": WHOLE,
            "event_type": TEXT,
            "value": NUMBER,
        }
    ),
}

NON_ASCII_IDS = ["LOAN٣", "\uffee", "😀"]
NEARLY_STANDARD_IDS = ["CUST12345 ", "CUST1234567 ", "CUST12x456"]
EDGE_CASE_VALUES = {
    "loan_id": [
        "",
        " loan7 ",
        "0000000012",
        "LOAN0",
        "LOAN123456789",
        "LOAN00000003\n",
        *NON_ASCII_IDS,
        "UNKNOWN",
    ],
    "customer_id": [
        "",
        "cust5",
        " 42",
        "CUST",
        "CUST0000001",
        "LOAN000001",
        *NEARLY_STANDARD_IDS,
    ],
    "loan_amount": [
        0.0,
        -0.0,
        -250.5,
        0.004,
        2.675,
        2.665,
        1234.56785,
        3300.0,
        3700.0,
        2_500_000.0,
    ],
    "interest_rate": [0.0, -1.0, 0.995, 15.005, 49.9],
    "start_date": [
        date(1970, 1, 1),
        date(2023, 1, 31),
        date(2024, 2, 29),
        date(2023, 12, 31),
    ],
    "end_date": [date(2099, 12, 31), date(2023, 2, 28), date(2020, 1, 1)],
    "payment_frequency": ["", "weekly", " Monthly ", "QUARTERLY", "bıweekly"],
    "loan_purpose": [
        "",
        "null",
        "Home Improvement",
        "buſiness",
        "学費",
        ' a "b", \\c\r\nd ',
        "#1",
        "\n",
    ],
    "credit_score": [-1.0, 700.5, 701.5, 999.0],
    "debt_to_income_ratio": [-0.1, 0.0005, 0.0015, 3.8],
    "payment_history_score": [-0.4, 84.5, 255.0],
}
EDGE_CASE_CELLS = [
    "n/a",
    "1,250.00",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x10",
    "+5",
    "12.",
    ".5",
    " 1.5E3 ",
    " ",
    "-",
    "٣",
    'a"b',
]
EDGE_CASE_DATES = [
    "17/03/2024",
    "2024-02-30",
    "2024-03",
    " 2024-02-29 ",
    "0000-00-00",
    "2024-1-5",
    "2024-01-05T10:00",
    "",
]


def write_tables(output_dir: Path, tables: dict[str, list[Record]]) -> Path:
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return output_dir


def awkward_tables(seed: int = 7, n_loans: int = 700) -> dict[str, list[Record]]:
    """Generate dirty, skewed tables: one customer, one loan ID and one file each hold about a third of the rows."""
    rng = random.Random(seed)
    loans = [make_dirty_loan(rng, n_loans) for _ in range(n_loans)]
    loans += rng.choices(loans, k=n_loans // 10)
    loan_ids = sorted({row["loan_id"] for row in loans} - {None})
    return {
        "loans": loans,
        "loan_updates": _make_changes(rng, n_loans),
        "legacy_loans": [
            _to_legacy_record(rng, row)
            for row in loans[::3] + [make_dirty_loan(rng, 9_999) for _ in range(30)]
        ],
        "loan_csv_lines": _make_csv_lines(rng, n_loans),
        "loan_outcomes": [
            _make_outcome(
                loan_id, rng.choice([True, False, False, None]), days_ago=i * 3
            )
            for i, loan_id in enumerate(
                [*rng.sample(loan_ids, len(loan_ids) * 3 // 4), "NO SUCH LOAN"]
            )
        ],
        "config_rules": _make_config_rules(),
        "events": [
            {"event_id": i // 2, "user_id": i or None, "event_type": "", "value": value}
            for i, value in enumerate([math.nan, math.inf, None, 1e6, *range(40)])
        ],
    }


def uniform_tables() -> dict[str, list[Record]]:
    """Generate zero-variance tables with one all-null column, so that every statistic is degenerate."""
    constant_values = {
        "loan_amount": 0.7,
        "interest_rate": None,
        "debt_to_income_ratio": 0.1,
        "customer_id": "CUST000001",
    }
    loans = [loan(i, **constant_values) for i in range(613)]
    return {
        "loans": loans,
        "loan_updates": [
            change(i, "delete", "2025-01-31 23:59:59", i) for i in range(613)
        ],
        "legacy_loans": [{"loan_id": loans[0]["loan_id"]}],
        "loan_csv_lines": [
            {"file_name": "only_header.csv", "line_no": 1, "line_text": "loan_id"}
        ],
        "loan_outcomes": [
            _make_outcome(row["loan_id"], False, days_ago=365) for row in loans
        ],
        "config_rules": _make_config_rules(),
        "events": [{"event_id": 1, "value": 0.7}],
    }


def make_dirty_loan(rng: random.Random, n_ids: int) -> Record:
    start_date = date(2022, 11, 1) + timedelta(
        rng.choice([rng.randrange(30), rng.randrange(550)])
    )
    row = loan(
        rng.choice([3, rng.randrange(n_ids), rng.randrange(n_ids)]),
        customer_id=f"CUST{rng.choice([1, rng.randrange(250), rng.randrange(250)]):06d}",
        loan_amount=rng.choice([3500.0, round(rng.lognormvariate(8.2, 0.8), 2)]),
        interest_rate=round(rng.gauss(5, 1.5), 2),
        start_date=start_date,
        end_date=start_date
        + timedelta(rng.choice([0, 1, 6, 7, 14, 29, 30, 31, 180, 365])),
        payment_frequency=rng.choice(PAYMENT_FREQUENCIES),
        loan_purpose=rng.choice(LOAN_PURPOSES),
        credit_score=rng.choice([700.0, float(rng.randrange(500, 851))]),
        debt_to_income_ratio=rng.choice([0.0, round(rng.random(), 3)]),
        payment_history_score=rng.choice([100.0, float(rng.randrange(40, 101))]),
    )
    for column in LOAN_COLUMNS:
        if rng.random() < 0.07:
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
        elif rng.random() < 0.04:
            row[column] = (
                rng.choice([None, math.nan, math.inf, -math.inf])
                if column in NUMBER_COLUMNS
                else None
            )
    return row


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue().replace("\r", " ").replace("\n", " ")


def _make_outcome(loan_id: str, defaulted: bool | None, days_ago: int) -> Record:
    return {
        "loan_id": loan_id,
        "observed_on": date(2024, 12, 31) - timedelta(days_ago),
        "defaulted": defaulted,
    }


def _make_changes(rng: random.Random, n_loans: int) -> list[Record]:
    changes = []
    for update_id in rng.sample(range(10 * n_loans), n_loans):
        row = make_dirty_loan(rng, n_loans // 4)
        change_type = rng.choice(
            ["insert", "insert", "update", "update", "update", "delete", "DELETE"]
        )
        offset = timedelta(
            minutes=5 * rng.randrange(80), days=rng.choice([0, 0, 9, 89])
        )
        changed_at = parse_utc("2025-01-31 20:00") + offset
        delay = timedelta(hours=rng.choice([0, 0, -30, 24, 24.001, 700]))
        timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
        payload = {"loan_id": row["loan_id"]} if change_type == "delete" else row
        changes.append(
            {
                "update_id": update_id,
                "change_type": change_type,
                **timestamps,
                **payload,
            }
        )
    return changes + rng.choices(changes, k=n_loans // 10)


def _to_legacy_record(rng: random.Random, row: Record) -> Record:
    score = row["credit_score"]
    dates = {
        column: (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.1
            else row[column] and str(row[column])
        )
        for column in ("start_date", "end_date")
    }
    return (
        row
        | dates
        | {
            "credit_score": (
                int(score) if score is not None and math.isfinite(score) else None
            )
        }
    )


def _make_csv_lines(rng: random.Random, n_loans: int) -> list[Record]:
    layouts = {
        "big.csv": (list(LOAN_COLUMNS), 200),
        "a b+c%20[1],é=.csv": (
            [f" {name.upper()} " for name in reversed(LOAN_COLUMNS)],
            80,
        ),
        "_doubled/names.csv": (
            ["note", "loan_amount", "Loan_Amount", "", "loan_id", "end_date"],
            40,
        ),
        "unknown_columns.csv": (["a", "b"], 3),
        "blank_header.csv": ([], 2),
        "only_header.csv": (list(LOAN_COLUMNS), 0),
    }
    lines = []
    for file_name, (header, n_records) in layouts.items():
        line_texts = [
            format_csv_line(header, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        ]
        for _ in range(n_records):
            row = make_dirty_loan(rng, 2 * n_loans)
            fields = [
                row.get(name.strip().lower(), 7) for name in header or LOAN_COLUMNS
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(
                    EDGE_CASE_CELLS + EDGE_CASE_DATES
                )
            fields = rng.choices(
                [fields, fields[:-2], [*fields, "surplus"]], [18, 1, 1]
            )[0]
            line_texts.append(
                format_csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
            )
            if rng.random() < 0.08:
                line_texts.append(
                    rng.choice(["", "   ", ",,", '""', line_texts[0], line_texts[-1]])
                )
        line_no = rng.choice([0, 40])
        for line_text in line_texts:
            line_no += rng.choice([1, 1, 1, 3])
            lines.append(
                {"file_name": file_name, "line_no": line_no, "line_text": line_text}
            )
    resent_lines = [
        line for line in lines if line["file_name"] == "unknown_columns.csv"
    ]
    lines += [
        line | {"file_name": file_name}
        for file_name in ("resent.csv", "sent_again.csv")
        for line in resent_lines
    ]
    lines += [line | {"file_name": "resent_in_part.csv"} for line in resent_lines[:-1]]
    rng.shuffle(lines)
    return lines


def _make_config_rules() -> list[Record]:
    entries = [
        ("twice", "required_fields", "loan_id", None),
        ("twice", "required_fields", "loan_id", None),
        ("twice", "risk_weights", "loan_amount", 0.01),
        ("twice", "risk_weights", "interest_rate", 2.5),
        ("twice", "risk_weights", "loan_amount", -0.002),
        ("absent", "required_fields", "LOAN_ID", None),
        ("absent", "risk_weights", "loan_amount", 1.0),
        ("absent", "risk_weights", "risk_score", 1.0),
        ("text", "numerical_fields", "loan_purpose", None),
        ("text", "numerical_fields", "payment_history_score", None),
        ("text", "risk_weights", "loan_purpose", 1.0),
        ("weightless", "risk_weights", "loan_amount", None),
        ("other", "colours", "loan_amount", None),
    ]
    columns = SCHEMAS["config_rules"].names
    return [
        dict(zip(columns, (-i, *entry), strict=True)) for i, entry in enumerate(entries)
    ]
