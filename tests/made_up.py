"""Small test tables of edge-case values. All rows, including the malformed text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from covercast.plans.tables import CSV_FIELDS, BENEFIT_LINE_SCHEMA, SCHEMAS

HEADER = ",".join(CSV_FIELDS)
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]

# U+FF5E sorts before the emoji in UTF-8 and after it in UTF-16. The accented strings are NFC and NFD lookalikes.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "  ",
        "\t",
        "\u00a0",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f9b7",
        "null",
        "#note",
        "${x}",
    ),
    *(
        'say "no"',
        '"',
        '""',
        "a,b",
        "two\nlines",
        "\n",
        "a\n\nb",
        "back\\slash",
        "ends\\",
        '\\"',
        "it's",
        HEADER,
    ),
    *(
        "12",
        "-3.50",
        "1e3",
        "12\n",
        " 7",
        "1234567890123456",
        "long, " * 3000,
        'nul,\0"',
    ),
]
OUTCOMES = [
    *["Covered"] * 12,
    *["Not Covered"] * 8,
    *(
        None,
        "",
        " ",
        "  ",
        "covered",
        "Covered ",
        "\tCOVERED\u00a0\r\n",
        "\u00a0",
        "Covered.",
        "\u2003covered",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "+7",
        "007",
        "-0",
        "2.5",
        "1e3",
        "-1.5E-2",
        "n/a",
        "1d",
        "1f",
        "0x10",
        "\u0661\u0662",
        "1,200",
        "-",
        "1_0",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483649",
        "9223372036854775807",
        "9223372036854775808",
    ),
]


def write_tables(folder: Path, **tables) -> str:
    """Write each table as a directory with one Parquet file. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_parquet_file(folder: Path, table_name: str, rows) -> None:
    """Append dict rows to a table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "benefits": [
            {"row_id": row_id, **_generate_benefit_row(rng)}
            for row_id in range(-20, 400)
        ],
        "benefit_csv": _generate_csv_records(rng),
        "benefit_feed": _generate_benefit_feed(rng),
        "score_log": _generate_score_log(rng),
    }


def _generate_benefit_row(rng: random.Random) -> dict:
    def sample_skewed(common, rare):
        return rng.choice(common if rng.random() < 0.97 else rare)

    return {
        "business_year": sample_skewed([2022, 2023, None, -1], range(1990, 2000)),
        "state_code": rng.choice(["QA", "QB", None, *EDGE_CASE_STRINGS]),
        "issuer_id": rng.choice(
            [77, rng.choice([None, 0, -5, 10**15]), rng.randrange(100, 160)]
        ),
        "source_name": sample_skewed(["CENTRAL", "PAPER", None], EDGE_CASE_STRINGS),
        "plan_id": rng.choice([None, "p1", "p2", "P2"]),
        "benefit_name": rng.choice(
            [
                "Dental",
                "x-DENTAL_1",
                "Accidental",
                "dentals",
                "\u00e9dental\n",
                "Eye",
                None,
            ]
        ),
        "copay": rng.choice([None, "25", "$35", *EDGE_CASE_STRINGS]),
        "coinsurance": rng.choice(
            [None, 0.0, -0.0, 0.25, -0.5, 1.0, *NON_FINITE_VALUES]
        ),
        "is_ehb": sample_skewed(["Yes", "No", None], ["yes", " ", "Y", "N"]),
        "is_covered": rng.choice(OUTCOMES),
        "quant_limit_on_svc": rng.choice(["Yes", None]),
        "limit_qty": rng.choice([None, 4]),
        "exclusions": rng.choice(
            [None, rng.choice(EDGE_CASE_STRINGS), *[f"clause {rng.randrange(900)}"] * 3]
        ),
        "ehb_var_reason": rng.choice([None, "", "Other", "\uff5e", "\U0001f9b7"]),
        "explanation": None,
    }


def _generate_csv_records(rng: random.Random) -> list[dict]:
    def format_field(value, quote_all: bool) -> str:
        text = (
            ""
            if value is None or (isinstance(value, float) and not math.isfinite(value))
            else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",\n')
            else text
        )

    def generate_record(file_id: int) -> str:
        row = {
            **_generate_benefit_row(rng),
            "explanation": rng.choice([None, *EDGE_CASE_STRINGS]),
        }
        if file_id > 0 and rng.random() < 0.4:
            row[rng.choice(["issuer_id", "coinsurance", "limit_qty"])] = rng.choice(
                EDGE_CASE_NUMBERS[:-1]
            )
        fields = [
            format_field(row[name], quote_all=file_id == 5)
            for name in BENEFIT_LINE_SCHEMA.names
        ]
        return ",".join(
            [*fields, "extra", "more"][
                : rng.choice([15] * 9 + [0, 1, 4, 10, 14, 16, 17])
            ]
        )

    # The first file has renamed columns, one file has only a header, and one has no header.
    headers = {
        -3: HEADER.replace("PlanId", '"Plan, ""Id"""').replace("Copay", "StateCode"),
        5: HEADER,
        6: HEADER,
    }
    rows = [
        {"file_id": file_id, "record_no": 0, "record_text": text}
        for file_id, text in headers.items()
    ]
    for file_id, num_records in {-3: 30, 5: 120, 9: 250}.items():
        texts = [
            *(generate_record(file_id) for _ in range(num_records)),
            *(['""', ",", HEADER, "#1,QA"] if file_id == 9 else []),
        ]
        rows += [
            {"file_id": file_id, "record_no": i, "record_text": text}
            for i, text in enumerate(texts, start=1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 9, 1) + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([0, -1, 13 * 3600e6])
    )


def _generate_benefit_feed(rng: random.Random) -> list[dict]:
    filings = [
        {
            "filing_id": filing_id,
            "row_id": rng.choice([7, rng.randrange(380, 420), rng.randrange(1000)]),
            "filed_at": rng.choice(
                [None, _generate_timestamp(rng), _generate_timestamp(rng)]
            ),
            **_generate_benefit_row(rng),
            "limit_qty": rng.choice([None, 4, 9]),
            "quant_limit_on_svc": rng.choice(["Yes"] * 9 + ["No", None]),
        }
        for filing_id in range(-5, 200)
    ]
    filings_with_duplicates = filings + rng.choices(filings, k=30) + [filings[11]] * 110
    rng.shuffle(filings_with_duplicates)
    return filings_with_duplicates


def _generate_score_log(rng: random.Random) -> list[dict]:
    def generate_score_row(model_name: str) -> dict:
        bin_edge = rng.randrange(101) / 100
        boundary_scores = [
            bin_edge,
            math.nextafter(bin_edge, 2),
            math.nextafter(bin_edge, -1),
        ]
        score = rng.choice(
            [
                rng.random(),
                0.5,
                *boundary_scores,
                rng.choice([None, 0.0, -0.0, 1.5, *NON_FINITE_VALUES]),
            ]
        )
        label = {"all_negative": 0, "all_positive": 1}.get(
            model_name, rng.choice([0, 1] * 6 + [None, 2])
        )
        prediction = rng.choice([0.0, 1.0] * 5 + [None, 0.5, math.nan])
        return {
            "case_id": rng.choice([1, rng.randrange(150), rng.randrange(150)]),
            "model_name": model_name,
            "scored_at": _generate_timestamp(rng),
            "issuer_id": rng.choice([None, 77, rng.randrange(30)]),
            "raw_score": rng.choice([rng.gauss(0, 1e6), 3.0, 3.0, None, math.inf]),
            "score": {"constant": 0.25, "fm": None}.get(model_name, score),
            "prediction": {"constant": 0.0, "gbt": None}.get(model_name, prediction),
            "true_label": label,
        }

    model_names = ["lr"] * 5 + [
        "LR",
        "dt",
        "fm",
        "gbt",
        "svm",
        "",
        "constant",
        "all_negative",
        "all_positive",
    ]
    rows = [
        generate_score_row(rng.choice([*model_names, "\uff5e", "\U0001f9b7"]))
        for _ in range(1500)
    ]
    return rows + rng.choices(rows, k=100)
