"""Synthetic test data: small feeds with a high rate of nearly every kind of data quality issue."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carestrata.feeds import FEEDS, Feed

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    **{
        f"raw_{feed.name}": pa.schema(
            {
                name: pa.string()
                for name in [
                    *feed.sources,
                    "rescued_data",
                    "source_data",
                    "source_code",
                ]
            }
            | {"load_timestamp": UTC_TIMESTAMP_TYPE}
        )
        for feed in FEEDS
    },
    "landing_files": pa.schema(
        {
            "file_name": pa.string(),
            "feed": pa.string(),
            "arrived_at": UTC_TIMESTAMP_TYPE,
            "content": pa.string(),
        }
    ),
    "hospital_payments": pa.schema(
        {
            "payment_id": pa.int64(),
            "facility_id": pa.string(),
            "performance_year": pa.int32(),
            "condition_code": pa.string(),
            "stays": pa.int32(),
            "dual_stays": pa.int32(),
            "payment_cents": pa.int64(),
            "reported_at": UTC_TIMESTAMP_TYPE,
        }
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderstatus": pa.string(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
            "o_orderpriority": pa.string(),
        }
    ),
}

BAD_TEXT = [
    None,
    "",
    " ",
    "NA",
    "N/A",
    "n/a",
    " N/A",
    "N",
    "n",
    "*",
    "NULL",
    "null",
    "Too Few to Report",
    "a|b",
    "É 😀",
]
BAD_NUMBERS = [
    "1,234",
    "12.0",
    "15%",
    "NaN",
    "nan",
    "-NaN",
    "inf",
    "-Infinity",
    "-7",
    "0",
    "-0",
    "+3",
    " 8\t",
]
BAD_NUMBERS += ["5d", "0x1p3", "1", "1.00000001", "1e1", ".5", "2.", "٣", "\xa04"]
BAD_DATES = ["2020-06-30", "6/30/2020", "02/30/2020", " 06/30/2020", "06/30/2020\n"]
BAD_DATES += ["00000101", "+12020/06/30", "15000101"]
FACILITY_NAME_VARIANTS = [
    "MT. KEL'S HEART-LUNG",
    "Mt.  Kel's Heart-Lung ",
    "MT KELS HEART-LUNG",
]
FACILITY_NAME_VARIANTS += ["CLÍNICA ÑANDÚ", "CLINICA ÑANDU", "A", "AB"]
FACILITY_NAME_VARIANTS += [
    'THE "OLD" WARD, INC',
    "THE OLD WARD, INC",
    "ST\xa0ORM",
    "ST ORM",
    "LONG " * 60,
    "LONG " * 59 + "LUNG",
]
RESCUED_DATA_SAMPLES = [
    '{"Peer Group": "2"}',
    '{"a": null, "a": 1, "b": {"c": []}}',
    "{}",
    "[1]",
    "null",
    "",
    "x,y,z",
    "{'a': 1}",
]
RESCUED_DATA_SAMPLES += [
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1},{"b": 2}',
    ' {"\\u00e9": 1} ',
]


def at(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def bronze(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Build a bronze DataFrame from partial rows. Omitted lineage columns get defaults; the rest are null."""
    default_lineage = {
        "source_data": "a.csv",
        "source_code": feed.name,
        "load_timestamp": at(2024),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [default_lineage | row for row in rows], SCHEMAS[f"raw_{feed.name}"]
        )
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate input tables containing dirty data.

    Low-cardinality keys force duplicates, and load timestamps on day and year boundaries expose time zone bugs.
    """
    rng = random.Random(seed)
    load_timestamps = [at(2017, 6, 30), at(2019, 12, 31, 23), at(2020), at(2020, 6, 30)]
    load_timestamps += [at(2021), at(2022), at(2023), at(2025, 3, 1, 2)]
    tables = {"landing_files": _files(rng), "orders": _generate_orders(rng)}
    for feed, row_count in zip(FEEDS, (2500, 160, 1200), strict=True):
        rows = [
            _generate_feed_row(rng, feed)
            | {
                "rescued_data": (
                    rng.choice(RESCUED_DATA_SAMPLES) if rng.random() < 0.06 else None
                ),
                "source_data": rng.choice(["a.csv", "B.csv", "é.csv", "NA"]),
                "source_code": feed.name,
                "load_timestamp": rng.choice(load_timestamps),
            }
            for _ in range(row_count)
        ]
        tables[f"raw_{feed.name}"] = rows + rng.sample(rows, row_count // 20)
    return tables | {"hospital_payments": _generate_payments(rng)}


def _generate_feed_row(chance: random.Random, feed: Feed) -> dict:
    base_values = {
        "readmission": _generate_readmission_row,
        "provider": _generate_provider_row,
        "medicare": _generate_medicare_row,
    }[feed.name](chance)
    row = {}
    for field, value in zip(feed.fields, base_values, strict=True):
        bad_values_by_type = {
            "string": [f" {value}", str(value).lower()] * 4,
            "date": BAD_DATES * 2,
        }
        bad_values = BAD_TEXT + bad_values_by_type.get(field.dtype, BAD_NUMBERS)
        if field.dtype in ("int", "bigint"):
            bad_values += ["99999999999", "9" * 20]
        row[field.source] = (
            chance.choice(bad_values) if chance.random() < 0.08 else str(value)
        )
    return row


def _format_date_randomly(
    chance: random.Random, year: int, month: int, day: int
) -> str:
    return at(year, month, day).strftime(
        chance.choice(["%m/%d/%Y"] * 6 + ["%Y/%m/%d", "%Y%m%d"])
    )


def _generate_readmission_row(chance: random.Random) -> list:
    facility_number = chance.randrange(40)
    year = chance.randrange(2017, 2025)
    expected_rate = round(chance.uniform(10, 20), 2)
    excess_ratio = round(chance.gauss(0.95 + facility_number % 4 * 0.05, 0.05), 2)
    condition_code = chance.choice(
        [
            "AMI",
            "COPD",
            "HF",
            "PN",
            "CABG",
            "THA/TKA",
            "HIP-KNEE",
            "SEPSIS",
            "HF-HRRP-V2",
        ]
    )
    return [
        chance.choice(FACILITY_NAME_VARIANTS),
        chance.choice([f"{facility_number:04d}F"] * 12 + [f"{facility_number}F"]),
        chance.choice(["QA", "QA", "ZA"]),
        f"READM-{chance.choice([30, 30, 90])}-{condition_code}-HRRP",
        chance.randrange(1, 300),
        chance.choice(["", "5"]),
        excess_ratio,
        round(excess_ratio * expected_rate, 4),
        expected_rate,
        chance.randrange(40),
        _format_date_randomly(chance, year - chance.choice([3] * 9 + [0]), 7, 1),
        _format_date_randomly(chance, year, 6, 30),
    ]


def _generate_provider_row(chance: random.Random) -> list:
    provider_number = chance.randrange(34)
    bed_count = chance.choice([[25, 99, 100, 299, 300][provider_number % 5]] * 4 + [50])
    return [
        f"{provider_number:04d}F",
        chance.choice(
            [FACILITY_NAME_VARIANTS[provider_number % len(FACILITY_NAME_VARIANTS)]] * 30
            + FACILITY_NAME_VARIANTS
        ),
        "SAN  JOSÉ-DEL o'MAR",
        ["QA", "ZA"][provider_number % 2],
        f"{provider_number % 4:05d}",
        f"{provider_number % 2 + 1:02d}",
        f"{provider_number % 22:05d}",
        "99907",
        chance.choice(
            [["R", "002"], ["U", "001"]][provider_number % 3 % 2] * 6 + ["R", "U"]
        ),
        chance.choice(["01"] * 5 + ["02"]),
        "01",
        "02",
        bed_count,
        bed_count + chance.choice([0, 0, -5, 5]),
        _format_date_randomly(chance, chance.randrange(1990, 2020), 3, 4),
        _format_date_randomly(chance, chance.randrange(1970, 2000), 5, 6),
        chance.choice(["00"] * 3 + ["01"]),
    ]


def _generate_medicare_row(chance: random.Random) -> list:
    county = chance.randrange(20)
    state = ["QA", "ZA"][county % 2]
    state_code = f"{county % 2 + 1:02d}"
    edge_case_names = [f"{state}-Kel-Dor", f"{state}-Twin", "Nowhere", f"{state}-Twin"]
    county_name = (
        edge_case_names[county]
        if county < len(edge_case_names)
        else f"{state}-C{county}"
    )
    geographies = [("County", county_name, f"{state_code}{county:05d}")] * 12
    geographies += [("State", state, state_code), ("National", "National", "")]
    dual_share = chance.choice([0.15, 0.25, round(chance.uniform(0.05, 0.5), 3)])
    female_share = round(chance.uniform(0.4, 0.6), 3)
    return [
        chance.randrange(2017, 2025),
        *chance.choice(geographies),
        chance.choice(["All", "All", "All", "<65", ">=65"]),
        chance.randrange(900, 9000),
        chance.randrange(100, 1000),
        dual_share,
        female_share,
        round(1 - female_share, 3),
        *(round(chance.random(), 1) for _ in range(4)),
        chance.randrange(200),
        round(chance.gauss(0.14 + dual_share / 10, 0.01), 3),
        round(chance.gauss(9000, 900), 2),
        round(chance.gauss(9000 + 4000 * dual_share, 900), -1),
        round(chance.gauss(600, 50), 1),
    ]


def _files(chance: random.Random) -> list[dict]:
    files = [
        {
            "file_name": "other.csv",
            "feed": "other",
            "arrived_at": at(2026),
            "content": "a\n1\n",
        }
    ]
    for feed in FEEDS:
        source_columns = feed.sources
        headers = {
            "plain.csv": source_columns,
            "_starts with underscore + 100%.csv": [
                name.upper().replace("_", " ") for name in source_columns
            ],
            ".dot[1]*{a}:é.csv": chance.sample(source_columns, len(source_columns)),
            "../up/wider=1.csv": [
                source_columns[0],
                "Peer Group",
                *source_columns[1:],
                'Note, "x"',
            ],
            "narrower.csv.gz": [f" {name} (*)" for name in source_columns[:-2]],
            "twice.csv": [*source_columns, "x", source_columns[0].upper(), "X"],
            "unnamed.csv": [*source_columns, "%"],
        }
        contents = {
            file_name: _generate_csv(chance, feed, header)
            for file_name, header in headers.items()
        }
        contents |= {"copy.csv": contents["plain.csv"], "empty.csv": ""}
        contents |= {"blank.csv": "﻿ \r\n\t\n", "header.csv": ",".join(source_columns)}
        files += [
            {
                "file_name": file_name.replace(".csv", f"-{feed.name}.csv"),
                "feed": feed.name,
                "content": content,
            }
            | {
                "arrived_at": chance.choice(
                    [at(2026, 3, 31, 23), at(2026, 4, 1), at(2026, 5, 1)]
                )
            }
            for file_name, content in contents.items()
        ]
    return files


def _generate_csv(chance: random.Random, feed: Feed, header: list[str]) -> str:
    buffer = io.StringIO()
    buffer.write(chance.choice(["", "\ufeff", "\ufeff\r\n \n"]))
    line_ending = chance.choice(["\n", "\r\n"])
    quoting = chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(30):
        row = {
            name: (value or "").replace("\n", "")
            for name, value in _generate_feed_row(chance, feed).items()
        }
        record = [
            row.get(
                name.strip(" (*)").lower().replace(" ", "_"), chance.choice(["", "7"])
            )
            for name in header
        ]
        writer.writerow(
            chance.choice(
                [record] * 10 + [record[:-3], [*record, ""], [*record, "extra"], header]
            )
        )
        buffer.write(chance.choice([""] * 8 + ["\n", " \t\r\n"]))
    return buffer.getvalue().removesuffix(chance.choice(["", "\r\n"]))


def _generate_payments(chance: random.Random) -> list[dict]:
    return [
        {
            "payment_id": payment_id,
            "facility_id": chance.choice(
                [None, "", *[f"{chance.randrange(45):04d}F"] * 20]
            ),
            "performance_year": chance.choice([None, *range(2016, 2025)]),
            "condition_code": chance.choice(
                [None, "hf", "AMI", "HF", "PN", "THA/TKA", "HIP-KNEE", "OTHER"]
            ),
            "stays": chance.choice([None, 0, -3, 10, 40, 300]),
            "dual_stays": chance.choice([None, 0, -1, 10, 50]),
            "payment_cents": chance.choice(
                [None, 0, -500, *chance.sample(range(10**9), 5)]
            ),
            "reported_at": at(chance.choice([2020, 2025])),
        }
        for payment_id in chance.sample(range(10_000), 3000)
    ]


def _generate_orders(chance: random.Random) -> list[dict]:
    return [
        {
            "o_orderkey": order_key,
            "o_custkey": chance.choice([None, -1, 1, 2, 3]),
            "o_orderstatus": chance.choice([None, "", "N/A", "n/a", "O", "o", " F"]),
            "o_totalprice": chance.choice([None, 0.5, float("nan")]),
            "o_orderdate": chance.choice(
                [None, datetime(1995, 1, 1), datetime(1996, 1, 1)]
            ),
            "o_orderpriority": chance.choice(
                [None, "4-NOT SPECIFIED", "4-not specified", "1-Urgent "]
            ),
        }
        for order_key in range(80)
    ]
