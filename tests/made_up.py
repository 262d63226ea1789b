"""Small synthetic tables for the tests. All names, ids and amounts are fictitious."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import (
    DATE_COLUMNS,
    EXPORT_FILE,
    ORDER_FEED,
    ORDER_LINES,
    REPAIRED_LINES,
    WAREHOUSE_TABLES,
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "export_file": EXPORT_FILE,
    "order_feed": ORDER_FEED,
    "repaired_lines": REPAIRED_LINES,
    **WAREHOUSE_TABLES,
}
DEFAULT_LOCATION = {
    "market": "North",
    "market2": "Zone A",
    "country": "Avalon",
    "state": "Lakeland",
    "region": "Coast",
    "city": "Port Ash",
}
DEFAULT_ATTRIBUTES = {
    "ship_mode": "Ground",
    "order_priority": "Routine",
    "customer_id": "C1",
    "customer_name": "Customer 1",
    "segment": "Trade",
    **DEFAULT_LOCATION,
    "product_id": "P1",
    "product_name": "Product 1",
    "category": "Tools",
    "sub_category": "Saws",
}
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_order_line(row_id: int, **overrides) -> dict:
    """Build a denormalized order line that is valid unless ``overrides`` make it invalid."""
    dates = {"order_date": "2024-03-01 00:00:00.000", "ship_date": "2024-03-04"}
    amounts = {
        "quantity": 1,
        "sales": 10.0,
        "discount": 0.1,
        "profit": 2.0,
        "shipping_cost": 1.0,
    }
    export_metadata = {"weeknum": 9, "fiscal_year": 2024, "record_count": 1}
    ids = {"row_id": row_id, "order_id": f"O{row_id}"}
    return {
        **ids,
        **dates,
        **DEFAULT_ATTRIBUTES,
        **amounts,
        **export_metadata,
        **overrides,
    }


def message(message_id: int, minute: int = 0, **overrides) -> dict:
    """Build a complete feed message sent ``minute`` minutes after noon."""
    header = {"message_id": message_id, "sent_at": NOON + timedelta(minutes=minute)}
    line = {"order_id": f"F{message_id}", "line_num": 1, "quantity": 1}
    dates = {"order_date": date(2024, 3, 1), "ship_date": date(2024, 3, 4)}
    return {
        **header,
        **line,
        **dates,
        **DEFAULT_ATTRIBUTES,
        **_default_amounts(),
        **overrides,
    }


def make_fact_line(fact_key: int, day: date = date(2023, 6, 1), **overrides) -> dict:
    """Build the fact row of a single-line order, referencing each dimension's first member."""
    ship_date = overrides.pop("ship_date", day + timedelta(days=2))
    keys = {"location_key": 1, "product_key": 1, "customer_key": 1}
    dates = {
        "order_date": day,
        "ship_date": ship_date,
        "delivery_time": (ship_date - day).days,
    }
    date_keys = {
        "order_date_key": _date_key(day),
        "ship_date_key": _date_key(ship_date),
    }
    line = {
        "fact_key": fact_key,
        "order_id": f"W{fact_key}",
        "line_num": 1,
        "quantity": 1,
    }
    return {
        **line,
        **keys,
        **dates,
        **date_keys,
        **_default_amounts(),
        "ship_mode": "Ground",
        **overrides,
    }


def location(key: int, **overrides) -> dict:
    return {"location_key": key, **DEFAULT_LOCATION, "city": f"City {key}", **overrides}


def product(key: int, **overrides) -> dict:
    names = {"product_id": f"P{key}", "product_name": f"Product {key}"}
    return {
        "product_key": key,
        **names,
        "category": "Tools",
        "sub_category": "Saws",
        **overrides,
    }


def customer(key: int, **overrides) -> dict:
    return {
        "customer_key": key,
        "customer_id": f"C{key}",
        "customer_name": f"Customer {key}",
        **overrides,
    }


def make_date_row(day: date) -> dict:
    return {
        "date_key": _date_key(day),
        "full_date": day,
        "year": day.year,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "month_name": f"{day:%B}".lower().ljust(9),
        "day_name": f"{day:%A}".lower().ljust(9),
        "day_of_week": day.isoweekday() % 7,
        "is_weekend": day.isoweekday() > 5,
    }


def to_csv_record(line: Mapping) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        line[name] for name in ORDER_LINES.names
    )
    return buffer.getvalue()


def make_export_lines(
    records: Sequence[str], file_name: str = "export.csv"
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_text": record}
        for line_no, record in enumerate(records, 1)
    ]


def write_file(base_dir: Path, name: str, rows: Sequence[Mapping], part: int) -> None:
    """Add one Parquet part file to a table. Decimal amounts may be strings or integers."""
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(row[name])
                for name in decimal_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    table_dir = Path(base_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema), table_dir / f"part-{part:03d}.parquet"
    )


def write_tables(base_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all nine tables in row order, up to three files each. Omitted tables are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        rows_per_file = max(-(-len(rows) // 3), 1)
        for part, start in enumerate(range(0, max(len(rows), 1), rows_per_file)):
            write_file(base_dir, name, rows[start : start + rows_per_file], part)
    return str(base_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all nine tables with nulls, ties, duplicates, orphans and skewed keys.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    lines = _make_edge_case_lines(rng, 500)
    days = (date(2021, 1, 20) + timedelta(days=offset) for offset in range(1130))
    return {
        "order_lines": lines,
        "export_file": _make_edge_case_export(rng),
        "order_feed": _make_edge_case_feed(rng),
        "wh_fact": _make_edge_case_fact(rng),
        "wh_location": [location(3 * key, **_make_location(key)) for key in range(9)],
        "wh_product": [
            product(2 * key, **_make_product(key), segment=None if key else "Old")
            for key in range(14)
        ],
        "wh_customer": [customer(key - 2, **_make_customer(key)) for key in range(33)],
        "wh_date": [make_date_row(day) for day in days if day.day != 13],
        "repaired_lines": _make_edge_case_repairs(rng),
    }


# Strings differing only in case, whitespace or Unicode form, plus two that UTF-16 would missort.
_EDGE_TEXTS = (
    "alpha",
    "Alpha",
    " alpha",
    "alpha ",
    "",
    "café",
    "café",
    "～",
    "\U0001f600",
)
_BAD_DATES = (
    "2025-02-30",
    "31/12/2024",
    "2024-7-4",
    "",
    "0000-01-01",
    " 2024-03-01",
    "٢024-03-01",
)
_EDGE_DOUBLES = (
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    0.0,
    1.005,
    -2.675,
    0.00005,
    1e-7,
)
_EDGE_AMOUNTS = {
    "sales": (1e14, 99999999999999.98, -1e30),
    "discount": (99.995, 99.994, -99.995),
    "profit": (99999999.995, 99999999.994, -123456789.0),
    "shipping_cost": (1e14, 12.34565),
}


def _default_amounts() -> dict:
    return {"sales": "10", "discount": "0.1", "profit": "2", "shipping_cost": "1"}


def _date_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def _random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _make_location(key: int) -> dict:
    return {
        "market": ("North", "north", "South")[key % 3],
        "market2": None if key == 4 else "Zone A",
        "country": _EDGE_TEXTS[key % 7],
        "state": "Lakeland",
        "region": None if key == 5 else ("Coast", "Hills")[key % 2],
        "city": f"City, {key}",
    }


def _make_product(key: int) -> dict:
    return {
        "product_id": f"P{key}",
        "product_name": f'Saw {key % 11}" long',
        "category": (None, "Tools", "Tools", "Garden")[key % 4],
        "sub_category": ("Saws", "saws", "Pots", "Hoses", None)[key % 5],
    }


def _make_customer(key: int) -> dict:
    return {
        "customer_id": f"{_EDGE_TEXTS[key % 9]}{key // 9}",
        "customer_name": None if key % 8 == 7 else f"Customer {key % 20}",
    }


def _random_attributes(rng: random.Random) -> dict:
    values = {
        **DEFAULT_ATTRIBUTES,
        **_make_location(_random_skewed_key(rng, 12)),
        **_make_product(_random_skewed_key(rng, 18)),
        **_make_customer(_random_skewed_key(rng, 40)),
        "ship_mode": rng.choice(_EDGE_TEXTS[:4]),
        "segment": rng.choice(("Trade", "Home")),
    }
    for name in ("region", "customer_name", "category"):
        if rng.random() < 0.01:
            values[name] = rng.choice(_EDGE_TEXTS)
    if values["product_id"] in ("P3", "P17"):
        values["product_name"] = None
    return {
        name: None if rng.random() < 0.015 else value for name, value in values.items()
    }


def _make_edge_case_lines(rng: random.Random, count: int) -> list[dict]:
    lines = []
    for row_id in range(count):
        order_date = date(2024, 2, 10) + timedelta(days=rng.randrange(40))
        ship_date = order_date + timedelta(days=rng.choice((-60, -1, 0, 2, 2, 2, 5)))
        values = {
            "order_id": f"W{_random_skewed_key(rng, 150)}",
            "order_date": f"{order_date}{rng.choice(('', ' 23:59:59', 'T00:00Z'))}",
            "ship_date": str(ship_date),
            "quantity": rng.choice((-2, 0, 1, 1, 2, 3, 40)),
            "sales": rng.randrange(-500, 9000) / 200,
            "discount": rng.choice((0.0, 0.0, 0.125, 0.2)),
            "profit": rng.randrange(-3000, 5000) / 1000,
        }
        for name, edge_values in {
            **dict.fromkeys(DATE_COLUMNS, _BAD_DATES),
            **_EDGE_AMOUNTS,
        }.items():
            if rng.random() < 0.04:
                values[name] = rng.choice(
                    edge_values + _EDGE_DOUBLES
                    if name in _EDGE_AMOUNTS
                    else edge_values
                )
        values = {
            name: None if rng.random() < 0.02 else value
            for name, value in values.items()
        }
        lines.append(make_order_line(row_id, **values, **_random_attributes(rng)))
    lines += rng.sample(lines, 20) + [make_order_line(count, order_id="W0")] * 60
    rng.shuffle(lines)
    return lines


def _make_edge_case_export(rng: random.Random) -> list[dict]:
    valid_record = to_csv_record(make_order_line(1))
    records = [to_csv_record(line) for line in _make_edge_case_lines(rng, 150)]
    # Deliberately malformed records, plus valid ones that only look malformed.
    records += [
        "",
        " ",
        ",".join(ORDER_LINES.names),
        valid_record + ",",
        valid_record[:60],
        valid_record.replace(",", ";"),
    ]
    records += ["," * 26, ",".join(['""'] * 27), '"' + valid_record, valid_record + '"']
    names = (
        '"a""b"',
        '"a"b',
        'a"b',
        '"a,b"',
        ' "a"',
        "a\\",
        '"a\\"',
        "a\rb",
        f'"{"x," * 9000}"',
    )
    records += [valid_record.replace("Product 1", name) for name in names]
    row_ids = (
        "-0",
        "007",
        '"12"',
        "+1",
        " 1",
        "1.0",
        "9223372036854775807",
        "9223372036854775808",
    )
    records += [row_id + valid_record[1:] for row_id in row_ids]
    for numbers in (
        "2147483648,1",
        "2.5,1",
        "1,1.",
        "1,.5",
        "1,1e3",
        '1,"1,5"',
        "1,-0.50",
        "1,١",
    ):
        records.append(valid_record.replace("1,10.0", numbers))
    rng.shuffle(records)
    return [
        *make_export_lines(records[:150], "a.csv"),
        *make_export_lines(records[150:], "b.csv"),
        *make_export_lines([""], "c.csv"),
    ]


def _make_edge_case_repairs(rng: random.Random) -> list[dict]:
    lines = (line for line in _make_edge_case_lines(rng, 200) if line["order_id"])
    return [
        {**line, "repair_id": line["row_id"], "line_num": line["row_id"] % 9 + 1}
        for line in lines
    ]


def _make_edge_case_fact(rng: random.Random) -> list[dict]:
    lines, last_line_nums = [], {}
    for key in range(600):
        order_id = f"W{_random_skewed_key(rng, 120)}"
        last_line_nums[order_id] = last_line_nums.get(order_id, 0) + rng.choice(
            (1, 1, 2)
        )
        customer_index = _random_skewed_key(rng, 35)
        min_offset, max_offset = (
            sorted((customer_index * 31 % 1150, customer_index * 173 % 1150))
            if customer_index
            else (0, 1150)
        )
        day = date(2021, 1, 1) + timedelta(days=rng.randint(min_offset, max_offset))
        keys = {
            "location_key": 3 * _random_skewed_key(rng, 10),
            "product_key": 2 * _random_skewed_key(rng, 15),
            "customer_key": customer_index - 2,
        }
        values = {
            "quantity": rng.choice((-1, 1, 2)),
            "sales": rng.choice(("-10", "0", "10", "10", "25.0005", "100")),
            "discount": rng.choice(("0", "0.05", "0.5")),
            "profit": rng.choice(("-5", "0", "5", "5", "7.25", "300")),
            "ship_mode": rng.choice(_EDGE_TEXTS[:4]),
        }
        values = {
            name: None if rng.random() < 0.08 else value
            for name, value in values.items()
        }
        if (
            keys["location_key"] == 24
            or keys["product_key"] == 18
            or customer_index == 5
        ):
            values.update(sales=None, profit=None)
        ship_date = day + timedelta(days=rng.choice((-3, 0, 1, 4, 4, 45)))
        line = {
            "order_id": order_id,
            "line_num": last_line_nums[order_id],
            "ship_date": ship_date,
        }
        lines.append(make_fact_line(3 * key, day, **line, **keys, **values))
    # End the data on a leap day so the same date twelve months earlier does not exist.
    lines.append(make_fact_line(5000, date(2024, 2, 29), customer_key=999))
    lines.append(make_fact_line(5001, date(2023, 2, 28), customer_key=3))
    # A row whose derived columns are inconsistent with its dates.
    lines.append(
        make_fact_line(
            5002,
            date(2022, 12, 31),
            order_date_key=20230101,
            delivery_time=None,
            location_key=3,
        )
    )
    return lines


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(1000), 350):
        order_date = rng.choice(
            (date(2023, 12, 31), date(2024, 2, 29), date(2024, 3, 31))
        )
        values = {
            "order_date": order_date,
            "ship_date": order_date + timedelta(days=rng.choice((-2, 0, 9))),
            "quantity": rng.choice((-1, 1, 2)),
            "sales": rng.choice(("-10", "0", "12.3456")),
            "profit": rng.choice(("-900", "-0.01", "0", "5", "18.13", "900")),
        }
        values = {
            name: None if rng.random() < 0.04 else value
            for name, value in values.items()
        }
        line = {
            "order_id": f"W{110 + _random_skewed_key(rng, 50)}",
            "line_num": rng.randint(1, 5),
        }
        minute = 20 * rng.randrange(-5, 20)
        messages.append(
            message(message_id, minute, **line, **values, **_random_attributes(rng))
        )
    messages += rng.sample(messages, 30) + messages[:1] * 40
    rng.shuffle(messages)
    return messages
