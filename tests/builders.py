"""Builders for small source tables used in tests. All rows, names and codes are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from storeferry.schemas import LATER_TABLES, MONEY, SALE_COLUMNS, SOURCE_SCHEMAS

# Edge-case strings that tend to break CSV handling, sorting and trimming.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "0012",
    "NULL",
    "\\N",
    "%5CN",
    "100%",
    'a,"b"',
    '"',
    '""',
    "#first",
    "back\\slash\\",
    "tab\there",
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "nul\0byte",
    "\N{BYTE ORDER MARK}first",
    "e\N{COMBINING ACUTE ACCENT} árvíztűrő \U0001f6d2",
    "long " * 2000,
]

CODE_LISTS = [
    ("bsr", 1, "B1", "standard", 27),
    ("bsr", 2, None, None, None),
    ("mny", 1, "DB", "piece", None),
    ("mny", 2, "KG  ", "kilogram", None),
    ("cikkodkpc", 1, None, "internal", None),
    ("cikkodkpc", 3, None, "barcode", None),
    ("uzf", 1, None, " to minors ", None),
    ("uzf", 2, None, None, None),
    ("uzf", 10, None, " to minors ", None),
    *(("bznarttps", price_type, None, None, None) for price_type in (16, 17, 18, 19)),
    ("bzntpshis", 1, "BEVGYAR", None, None),
    ("bzntpshis", 2, "KIADGYAR", None, None),
    ("bzntpshis", 3, "LELTAR", None, None),
    ("bzntpshis", 4, "BEVGYAR  ", None, None),
    ("bzntpshis", 5, "bevgyar", None, None),
    ("bzntpshis", 6, None, None, None),
]


def write_table(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows to Parquet. Rows are tuples in schema order, or mappings that may omit columns."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extracts(folder: Path, **tables: Iterable[Mapping | Sequence]) -> Path:
    """Write every source table to ``folder`` as Parquet.

    Omitted tables are empty, except ``code_lists``, which defaults to ``CODE_LISTS``.
    Omitted later extracts are copies of the initial extract.
    """
    tables = dict.fromkeys(SOURCE_SCHEMAS, ()) | {"code_lists": CODE_LISTS} | tables
    later_defaults = {
        later_name: tables[name] for name, later_name in LATER_TABLES.items()
    }
    for name, rows in (later_defaults | tables).items():
        write_table(folder / f"{name}.parquet", name.removesuffix("_later"), rows)
    return folder


def day(text: str) -> date:
    """Parse an ``MM-DD`` string as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


def line(
    trx_id: int, sale_date: str | None, recorded_time: str | None = None, **overrides
) -> dict:
    """Build a receipt line. ``recorded_at`` defaults to noon on the sale date."""
    return {
        "site": "main",
        "trx_id": trx_id,
        "egyseg": "001",
        "pt_gep": 1,
        "datum": sale_date and day(sale_date),
        "sorszam": 1,
        "arukod": "A",
        "menny": 1,
        "bteny_ert": 100,
        "recorded_at": parse_timestamp(recorded_time or f"{sale_date} 12:00"),
        **overrides,
    }


def documents(*headers: tuple) -> dict[str, list]:
    """Build document tables from (timestamp, type[, recorded time]) headers, with IDs from 1.

    Each document has one grill line with quantity 2. Its values for the three price types
    are 10, 20 and 30 times the document ID.
    """
    tables = {"bzn": [], "bzntet": [], "bzntetart": []}
    for doc_id, (doc_time, doc_type, *recorded_time) in enumerate(headers, 1):
        tables["bzn"].append(
            (
                doc_id,
                parse_timestamp(doc_time),
                "001",
                doc_type,
                parse_timestamp((*recorded_time, doc_time)[0]),
            )
        )
        tables["bzntet"].append((doc_id, doc_id, "103", 2))
        tables["bzntetart"] += [
            (doc_id, 17 + i, 10 * (i + 1) * doc_id) for i in range(3)
        ]
    return tables


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate all source tables with far more nulls, duplicates and orphan keys than real data."""
    rng = random.Random(seed)
    tables = _generate_dirty_master_data(rng) | _generate_dirty_documents(rng)
    tables["blokk_tet"], updates = generate_dirty_receipts(
        rng, 260
    ), _generate_dirty_master_data(rng)
    for name, later_name in LATER_TABLES.items():
        pairs = zip(tables[name], updates[name])
        later_rows = [rng.choice([old, old, old, new, None]) for old, new in pairs]
        tables[later_name] = [
            *filter(None, later_rows),
            (updates[name][-1][0] + 1, *updates[name][0][1:]),
        ]
    return tables


def generate_dirty_receipts(rng: random.Random, num_receipts: int) -> list[dict]:
    rows = []
    last_id = dict.fromkeys(["main", "trafik", "Main/2"], -3)
    for sale_date in sorted(_random_date(rng) for _ in range(num_receipts)):
        site = rng.choices(list(last_id), [6, 3, 1])[0]
        receipt = {
            "site": site,
            "egyseg": rng.choice(["001"] * 8 + ["002"] * 3 + ["001 ", "", None]),
            "pt_gep": _maybe_null(rng, rng.choice([1, 1, 2])),
            "datum": _maybe_null(
                rng, rng.choice([sale_date] * 30 + [date(2000, 1, 1), date(2031, 1, 1)])
            ),
            "sorszam": _maybe_null(
                rng, rng.choice([0, 4090, -4100]) + rng.randrange(12)
            ),
            "tvr_azon": rng.choice(
                [None, "", " ", "K1", "K1", "k1", "K2", "K3", "\U0001f6d2"]
            ),
        }
        recorded_at = _random_timestamp(
            rng, sale_date + timedelta(rng.choice([0] * 12 + [-2, 1, 5, 6, 20]))
        )
        for _ in range(rng.choice([1, 2, 3, 4, 9])):
            last_id[site] += (
                rng.choice([1, 1, 2]) if last_id[site] < 9 else rng.choice([1, 2**20])
            )
            row = {
                name: _random_amount(rng)
                for name, dtype in SALE_COLUMNS.items()
                if dtype == MONEY
            }
            row |= receipt | {
                "trx_id": last_id[site],
                "arukod": _maybe_null(
                    rng, rng.choice([*"AAABBCCDEFGHIJKLM", "", "A ", "unknown"])
                ),
                "me": rng.choice(EDGE_CASE_TEXTS[:-1]),
                "afa_kod": rng.choice(["C", "C ", "", None]),
                "afa_szaz": _maybe_null(rng, rng.choice([5, 27])),
                "recorded_at": recorded_at,
            }
            rows.append(row)
            while rng.random() < 0.25:
                update = rng.choice(
                    [
                        {},
                        {"menny": _random_amount(rng)},
                        {"bteny_ert": None},
                        {"datum": _random_date(rng)},
                    ]
                )
                delay = timedelta(minutes=rng.choice([1, 60, 61, 3000, 50_000]))
                row = rng.choice(
                    [row, row | update | {"recorded_at": row["recorded_at"] + delay}]
                )
                rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_dirty_master_data(rng: random.Random) -> dict[str, list]:
    def random_product_id() -> int:
        return rng.randrange(-2, 42)

    def random_barcode() -> str | None:
        shared_codes = [
            "96385074",
            "96385074  ",
            "96385075",
            "4006381333931",
            "0" * 13,
            "",
            "96385074\n",
        ]
        return _maybe_null(
            rng,
            rng.choice([rng.choice(shared_codes)] + [f"{rng.randrange(900):013}"] * 4),
        )

    leaf_codes = ["0101010101", "0101010202", "0102030405", "0201010101"]
    category_codes = [
        leaf[:length] for leaf in leaf_codes for length in (2, 4, 7, 8, 10)
    ]
    category_codes += [None, "", "03"]
    return {
        "cik": [
            (
                n,
                _maybe_null(rng, rng.choice([*"ABCDEFGHIJKLMNOPQ", ""])),
                EDGE_CASE_TEXTS[n % 22],
            )
            for n in range(-2, 40)
        ],
        "cikadt": [
            (random_product_id(), _maybe_null(rng, rng.choice([1, 1, 2, 9])))
            for _ in range(70)
        ],
        "cikmny": [
            (
                n,
                _maybe_null(rng, random_product_id()),
                rng.choice([1, 1, 2, 9, None]),
                rng.choice([1, 1, 2, None]),
            )
            for n in range(-1, 110)
        ],
        "cikkod": [
            *(
                (
                    rng.randrange(-2, 100),
                    rng.choice([1, 3, 3, 10, None]),
                    random_barcode(),
                )
                for _ in range(200)
            ),
            *(
                (unit_id, 10, code)
                for unit_id in range(104, 112)
                for code in (None, "X", "X")
            ),
        ],
        "cikuzf": [
            (
                n,
                _maybe_null(rng, random_product_id()),
                rng.choice([1, 1, 2, 10, 9, None]),
            )
            for n in range(-1, 30)
        ],
        "ccs": [
            (
                n,
                code,
                _maybe_null(rng, f"category {n}"),
                _maybe_null(rng, len(code or "") // 2),
            )
            for n, code in enumerate(category_codes)
        ],
        "ccscik": [
            (
                n,
                _maybe_null(rng, rng.randrange(26)),
                _maybe_null(rng, random_product_id()),
            )
            for n in range(-1, 70)
        ],
    }


def _generate_dirty_documents(rng: random.Random) -> dict[str, list]:
    headers = []
    for doc_id in range(120):
        doc_date = _random_date(rng)
        recorded_at = _random_timestamp(
            rng, doc_date + timedelta(rng.choice([0] * 6 + [-3, 1, 2, 40]))
        )
        store = rng.choice(["001", "001", "001 ", "002", "003", None])
        doc_type = rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 9, None])
        headers.append(
            (
                doc_id,
                _maybe_null(rng, _random_timestamp(rng, doc_date)),
                store,
                doc_type,
                recorded_at,
            )
        )
    movement_codes = ["103", "114", "103  ", " 103", "103\t", "200", "", None]
    lines = [
        (
            n,
            _maybe_null(rng, rng.randrange(125)),
            rng.choice(movement_codes),
            _random_amount(rng),
        )
        for n in range(-1, 350)
    ]
    line_values = [
        (
            rng.randrange(-1, 360),
            rng.choice([16, 17, 17, 18, 18, 19, 19, 99, None]),
            _random_amount(rng),
        )
        for _ in range(1400)
    ]
    return {
        "bzn": headers,
        "bzntet": lines,
        "bzntetart": line_values + line_values[:60],
    }


def _random_date(rng: random.Random) -> date:
    """Return a random date, usually near a run date, DST transition or period end."""
    anchor = rng.choice(["01-01", "02-29", "03-31", "04-18", "04-25", "04-30"])
    return day(anchor) + timedelta(
        rng.choice([0, 0, -1, -1, 1, -2, -5, -6, -7, -14, -21])
    )


def _random_timestamp(rng: random.Random, on_date: date) -> datetime:
    times = [
        time(0),
        time(0),
        time(1, 30),
        time(2, 30),
        time(3, 30, 0, 1),
        time(23, 59, 59),
    ]
    return datetime.combine(on_date, rng.choice([*times, time(23, 59, 59, 500_000)]))


def _random_amount(rng: random.Random) -> Decimal | None:
    return _maybe_null(
        rng, Decimal(rng.choice(["1", "1", "2", "2", "3", "0", "-1", "0.0001", "99.5"]))
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value
