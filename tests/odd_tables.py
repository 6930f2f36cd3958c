"""Generate all input tables from small pools of edge-case values, so nulls, ties and duplicate keys are common.

All data is synthetic, including the deliberately malformed JSON, CSV and record text.
"""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas

TENANT_IDS = ["t1", "t1", "t1", "t2", "T1", "t1 ", "", "ñ😀", "\uffee", None]
PRODUCT_IDS = [
    "p1",
    "p1",
    "p1",
    "p2",
    "p2",
    "p3",
    "p4",
    "p5",
    "P1",
    "p,6",
    "😀",
    "\uffee",
    "",
    None,
]
USER_IDS = ["u1", "u1", "u2", "u3", "", None]
STATUSES = [
    "PAID",
    "PAID",
    "PENDING",
    "PENDING",
    "PENDING",
    "FAILED",
    "REFUNDED",
    "paid",
    "PAID ",
    "",
    None,
]
METHODS = ["card", "cash", "CARD ", "crédito", "", None]
NAMES = [
    "Vela",
    "vela",
    "Ñandú 🌿",
    'a "b", c\\d\ne\r',
    "😀" * 255,
    "x" * 256,
    "true",
    "[1]",
    "",
    None,
]
AMOUNTS = [
    "0",
    "0.10",
    "0.20",
    "7.90",
    "7.90",
    "12.50",
    "-3.05",
    "999999.99",
    "1000000",
    "-1000000",
    None,
]
STOCK_LEVELS = [
    0.0,
    -1.0,
    3.0,
    3.0,
    49.5,
    50.0,
    120.0,
    1e7,
    float("nan"),
    float("inf"),
    None,
]
TIMESTAMP_STRINGS = [
    "2024-03-10T05:30:00Z",
    "2024-03-10T00:30:00-05:00",
    "2024-03-10 05:30:00",
    "2024-07-01",
    "2024-11-03T04:30:00.999999",
    "2024-12-02T00:00:00.000+00:00",
    "1969-12-31T23:59:59.9995Z",
    "2024-02-30",
    "2024-03-10T25:00:00",
    " 2024-03-10",
    "2024-03-10\n",
    "20/11/2024 10:15",
    "10:15:30",
    "1732097730000",
    "",
    None,
]
NUMERIC_STRINGS = [
    *[
        "3",
        "3.0",
        "0.3E1",
        "7.9",
        "7.90",
        " 12.5 ",
        "+4",
        "007",
        "-0",
        "-2.675",
        "1.005",
        "0.004",
        "1.0E7",
    ],
    *[
        "9999999999999999.99",
        "10000000000000000",
        "1E400",
        "NaN",
        "Infinity",
        "1d",
        ".5",
        "5.",
        "$12.50",
        "-",
    ],
]
BOUNDARY_DATES = [
    (1, 1),
    (3, 10),
    (7, 1),
    (10, 1),
    (10, 3),
    (11, 1),
    (11, 2),
    (11, 15),
    (12, 1),
    (12, 2),
    (12, 31),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=2),
    timedelta(days=1),
    timedelta(days=7),
]
MALFORMED_TEXTS = [
    None,
    "",
    " ",
    "junk",
    "null",
    "7",
    "{}",
    "[]",
    "[null]",
    "{a=}",
    "{a=b, c}",
    "{a={b=1}}",
    "{a=d'oro}",
]


def write(data_dir: Path, seed: int, n_rows: int = 240) -> None:
    """Write every table to `data_dir` as Parquet, each with about `n_rows` rows."""
    generator = _TestDataGenerator(seed)
    text_rows = {}
    for source, schema in schemas.SOURCES.items():
        typed_rows = [generator.typed_row(schema.names) for _ in range(n_rows)]
        text_rows[source] = [generator.text_row(schema.names) for _ in range(n_rows)]
        _write_parquet(
            data_dir, f"src_{source}", typed_rows + typed_rows[: n_rows // 10], schema
        )
        text_schema = schemas.struct(**dict.fromkeys(schema.names, schemas.TEXT))
        _write_parquet(
            data_dir,
            f"txt_{source}",
            text_rows[source] + text_rows[source][: n_rows // 10],
            text_schema,
        )
    _write_parquet(
        data_dir,
        "scan_pages",
        _assign_page_ids(generator.scan_pages(n_rows // 24)),
        schemas.SCAN_PAGES,
    )
    _write_parquet(
        data_dir,
        "result_pages",
        _assign_page_ids(generator.result_pages(text_rows)),
        schemas.RESULT_PAGES,
    )


def _write_parquet(data_dir: Path, table: str, rows: list[dict], schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)),
        data_dir / f"{table}.parquet",
    )


def _assign_page_ids(pages) -> list[dict]:
    return [{**page, "page_id": page_id} for page_id, page in enumerate(pages)][::-1]


class _TestDataGenerator(Random):
    def text(self, column: str) -> str | None:
        pools = {
            "tenant_id": TENANT_IDS,
            "product_id": PRODUCT_IDS,
            "user_id": USER_IDS,
            "status": STATUSES,
            "method": METHODS,
        }
        if column in pools:
            return self.choice(pools[column])
        if column.endswith("_id"):
            return self.choice([None, "", *[f"{column[0]}{i}" for i in range(30)]])
        if column in ("created_at", "last_update"):
            return self.choice(TIMESTAMP_STRINGS)
        is_numeric = column in (
            "price",
            "amount",
            "total_sales",
            "total_items",
            "stock_available",
        )
        return self.choice(
            [*NUMERIC_STRINGS, "3", "7.9", "", None] if is_numeric else NAMES
        )

    def sometimes_null(self, value):
        return None if self.random() < 0.1 else value

    def typed_row(self, columns) -> dict:
        return {column: self.typed_value(column) for column in columns}

    def typed_value(self, column: str):
        match column:
            case "price" | "amount" | "total_sales":
                amount = self.choice(AMOUNTS)
                return amount and Decimal(amount)
            case "total_items":
                return self.choice([0, 1, 3, -2, 2**53 + 1, None])
            case "stock_available":
                return self.choice(STOCK_LEVELS)
            case "created_at":
                boundary = datetime(
                    2024, *self.choice(BOUNDARY_DATES), tzinfo=timezone.utc
                )
                return self.sometimes_null(boundary + self.choice(TIME_OFFSETS))
            case "data" | "payment_details":
                return self.sometimes_null(self.typed_row(_FIELDS[column]))
            case "items":
                items = [
                    self.sometimes_null(self.typed_row(_FIELDS[column]))
                    for _ in range(self.randrange(6))
                ]
                return self.sometimes_null(items)
        return self.text(column)

    def text_row(self, columns) -> dict:
        return {
            column: self.nested_text(column) if column in _FIELDS else self.text(column)
            for column in columns
        }

    def nested_text(self, column: str) -> str | None:
        quote = self.choice(["", "", '"', "'"])
        if (column == "items") == (self.random() < 0.93):
            non_records = (
                ["null"]
                if not quote
                else ["null", "5", "[1]", json.dumps('{"product_id":"p1","price":"1"}')]
            )
            elements = [
                (
                    self.choice(non_records)
                    if self.random() < 0.15
                    else self.record_text(column, quote)
                )
                for _ in range(self.randrange(4))
            ]
            text = f"[{', '.join(elements)}]"
        else:
            text = self.record_text(column, quote)
        malformed = [
            f" {text} ",
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"{text}}}",
            self.choice(MALFORMED_TEXTS),
        ]
        return self.choice(malformed) if self.random() < 0.25 else text

    def record_text(self, column: str, quote: str) -> str:
        keys = [key for key in _FIELDS[column] if self.random() < 0.9]
        keys += self.choice(
            [[], [], [], ["note"], keys[:1], [key.upper() for key in keys]]
        )
        self.shuffle(keys)
        return "{" + ", ".join(self.field_text(key, quote) for key in keys) + "}"

    def field_text(self, key: str, quote: str) -> str:
        value = (
            self.choice(["a=b", "null ", "3"])
            if key == "note"
            else self.text(key.lower())
        )
        if not quote:
            return f"{key}={'null' if value is None else value}"
        if key == "note":
            serialised = self.choice(
                [
                    '"d\'oro, a=1 \\u00f1"',
                    '{"price": 1, "amount": [2], "total_items": 3}',
                    "true",
                ]
            )
        elif value and value[0] in "-0123456789N" and self.random() < 0.7:
            serialised = value
        else:
            serialised = "null" if value is None else f"{quote}{value}{quote}"
        return f"{quote}{key}{quote}: {serialised}"

    def scan_pages(self, pages_per_scan: int):
        columns = {source: schema.names for source, schema in schemas.SOURCES.items()}
        columns["inventory"] = [*columns["inventory"], "payload"]
        columns["products"] = [*columns["products"], "payload"]
        columns["gift cards/ñ*"] = ["product_id", "tenant_id", "payload"]
        for table, names in columns.items():
            for scan_no in (1, 2, 4, 7):
                for _ in range(pages_per_scan):
                    unreadable = (table, scan_no) in [
                        ("orders", 4),
                        ("gift cards/ñ*", 7),
                    ] or self.random() < 0.1
                    yield {
                        "source_table": table,
                        "scan_no": scan_no,
                        "scanned_at": datetime(2024, scan_no, 1, tzinfo=timezone.utc),
                        "body": self.page_body(names, unreadable),
                    }

    def page_body(self, columns, unreadable: bool) -> str:
        items = [self.document(columns) for _ in range(self.randrange(9))]
        items += [self.choice([None, 5, {}])] if self.random() < 0.1 else []
        cursor = self.choice(
            [{}, {"LastEvaluatedKey": None}, {"LastEvaluatedKey": {"id": {"S": "x"}}}]
        )
        body = json.dumps(
            {"Items": items, **cursor},
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        malformed = [body[:-1], body[: len(body) // 2], f"{body} x", f"[{body}]"]
        malformed += ['{"Items":{}}', "{'Items':[]}", "{}", ""]
        return self.choice(malformed) if unreadable else body

    def document(self, columns) -> dict:
        entries = [
            ("data" if name == "payload" else name, self.tagged(name))
            for name in columns
            if self.random() < 0.93
        ]
        if self.random() < 0.3:
            entries.append(
                (
                    self.choice(["extra", "Extra", "S", 'a"b.c', "ñ😀", "_exact"]),
                    self.any_tagged(3),
                )
            )
        self.shuffle(entries)
        return dict(entries)

    def tagged(self, column: str) -> dict:
        if self.random() < 0.05:
            return self.choice(
                [
                    {"BOOL": True},
                    {"M": {}},
                    {"L": [{"S": "x"}]},
                    {"S": '{"a":1}'},
                    {"N": "12.50"},
                ]
            )
        if self.random() < 0.05:
            return self.choice(
                [{"B": "QUJD"}, {"B": "1234"}, {"SS": ["a", "b"]}, {"NS": ["1"]}]
            )
        if column == "payload":
            names = self.sample(
                [
                    "product_id",
                    "spec",
                    "data",
                    "M",
                    "ñ",
                    "_unflattened",
                    "_exact",
                    "__exact",
                ],
                2,
            )
            return {"M": {name: self.any_tagged(3) for name in names}}
        if column == "items":
            return {"L": [self.tagged("item") for _ in range(self.randrange(4))]}
        if column in ("item", "data", "payment_details"):
            return {
                "M": self.document(_FIELDS["items" if column == "item" else column])
            }
        text = (
            self.choice(["o1", "o2", "o3", None])
            if column == "order_id"
            else self.text(column)
        )
        if text is None:
            return {"NULL": True}
        return {
            (
                "N"
                if text in NUMERIC_STRINGS + ["1732097730000"] and self.random() < 0.7
                else "S"
            ): text
        }

    def any_tagged(self, depth: int) -> dict:
        if depth and self.random() < 0.25:
            return {"L": [self.any_tagged(depth - 1) for _ in range(self.randrange(3))]}
        if depth and self.random() < 0.35:
            names = self.sample(
                ["S", "NS", "NULL", "L", "box", "}}", "😀"], self.randrange(3)
            )
            return {"M": {name: self.any_tagged(depth - 1) for name in names}}
        strings = [
            '{"S":"x"}',
            '{"NULL":true}',
            "]}",
            "}}",
            "\\",
            '"',
            "😀 ñ",
            "\\uD83D",
            "a\nb",
            "",
            "[]",
            "$1",
        ]
        numbers = [
            *NUMERIC_STRINGS,
            "123456789012345678901234567890",
            "0.0000001",
            "9" * 45,
        ]
        return self.choice(
            [
                {"S": self.choice(strings)},
                {"N": self.choice(numbers)},
                {"B": self.choice(["AAH/", ""])},
                {"BOOL": self.random() < 0.5},
                {"NULL": True},
                {"SS": self.sample(strings, self.randrange(3))},
                {"NS": self.sample(numbers, self.randrange(4))},
                {"BS": ["AA==", "/+8="]},
            ]
        )

    def result_pages(self, text_rows: dict[str, list[dict]]):
        query_id = 0
        for table, rows in text_rows.items():
            for start in range(0, len(rows), 20):
                query_id += 1
                header = self.sample(list(rows[0]), len(rows[0]))
                lines = [
                    [row[name] for name in header] for row in rows[start : start + 20]
                ]
                lines = [
                    self.choice(
                        [line] * 12 + [line[:-1], [*line, "surplus"], header, [None]]
                    )
                    for line in lines
                ]
                split_index = self.choice([0, 7])
                for page_no, page in enumerate(
                    [
                        [header, *lines[:split_index]],
                        lines[split_index:12],
                        [],
                        lines[12:],
                    ]
                ):
                    if page_no or query_id % 9:
                        body = "".join(
                            ",".join(map(_csv_cell, line)) + "\n" for line in page
                        )
                        yield {
                            "query_id": query_id,
                            "source_table": table,
                            "page_no": page_no,
                            "body": body,
                        }


_FIELDS = {
    "data": ["total_sales", "total_items"],
    "payment_details": ["method", "amount"],
    "items": ["product_id", "price"],
}


def _csv_cell(text: str | None) -> str:
    return "" if text is None else '"' + text.replace('"', '""') + '"'
