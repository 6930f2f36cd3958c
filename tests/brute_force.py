"""Pure-Python, row-by-row reference implementations of the value formats, used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
from collections import namedtuple
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq

UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ID_COLUMN_BY_TABLE = {
    "orders": "order_id",
    "billing": "invoice_id",
    "reports": "report_id",
}

Document = namedtuple("Document", "table scan_no page_id item_no attributes")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_decimal(text: object) -> Decimal | None:
    is_number = isinstance(text, str) and re.fullmatch(
        r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", text
    )
    return Decimal(text) if is_number else None


def double(text: object) -> float | None:
    return (
        float(text)
        if parse_decimal(text) is not None and math.isfinite(float(text))
        else None
    )


def money(text: object) -> Decimal | None:
    if parse_decimal(text) is None or abs(parse_decimal(text)) >= 10**16:
        return None
    rounded = parse_decimal(text).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
    )
    return rounded if abs(rounded) < 10**16 else None


def count(text: object) -> int | None:
    value = parse_decimal(text)
    return (
        int(value)
        if value is not None and abs(value) < 10**16 and value == int(value)
        else None
    )


def parse_epoch_millis(text: object) -> int | None:
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    if not isinstance(text, str) or not re.fullmatch(iso_pattern, text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - UNIX_EPOCH
    ) // timedelta(milliseconds=1)


def parse_lenient_json(text: str | None) -> object:
    """Parse single- or double-quoted JSON, keeping numbers as strings. Return None if it is invalid."""

    def to_double_quoted(string_match: re.Match) -> str:
        inner = string_match.group()[1:-1]
        escapes = {"\\'": "'", '"': '\\"'}
        return (
            '"'
            + re.sub(
                r'\\.|"', lambda match: escapes.get(match.group(), match.group()), inner
            )
            + '"'
        )

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        normalized = re.sub(
            r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'""", to_double_quoted, text or ""
        )
        return json.loads(
            normalized, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def parse_key_value_record(text: str | None) -> dict | None:
    text = (text or "").strip(" ")
    if len(text) < 2 or text[0] + text[-1] != "{}":
        return None
    fields = {}
    for entry in text[1:-1].split(",") if text != "{}" else []:
        key, _, value = entry.lstrip(" ").partition("=")
        if not re.fullmatch(r"\w+", key) or not value or set(value) & set("\"'{}[]\\"):
            return None
        fields[key] = None if value == "null" else value
    return fields


def parse_record(text: str | None) -> dict | None:
    parsed = parse_lenient_json(text)
    return parsed if isinstance(parsed, dict) else parse_key_value_record(text)


def parse_record_list(text: str | None) -> list[dict] | None:
    """Parse a list of records, replacing non-record elements with empty dicts. Return None if it is not a list."""
    parsed = parse_lenient_json(text)
    if isinstance(parsed, list):
        return [element if isinstance(element, dict) else {} for element in parsed]
    text = (text or "").strip(" ")
    if len(text) < 2 or text[0] + text[-1] != "[]":
        return None
    parts = [part.lstrip(" ") for part in re.split(r",(?![^{}]*\})", text[1:-1])]
    elements = [
        (
            {}
            if part == "null"
            else parse_key_value_record(part) if part.endswith("}") else None
        )
        for part in parts
    ]
    return None if None in elements else elements


def parse_page_items(body: str) -> list | None:
    try:
        page = json.loads(body)
    except ValueError:
        return None
    return (
        page["Items"]
        if isinstance(page, dict) and isinstance(page.get("Items"), list)
        else None
    )


def documents(data_dir: str) -> list[Document]:
    """Return all documents in page order."""
    return [
        Document(
            page["source_table"],
            page["scan_no"],
            page["page_id"],
            item_no,
            item if type(item) is dict else {},
        )
        for page in sorted(
            table(data_dir, "scan_pages"), key=lambda page: page["page_id"]
        )
        for item_no, item in enumerate(parse_page_items(page["body"]) or [], start=1)
    ]


def scans(data_dir: str) -> dict[str, list[int]]:
    scan_keys = {
        (page["source_table"], page["scan_no"])
        for page in table(data_dir, "scan_pages")
    }
    return {
        name: sorted(scan_no for source, scan_no in scan_keys if source == name)
        for name, _ in scan_keys
    }


def unwrap(value: dict) -> tuple[str, object]:
    ((tag, content),) = value.items()
    return tag, content


def text_of(value: dict | None) -> str | None:
    return (value or {}).get("S", (value or {}).get("N"))


def walk_attributes(
    attributes: dict, prefix: str = ""
) -> Iterator[tuple[str, str, object]]:
    """Recursively yield (path, type tag, content) for every value, without descending into sets."""
    for name, value in attributes.items():
        tag, content = unwrap(value)
        yield prefix + name, tag, content
        if tag == "M":
            yield from walk_attributes(content, f"{prefix}{name}.")
        elif tag == "L":
            yield from walk_attributes(
                {
                    f"[{index}]": element
                    for index, element in enumerate(content, start=1)
                },
                prefix + name,
            )


def strip_tags(value: dict | None) -> object:
    """Remove type tags from a value. Numbers are wrapped as in `parse_json_line` to distinguish them from strings."""
    tag, content = unwrap(value or {"NULL": True})
    if tag == "M":
        return {name: strip_tags(entry) for name, entry in content.items()}
    if tag == "L":
        return [strip_tags(element) for element in content]
    if tag == "NS":
        return [strip_tags({"N": member}) for member in content]
    if tag == "N" and parse_decimal(content) is not None:
        return json_number(content)
    return None if tag == "NULL" else content


def json_number(text: str | int) -> dict:
    return {"the number": str(Decimal(text))}


def parse_json_line(line: str) -> object:
    """Parse a line as standard JSON, wrapping numbers and dropping the data lake's internal `_exact` field."""
    value = json.loads(line, parse_int=json_number, parse_float=json_number)
    return (
        {name: member for name, member in value.items() if name != "_exact"}
        if isinstance(value, dict)
        else value
    )


def flatten_payload(attributes: dict) -> dict[str, dict]:
    def iter_leaves(entries: dict, prefix: str) -> Iterator[tuple[str, dict]]:
        for name, value in entries.items():
            yield from (
                iter_leaves(value["M"], f"{prefix}{name}.")
                if "M" in value
                else [(prefix + name, value)]
            )

    leaves = iter_leaves(attributes.get("data", {}).get("M", {}), "")
    return {
        "data.product_id" if name == "product_id" else name: value
        for name, value in leaves
    }


def iter_result_records(
    data_dir: str,
) -> Iterator[tuple[dict, int, list[tuple[str, str | None]]]]:
    """Yield each record's page, row number within the page, and (column name, value) pairs."""
    pages = table(data_dir, "result_pages")
    for page in pages:
        page["rows"] = list(
            csv.reader(io.StringIO(page["body"], newline=""), quoting=csv.QUOTE_NOTNULL)
        )
    headers = {
        page["query_id"]: page["rows"].pop(0)
        for page in pages
        if page["page_no"] == 0 and page["rows"]
    }
    for page in pages:
        header = headers.get(page["query_id"])
        for row_no, cells in enumerate(page["rows"] if header else [], start=1):
            yield page, row_no, list(
                zip(header, cells + [None] * len(header), strict=False)
            )


def build_warehouse_rows(sources: dict[str, list[dict]]) -> dict[str, list[tuple]]:
    """Build the six warehouse tables from rows whose nested values are already dicts and lists of strings."""

    def parse_or_zero(parse, text):
        return 0 if text is None else parse(text)

    reports = [
        (
            row["tenant_id"],
            row["report_id"],
            parse_or_zero(money, row["data"].get("total_sales")),
            parse_or_zero(count, row["data"].get("total_items")),
        )
        for row in sources["reports"]
    ]
    billing = [
        (
            row["invoice_id"],
            row["tenant_id"],
            row["order_id"],
            row["payment_details"].get("method") or "",
            parse_or_zero(money, row["payment_details"].get("amount")),
            row["status"],
        )
        for row in sources["billing"]
    ]
    inventory = [
        (
            row["product_id"],
            row["tenant_id"],
            double(row["stock_available"]),
            row["last_update"],
        )
        for row in sources["inventory"]
    ]
    products = [
        (
            row["product_id"],
            row["tenant_id"],
            row["name"],
            money(row["price"]),
            row["description"],
        )
        for row in sources["products"]
    ]
    order_products = {
        (row["order_id"], item["product_id"])
        for row in sources["orders"]
        for item in row["items"]
        if item.get("product_id") and item.get("price") is not None
    }
    return {
        "Reports": [row for row in reports if None not in row[2:]],
        "Billing": [row for row in billing if row[4] is not None],
        "Inventory": [row for row in inventory if row[2] is not None],
        "Productos": [row for row in products if row[3] is not None],
        "Orders": [
            (row["order_id"], row["tenant_id"], row["user_id"], row["status"])
            for row in sources["orders"]
        ],
        "OrderProductos": list(order_products),
    }


def restored(row: dict) -> dict:
    """Parse a record's serialized nested fields, falling back to empty values when parsing fails."""
    nested = {
        name: parse_record(row[name]) or {}
        for name in ("data", "payment_details")
        if name in row
    }
    return {**row, **nested, "items": parse_record_list(row.get("items")) or []}
