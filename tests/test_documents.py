"""Test scan page audits and change feeds against pure Python reference implementations."""

import base64
import re
from collections import Counter, defaultdict
from itertools import pairwise

from tests import brute_force as brute
from tests.comparison import assert_same_rows, collect_rows
from tests.inputs import scan_pages, tagged
from tillhouse.history import changes
from tillhouse.history import queries as history
from tillhouse.quality import documents
from tillhouse.quality import queries as quality
from tillhouse.sources.scan_pages import read_item_files, read_page_files


def expected_leaf(tag, content):
    match tag:
        case "S" | "N":
            return {"S": "string", "N": "number"}[tag], content
        case "B":
            return "binary", base64.b64decode(content).hex()
        case "BOOL":
            return "boolean", str(content).lower()
    return {"NULL": "null", "M": "map"}.get(tag, "list"), None


def test_every_leaf_value_is_decoded(spark, data_dir):
    expected = []
    for document in brute.documents(data_dir):
        item_key = document.page_id, document.item_no
        for path, tag, content in brute.walk_attributes(document.attributes):
            if tag in ("SS", "NS", "BS") and content:
                expected += [
                    (*item_key, f"{path}[{n}]", *expected_leaf(tag[0], text))
                    for n, text in enumerate(content, start=1)
                ]
            elif tag not in ("M", "L") or not content:
                expected.append((*item_key, path, *expected_leaf(tag, content)))
    assert_same_rows(quality.document_values(spark, data_dir), expected)


def test_extracts_deeply_nested_values(spark):
    value = {"N": "1"}
    for _ in range(200):
        value = {"L": [value]}
    leaves_df = documents.extract_leaf_values(
        scan_pages(spark, ("orders", 1, [{"deep": value}]))
    )
    assert collect_rows(leaves_df) == [(1, 1, "deep" + "[1]" * 200, "number", "1")]


def test_flattens_payloads_without_exploding_lists(spark, data_dir):
    expected = {
        (document.page_id, document.item_no, name): brute.strip_tags(value)
        for document in brute.documents(data_dir)
        for name, value in brute.flatten_payload(document.attributes).items()
    }
    actual = collect_rows(quality.payload_values(spark, data_dir))
    assert {row[1:4]: brute.parse_json_line(row[4]) for row in actual} == expected
    assert len(actual) == len(expected)


def normalize_order(value):
    if value is None:
        return None
    tag, content = brute.unwrap(value)
    if tag == "M":
        return tag, {name: normalize_order(entry) for name, entry in content.items()}
    if tag == "L":
        return tag, [normalize_order(element) for element in content]
    return tag, Counter(content) if isinstance(content, list) else content


def test_change_feed_lists_every_difference(spark, data_dir):
    snapshots = defaultdict(dict)
    for table, scan_no, _, _, attributes in brute.documents(data_dir):
        id_column = brute.ID_COLUMN_BY_TABLE.get(table, "product_id")
        key = brute.text_of(attributes.get("tenant_id")), brute.text_of(
            attributes.get(id_column)
        )
        if None not in key:
            snapshots[table, scan_no][key] = attributes

    expected = []
    for table, scans in brute.scans(data_dir).items():
        for prev_scan, curr_scan in pairwise(scans):
            old, new = snapshots[table, prev_scan], snapshots[table, curr_scan]
            expected += [
                (table, curr_scan, *key, "added", None) for key in new.keys() - old
            ]
            expected += [
                (table, curr_scan, *key, "removed", None) for key in old.keys() - new
            ]
            for key in old.keys() & new:
                changed_attrs = [
                    n
                    for n in old[key] | new[key]
                    if normalize_order(old[key].get(n))
                    != normalize_order(new[key].get(n))
                ]
                expected += (
                    [
                        (
                            table,
                            curr_scan,
                            *key,
                            "changed",
                            ",".join(sorted(changed_attrs)),
                        )
                    ]
                    if changed_attrs
                    else []
                )
    assert_same_rows(history.change_feed(spark, data_dir), expected)


def test_change_feed_ignores_only_map_and_set_ordering(spark):
    key = tagged(tenant_id="t", order_id="o")
    before = {
        "set": {"SS": ["a", 'b",']},
        "nested": {"L": [{"M": {"x": {"NS": ["1", "2"]}, "y": {"S": "ñ"}}}]},
        "list": {"L": [{"S": "a"}, {"S": "b"}]},
        "moved": {"L": [{"SS": ["a"]}, {"SS": []}]},
        "retagged": {"S": "1"},
        "rewritten": {"N": "1.0"},
    }
    after = {
        "set": {"SS": ['b",', "a"]},
        "nested": {"L": [{"M": {"y": {"S": "ñ"}, "x": {"NS": ["2", "1"]}}}]},
        "list": {"L": [{"S": "b"}, {"S": "a"}]},
        "moved": {"L": [{"SS": []}, {"SS": ["a"]}]},
        "retagged": {"N": "1"},
        "rewritten": {"N": "1"},
        "nulled": {"NULL": True},
    }
    feed_df = changes.build_change_feed(
        scan_pages(spark, ("orders", 1, [key | before]), ("orders", 2, [after | key]))
    )
    assert collect_rows(feed_df) == [
        ("orders", 2, "t", "o", "changed", "list,moved,nulled,retagged,rewritten")
    ]


def test_schema_drift_compares_type_tags_per_path(spark, data_dir):
    tags = defaultdict(lambda: defaultdict(set))
    for document in brute.documents(data_dir):
        for path, tag, _ in brute.walk_attributes(document.attributes):
            tags[document.table, document.scan_no][re.sub(r"\[\d+\]", "[]", path)] |= {
                tag
            } - {"NULL"}

    expected = []
    for table, scans in brute.scans(data_dir).items():
        for prev_scan, curr_scan in pairwise(scans):
            for path in list(tags[table, prev_scan] | tags[table, curr_scan]):
                old, new = (
                    ",".join(sorted(tags[table, scan_no][path])) or None
                    for scan_no in (prev_scan, curr_scan)
                )
                if old != new:
                    drift = (
                        "added"
                        if old is None
                        else "removed" if new is None else "retyped"
                    )
                    expected.append((table, curr_scan, path, drift, old, new))
    assert_same_rows(history.schema_drift(spark, data_dir), expected)


def test_dumps_are_read_as_pages(spark, tmp_path):
    # The last line of each file is deliberately truncated.
    (tmp_path / "pages.json").write_text(
        '{"Items":[{"order_id":{"S":"a"}},{"order_id":{"S":"b"}}]}\n\n{"Items":[\n'
    )
    (tmp_path / "items.json").write_text(
        '{"Item": {"order_id":{"S":"$1"}}}\n{"Item": {"order_id":\n'
    )

    def summarise(df):
        return documents.summarise_pages(df).select("readable", "documents", "last_id")

    unreadable_row = (False, None, None)
    pages_df = read_page_files(spark, str(tmp_path / "pages.json"), "orders", 1)
    assert_same_rows(summarise(pages_df), [(True, 2, "b"), unreadable_row])
    exported_df = read_item_files(spark, str(tmp_path / "items.json"), "orders", 1)
    assert_same_rows(summarise(exported_df), [(True, 1, "$1"), unreadable_row])
