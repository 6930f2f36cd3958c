"""Test that pseudonyms are reversible and preserve format, referential integrity and validity. All PII is synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force as brute
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.pseudonyms import feistel, pseudonymise, restore
from tillhouse.operators.frames import literal_table

DATE_FORMAT_SAMPLES = {
    "2024/02/29": "%Y/%m/%d",
    "February 29, 2024": "%B %d, %Y",
    "29 February 2024": "%d %B %Y",
}
DATE_FORMAT_SAMPLES |= {"29/02/2024": "%d/%m/%Y"}
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "account": ["4111111111111112"],
    "phone": ["+1 (415) 555-0100", "415.555.0100", "+44 20 7946 0958", "+442079460958"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ip": ["192.0.2.1"],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
        "NO9386011117947",
    ],
    "email": ["José.Doe_77@mail.example.com", "josé.doe_77@MAIL.example.com"],
}
NON_PII_SAMPLES = [
    "2023-02-29",
    "1850-01-01",
    "1.2.3.999",
    "1.2.3.4.5",
    "666-12-3456",
    "3.141592653589793238",
    "2024, 4.0",
]
NON_PII_SAMPLES += [
    "February 30, 2024",
    "45 May 2024",
    "May 2024",
    "DE88370400440532013000",
    "AB12 SOME LOUD TEXT",
]
NON_PII_SAMPLES += ["31/04/2024", "13/13/2024", "0/5/2024", "1.13.2024", "1.2.2024.7"]
TEXTS = [
    *(value for values in PII_SAMPLES.values() for value in values),
    *DATE_FORMAT_SAMPLES,
    *NON_PII_SAMPLES,
    *EDGE_CASE_TEXTS,
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def iban_remainder(text):
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
    )


@pytest.fixture(scope="module")
def results(spark):
    rows_by_id = collect_by_doc_id(
        pseudonymise(documents(spark, enumerate(TEXTS)), "key")
    )
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def new(results):
    return {
        kind: [results[value]["text"] for value in values]
        for kind, values in PII_SAMPLES.items()
    }


def test_replaces_pii_preserving_format_and_leaves_other_text_unchanged(results):
    for kind, values in PII_SAMPLES.items():
        for value in values:
            assert results[value]["text"] != value and results[value][
                "replaced_kinds"
            ] == [kind]
            assert kind == "ip" or re.sub(
                r"[^\W_]", "x", results[value]["text"]
            ) == re.sub(r"[^\W_]", "x", value)
    for text in [*NON_PII_SAMPLES, *EDGE_CASE_TEXTS]:
        assert (results[text]["text"], results[text]["n_replaced"]) == (text, 0)


def test_pseudonyms_are_valid_values(new):
    assert all(map(passes_luhn, new["card"])) and not passes_luhn(new["account"][0])
    assert {iban_remainder(iban) for iban in new["iban"]} == {1} and re.match(
        r"GB\d\d WEST ", new["iban"][2]
    )
    assert ipaddress.ip_address(new["ip"][0]).version == 4
    assert new["phone"][0].startswith("+1 (") and new["phone"][2].startswith("+44 ")
    assert re.fullmatch(
        r"[A-Z][a-z]{2}[à-þ]\.[A-Z][a-z]{2}_\d\d@mail\.example\.com", new["email"][0]
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert extract_digits(new["card"][0]) == extract_digits(new["card"][1])
    assert extract_digits(new["phone"][0])[1:] == extract_digits(
        new["phone"][1]
    ) and extract_digits(new["phone"][2]) == extract_digits(new["phone"][3])
    assert new["email"][0].lower() == new["email"][1].lower()
    iso, dotted, slashed = new["date"][:3]
    assert date.fromisoformat(iso) == datetime.strptime(dotted, "%d.%m.%Y").date()
    assert date.fromisoformat(iso) == datetime.strptime(slashed, "%m/%d/%Y").date()
    assert new["iban"][0] == new["iban"][1].replace(" ", "")


@pytest.mark.parametrize(("text", "layout"), DATE_FORMAT_SAMPLES.items())
def test_date_pseudonym_is_independent_of_format(results, new, text, layout):
    assert datetime.strptime(results[text]["text"], layout) == datetime.fromisoformat(
        new["date"][0]
    )
    assert results[text]["replaced_kinds"] == ["date"]


def test_date_pseudonyms_are_unique_and_preserve_day_month_ambiguity(spark):
    def format_variants(day, original):
        """Format `day` with and without zero padding. An `original` with a two-digit day and month counts as padded."""
        slashed = f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}"
        padded = f"{day:%d.%m.%Y} {slashed}"
        return " ".join(
            [
                str(day),
                padded,
                (
                    padded
                    if min(original.day, original.month) > 9
                    else re.sub(r"\b0", "", padded)
                ),
            ]
        )

    def parse_dates(rows_by_id):
        return [
            date.fromisoformat(rows_by_id[doc_id]["text"][:10])
            for doc_id in range(len(dates))
        ]

    dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    pseudonymised_df = pseudonymise(
        documents(spark, enumerate(map(format_variants, dates, dates))), "key", ["date"]
    ).checkpoint()
    pseudonyms = parse_dates(collect_by_doc_id(pseudonymised_df))
    assert_same_rows(
        pseudonymised_df.select("doc_id", "text"),
        list(enumerate(map(format_variants, pseudonyms, dates))),
    )
    assert len(set(pseudonyms)) == len(dates) and len(set(pseudonyms) & set(dates)) < 10
    assert [day.day > 12 for day in pseudonyms] == [day.day > 12 for day in dates]
    assert (
        parse_dates(collect_by_doc_id(restore(pseudonymised_df, "key", ["date"])))
        == dates
    )


def test_replaces_pii_inside_or_adjacent_to_iban_pattern(spark):
    texts = [
        "XY12 4111 1111 1111 1111",
        "BE68 5390 0754 7034 123-45-6789",
        "BE68 5390 0754 7034 BANK",
    ]
    pseudonymised_df = pseudonymise(
        documents(spark, enumerate(texts)), "key"
    ).checkpoint()
    assert not any(
        re.search("4111 1111|5390 0754|45-6789", row["text"])
        for row in collect_by_doc_id(pseudonymised_df).values()
    )
    assert_same_rows(
        restore(pseudonymised_df, "key").select("doc_id", "text"),
        list(enumerate(texts)),
    )


def test_feistel_network_is_a_permutation_that_depends_on_key_and_tweak(spark):
    domain = [list(value) for value in product(range(3), range(7), range(1), range(5))]
    domain_df = literal_table(
        spark, [(value,) for value in domain], "digits array<int>"
    )
    permuted_columns = [
        feistel(key, lit(tweak), col("digits"), lit([3, 7, 1, 5]))
        for key, tweak in ("at", "bt", "au")
    ]
    images = list(
        zip(
            *collect_rows(
                domain_df.select(*permuted_columns).toDF("first", "second", "third")
            ),
            strict=True,
        )
    )
    assert all(sorted(image) == domain for image in images)
    assert len({str(image) for image in [*images, tuple(domain)]}) == 4


def test_replaces_only_pii_in_sample_documents(spark, sample_dir):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\+1 \(\d{3}\) \d{3}-\d{4}"
    )
    pseudonymised_df = queries.pseudonymised_texts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(pseudonymised_df))
    rows_by_id = collect_by_doc_id(pseudonymised_df)
    for row in brute.table(sample_dir, "documents"):
        pii_values, text = (
            re.findall(pii_pattern, row["text"]),
            rows_by_id[row["doc_id"]]["text"],
        )
        assert rows_by_id[row["doc_id"]]["n_replaced"] == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert re.sub(pii_pattern, "", text) == re.sub(pii_pattern, "", row["text"])


def test_restore_round_trips_edge_case_duplicate_and_very_long_rows(spark):
    combined_text = "; 😀 ".join(filter(None, TEXTS))
    rows = [
        (1, combined_text),
        (1, combined_text),
        (None, None),
        (2, ""),
        (3, f"{generate_text(1, 100_000)} {'7' * 50_000} {combined_text}"),
    ]
    pseudonymised_df = pseudonymise(documents(spark, rows), "key")
    assert_same_rows(
        restore(pseudonymised_df, "key").select("doc_id", "text", "found"),
        [(*row, "extra") for row in rows],
    )
    assert pseudonymise(documents(spark, []), "key", ["ip"]).isEmpty()
    with pytest.raises(ValueError, match="key is required"):
        pseudonymise(pseudonymised_df, "")
