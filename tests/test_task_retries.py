"""Tests that job outputs and counts are unchanged when every task fails midway through its first attempt."""

import pytest

from tests.comparison import collect_rows
from tillhouse.analytics.products import build_numbered_price_list
from tillhouse.sources.tables import read_source


def test_line_numbers_have_no_gaps_or_duplicates_after_retries(
    spark, odd_dir, unreliable
):
    products = read_source(spark, odd_dir, "products")
    assert collect_rows(
        build_numbered_price_list(unreliable(products))
    ) == collect_rows(build_numbered_price_list(products))
