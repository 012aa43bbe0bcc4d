"""Every analysis against its reference SQL, on the small tables and on the odd
tables (NULL keys, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from buyerscope.plans import categories
from shop_cases import assert_same, duck_for_folder


def test_category_reviews_threshold(small_tables, data_dir):
    # The small tables have few review-line pairs; a lower threshold exercises the filter.
    con = duck_for_folder(f"{data_dir}/sf0.001")
    sql = categories.CATEGORY_REVIEWS_SQL.replace("count(*) > 100", "count(*) > 5")
    assert_same(categories.category_reviews(small_tables, more_than=5), con, sql)
