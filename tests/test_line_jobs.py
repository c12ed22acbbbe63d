"""Re-pricing, VAT, settlement, sampling and scenario jobs against reference SQL."""

from __future__ import annotations

import pytest

from tillflow.operators import sql_reference
from tillflow.plans import questions

from .oracle import assert_matches_sql

LINE_JOBS = ["daily_settlement", "payout_reconciliation", "price_lines", "category_vat",
             "extract_vat", "systematic_refund_sample", "sales_drop_scenario"]


@pytest.mark.parametrize("name", LINE_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(questions, name)(spark, root)
    assert_matches_sql(df, root, sql_reference.load(name), tol=1e-7)
