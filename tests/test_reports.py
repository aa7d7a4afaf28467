"""The sales report against its SQL, and its law on subtotals."""

from larder.plans import reports
from tests.helpers import assert_same


def test_sales_report_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(reports.sales_report(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", reports.SALES_REPORT_SQL)


def test_levels_add_up(spark, sf0001):
    sums = {}
    for r in reports.sales_report(spark, sf0001).collect():
        old = sums.get(r.level, (0, 0, 0, 0))
        sums[r.level] = tuple(a + b for a, b in zip(old, (r.orders, r.items, r.revenue, r.unpriced)))
    assert len(sums) == 4 and len(set(sums.values())) == 1
