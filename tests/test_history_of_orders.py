"""Order versions, retention and weekly word clouds against plain Python and SQL."""

import datetime
from collections import Counter

from larder.operators import audit, cdc, history, wordcloud
from larder.plans import audits, inputs, reports
from larder.sources.tables import ORDERS, SCHEMAS, read_table
from tests.events import message, records_frame
from tests.helpers import assert_same


def test_versions_of_made_up_orders(spark):
    """Made-up events: equal rows in a row, a delete between equal ones, a late copy, two at one position."""
    values = [
        message("c", 1, 10), message("u", 1, 20), message("u", 1, 30, quantity=2), message("d", 1, 40), message("d", 1, 45),
        message("u", 1, 50, quantity=2), message("u", 1, 20), message("d", 2, 5), message("c", 3, 7), message("u", 3, 7, quantity=9),
        message("x", 3, 8, quantity=4), message("c", 4, None), message("c", 5, 60, created_us=1_000_001), message("u", 5, 61, created_us=1_900_000),
        None, b"{broken",
    ]
    records = records_frame(spark, [(0, i, v) for i, v in enumerate(values)])
    versions = history.order_versions(audit.committed_events(records.union(records)))
    got = sorted((r.order_id, r.from_lsn, r.to_lsn or 0, r.quantity) for r in versions.collect())
    assert got == [(1, 10, 30, 1), (1, 30, 40, 2), (1, 50, 0, 2), (3, 7, 0, 9), (5, 60, 0, 1)]
    assert history.order_versions(audit.committed_events(records.limit(0))).count() == 0


def test_versions_give_the_live_orders_of_any_position(spark, sf0001):
    versions = audits.order_versions(spark, sf0001).cache()
    events = cdc.order_events(inputs.order_records(spark, sf0001)).filter("lsn is not null")
    for lsn in events.approxQuantile("lsn", [0.2, 0.7, 1.0], 0.01):
        want = cdc.live_orders(events.filter(f"lsn <= {int(lsn)}")).select("order_id", *history.ORDER_COLUMNS)
        got = history.orders_at(versions, int(lsn))
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    versions.unpersist()


def test_retention_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(reports.customer_retention(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", reports.CUSTOMER_RETENTION_SQL)


def _check_periods(orders, got):
    """Counts within 1 percent, and no word missing that is clearly among the first twenty."""
    days = {}
    for day, words in orders:
        days.setdefault(day, Counter()).update(words)
    periods = {}
    for r in got:
        periods.setdefault(r.period_end, []).append(r)
    for end in days:
        true = sum((days.get(end - datetime.timedelta(d), Counter()) for d in range(7)), Counter())
        rows = sorted(periods.pop(end, []), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, min(20, len(true)) + 1))
        assert [(r["count"], r.word) for r in rows] == sorted(((r["count"], r.word) for r in rows), key=lambda x: (-x[0], x[1]))
        assert all(abs(r["count"] - true[r.word]) <= 0.01 * true[r.word] for r in rows)
        kth = sorted(true.values(), reverse=True)[:20][-1] if true else 0
        assert {w for w, n in true.items() if n > 1.02 * kth} <= {r.word for r in rows}
    assert not periods


def test_weekly_clouds_from_daily_summaries(spark, sf0001):
    orders = read_table(spark, sf0001, ORDERS)
    tokens = wordcloud.without_stop_words(wordcloud.tokenize(orders.withColumnRenamed("id", "order_id")))
    dated = tokens.join(orders.selectExpr("id order_id", "to_date(created_at) day"), "order_id").filter("day is not null")
    _check_periods([(r.day, r.words) for r in dated.collect()], reports.word_cloud_by_week(spark, sf0001).collect())


def test_rare_words_leave_the_summaries_but_not_the_counts(spark):
    """Made-up texts whose words grow rarer, on days that differ in size and in words."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows, orders = [], []
    for d in range(9):
        day = datetime.date(2025, 5, 1 + d)
        for w in range(60):
            word = "w" + letters[(w + 3 * d) % 26] + letters[w // 26]
            text = (word + " ") * (3000 * (1 + d % 3) // (1 + w) ** 2)
            rows.append((len(rows), None, None, None, 1, text, datetime.datetime(day.year, day.month, day.day, 12)))
            orders.append((day, text.split()))
    summaries = wordcloud.daily_summaries(spark.createDataFrame(rows, SCHEMAS[ORDERS]), tolerance=0.009).cache()
    _check_periods(orders, wordcloud.period_words(summaries).collect())
    shorter = wordcloud.daily_summaries(spark.createDataFrame(rows, SCHEMAS[ORDERS]), tolerance=7.0)
    assert 0 < shorter.count() < summaries.count()
