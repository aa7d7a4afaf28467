"""Order-request validation, defaults and id assignment against Python rules."""

import json
import re
from decimal import Decimal

from pyspark.sql import functions as F

from larder.operators import ingest
from larder.plans import ingest as ingest_jobs

INT_FIELDS = ("customer_id", "restaurant_id", "menu_item_id", "quantity")


def py_integer(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() and -(2**63) <= v < 2**63 else None
    if isinstance(v, str):
        m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v)
        if m:
            n = int(m.group(1))
            return n if -(2**63) <= n < 2**63 else None
    return None


def py_errors(body, rules="api"):
    try:
        obj = json.loads(body, parse_float=Decimal) if body else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict) or not re.match(r"^[ \t\n\r]*\{", body):
        return ["invalid_json"]
    errors = []
    for f in INT_FIELDS:
        if f not in obj:
            errors.append(f"{f}:missing")
        elif py_integer(obj[f]) is None:
            errors.append(f"{f}:type")
        elif rules == "form" and py_integer(obj[f]) == 0:
            errors.append(f"{f}:zero")
    d = obj.get("description")
    if "description" not in obj:
        errors.append("description:missing")
    elif not isinstance(d, str):
        errors.append("description:type")
    elif rules == "form" and re.fullmatch(r"[ \t\r\n]*", d):
        errors.append("description:blank")
    return sorted(errors)


# Made-up request bodies: text numbers, fractions, booleans, nulls, renamed
# and missing keys, out-of-range numbers, blank and broken bodies.
BODIES = [
    '{"customer_id": 1, "restaurant_id": 2, "menu_item_id": 3, "quantity": 1, "description": "ok"}',
    '{"customer_id": " 12 ", "restaurant_id": "+2", "menu_item_id": 3.0, "quantity": 0, "description": "  \\t"}',
    '{"customer_id": 1.5, "restaurant_id": true, "menu_item_id": null, "Quantity": 2, "description": null}',
    '{"customer_id": 99999999999999999999, "restaurant_id": "1e3", "menu_item_id": -4, "quantity": -1, "description": 5}',
    '{"customer_id": 0, "restaurant_id": 0, "menu_item_id": 0, "quantity": 2, "description": "", "extra": 1}',
    '{"customer_id": 1, "restaurant_id": 2',
    '{"customer_id": 1, "restaurant_id": 2, "menu_item_id": 3, "quantity": 1, "description": "ok"} and more',
    '{"customer_id": "x", "customer_id": 1, "restaurant_id": 2, "menu_item_id": 3, "quantity": 1, "description": "ok"}',
    '{"customer_id": 12345678901234567.5, "restaurant_id": -9223372036854775808.0, "menu_item_id": 3000000000, "quantity": 1e3, "description": ""}',
    "[1, 2]",
    "",
    None,
]


def requests(spark):
    rows = [(i, "2025-06-27 00:00:00", "form", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "request_id long, received_at string, channel string, body string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )


def test_api_and_form_rules_match_python(spark):
    for rules in ("api", "form"):
        got = {r.request_id: (r.valid, r.errors) for r in ingest.validate(requests(spark), rules).collect()}
        for i, body in enumerate(BODIES):
            want = py_errors(body, rules)
            assert got[i] == (not want, want), (rules, body)


def test_defaults_only_for_absent_quantity(spark):
    bodies = ['{"quantity": null}', '{"description": "x"}', '{"Quantity": 4}', '{"quantity": " 7"}', "[]"]
    rows = [(i, "2025-06-27 00:00:00", "api", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at string, channel string, body string")
    df = df.withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {r.request_id: r.quantity for r in ingest.apply_defaults(ingest.parsed_requests(df)).collect()}
    assert got == {0: None, 1: 1, 2: 1, 3: 7}


def test_assigned_ids_follow_arrival_order(spark, sf001):
    got = ingest_jobs.assign_order_ids(spark, sf001).collect()
    req = {r.request_id: r.received_at for r in ingest_jobs.read_table(spark, sf001, "order_requests").collect()}
    start = max(r.id for r in ingest_jobs.read_table(spark, sf001, "food_orders").select("id").collect())
    ordered = sorted(got, key=lambda r: (req[r.request_id], r.request_id))
    assert [r.order_id for r in ordered] == list(range(start + 1, start + 1 + len(got)))


def test_bulk_insert_matches_validation_and_parents(spark, sf001):
    result = {r.request_id: r for r in ingest_jobs.orders_bulk_insert(spark, sf001).collect()}
    api = {r.request_id: r.errors for r in ingest_jobs.validate_requests_api(spark, sf001).collect()}
    assert set(result) == set(api)
    for rid, r in result.items():
        if api[rid]:
            assert r.status == "rejected" and r.errors == api[rid] and r.order_id is None
        else:
            assert all(e.endswith(":no_parent") for e in r.errors)
            assert (r.status == "inserted") == (not r.errors)


def test_rules_match_python_on_logged_requests(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        bodies = {r.request_id: r.body for r in ingest_jobs.read_table(spark, d, "order_requests").collect()}
        for rules, job in (("api", ingest_jobs.validate_requests_api), ("form", ingest_jobs.validate_requests_form)):
            got = {r.request_id: r.errors for r in job(spark, d).collect()}
            assert got == {rid: py_errors(b, rules) for rid, b in bodies.items()}, (folder, rules)


def test_defaults_match_python_on_logged_requests(spark, sf001):
    bodies = {r.request_id: r.body for r in ingest_jobs.read_table(spark, sf001, "order_requests").collect()}
    want = {}
    for rid, body in bodies.items():
        try:
            obj = json.loads(body, parse_float=Decimal) if body else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not re.match(r"^[ \t\n\r]*\{", body):
            continue
        want[rid] = py_integer(obj["quantity"]) if "quantity" in obj else 1
    got = {r.request_id: r.quantity for r in ingest_jobs.apply_defaults(spark, sf001).collect()}
    assert got == want
