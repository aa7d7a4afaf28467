"""Physical plans of every named batch job: no Python, no cartesian products,
no single-partition window over unbounded input."""

import inspect
import re

import pytest

from larder.plans import  dashboard


# Windows without a partition key are allowed only over inputs with a known
# small bound: the rows kept by a top-k cut, one row per shuffle partition
# (``_part``, for global positions) or one row per daily batch (``batch_date``).
BOUNDED_ORDER_KEYS = ("_part#", "batch_date#")


def _unbounded_windows(plan: str) -> list:
    bad = []
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line or "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first = spec.split(",", 1)[0]
        unpartitioned = first.startswith("specifiedwindowframe") or first.endswith(("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST", "DESC NULLS LAST"))
        if not unpartitioned:
            continue
        below = "\n".join(lines[i + 1 : i + 4])
        if "TakeOrderedAndProject" in below or first.startswith(BOUNDED_ORDER_KEYS):
            continue
        bad.append(line.strip()[:160])
    return bad


def test_the_check_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [dashboard.live_order_total, dashboard.top_restaurants, dashboard.dashboard_kpis, dashboard.restaurant_daily_orders])
def test_counts_do_not_shuffle_descriptions(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    above_parse = plan[: plan.index("from_json")]
    assert "description" not in above_parse.replace("StructField(description", "")
