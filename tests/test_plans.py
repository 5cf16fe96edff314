"""Plan shape: filters reach the scan, top-k stays bounded, no Python in reports."""

from __future__ import annotations

from tillsight.operators import quality, reports, summaries
from tillsight.plans import jobs


def test_plans_stay_in_the_jvm_and_push_down(spark, sf001):
    fact = jobs.fact(spark, sf001)
    promo_plan = summaries.promo_effectiveness(fact)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(promotion), Not(EqualTo(promotion,None))]" in promo_plan
    top_plan = reports.top_customers(fact)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top_plan
    # Labels beyond ASCII take another way than the rest; both come from one aggregation, once it has run.
    variants = quality.label_variants(fact)
    variants.collect()
    run = variants._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert (run.count("FileScan"), run.count("ReusedExchange")) == (1, 1)
    for df in (reports.loyalty_score(fact, "2024-06-01"), reports.promo_response(fact), reports.city_metrics(summaries.daily_city_metrics(fact))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = reports.payment_metrics(fact)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<total_items:bigint,total_cost:decimal(12,2),payment_method:string>" in scan


def test_yearly_top_k_limits_before_the_shuffle(spark, sf001):
    df = jobs.top_customers_by_year(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_landing_parse_runs_without_python(spark, sf001):
    from tillsight.operators.landing import validate_landing_rows

    plan = validate_landing_rows(jobs.landing_files(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
