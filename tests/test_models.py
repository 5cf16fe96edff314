"""Model jobs checked by their laws rather than fixed outputs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillsight.plans import jobs
from tillsight.operators.promo_model import area_under_roc


def test_kmeans_laws(spark, sf001):
    rows = jobs.customer_segments_kmeans(spark, sf001).collect()
    segments = {r.segment for r in rows}
    assert segments == {0, 1, 2, 3}
    centres = {}
    for s in segments:
        members = [r for r in rows if r.segment == s]
        mean = [sum(getattr(r, f) for r in members) / len(members) for f in ("f1", "f2", "f3")]
        centre = (members[0].c1, members[0].c2, members[0].c3)
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(mean, centre))
        centres[s] = centre
    for r in rows:
        d = {s: sum((x - c) ** 2 for x, c in zip((r.f1, r.f2, r.f3), cs)) for s, cs in centres.items()}
        best = min(d.values())
        assert r.segment == min(s for s, v in d.items() if v == best)
    # Features are standardized over customers.
    f1 = [r.f1 for r in rows]
    assert math.isclose(sum(f1) / len(f1), 0.0, abs_tol=1e-9)


def test_promo_model_auc_and_consistency(spark, sf001):
    scored = jobs.promo_uptake_model(spark, sf001)
    assert area_under_roc(scored.withColumn("_y", F.col("label").cast("double"))) >= 0.60
    tx = jobs.fact(spark, sf001).filter(F.col("transaction_ts") >= F.lit("2023-07-01").cast("timestamp_ntz"))
    assert scored.count() == tx.count()
    keyed = scored.join(
        tx.select("transaction_id", "transaction_ts", "customer_category", "store_type", "season").distinct(),
        ["transaction_id", "transaction_ts"],
    )
    spread = keyed.groupBy("customer_category", "store_type", "season").agg(
        (F.max("probability") - F.min("probability")).alias("d")
    )
    assert spread.filter(F.col("d") > 1e-12).count() == 0
