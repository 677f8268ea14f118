"""Prediction jobs are judged on held-out orders; the shrunk late rate against a brute-force version."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from porchlight.operators.models import holdout_auc
from porchlight.plans import models, sellers
from tests.conftest import duck, table_root, write_rows


@pytest.mark.parametrize("root_name", ["sf0.01"])
def test_low_score_model_separates_on_holdout(spark, root_name):
    scored = models.low_score_scores(spark, table_root(root_name))
    assert holdout_auc(scored, "is_low") >= 0.65
    out = models.low_score_model(spark, table_root(root_name))
    assert out.where("p_low < 0 OR p_low > 1 OR p_low IS NULL").count() == 0
    assert out.count() == out.select("order_id").distinct().count()


def test_late_delivery_model_beats_chance(spark):
    scored = models.late_delivery_scores(spark, table_root("sf0.01"))
    assert holdout_auc(scored, "is_late") > 0.6


def test_features_of_a_handoff_ignore_what_comes_later(spark, scratch):
    # Made-up orders of one seller: "a" arrives late before "b" is handed over, "c" on the day of b's handoff or later.
    def features(c_delivered):
        times = {"a": ("02", "09"), "b": ("10", "20"), "c": ("03", c_delivered)}
        orders = [
            (i, "c", "delivered", "2018-01-01 08:00:00", "2018-01-01 09:00:00", f"2018-01-{handoff} 08:00:00", f"2018-01-{arrival} 08:00:00", "2018-01-05 00:00:00", datetime(2018, 3, 1))
            for i, (handoff, arrival) in times.items()
        ]
        write_rows(spark, scratch, "shop_orders", orders)
        write_rows(spark, scratch, "buyers", [("c", "p", "SP")])
        write_rows(spark, scratch, "merchants", [("s", "SP")])
        write_rows(spark, scratch, "order_lines", [(i, "s", 1.0, 1.0) for i in times], "order_id string, seller_id string, price double, freight_value double")
        payments = "order_id string, payment_type string, payment_installments int"
        write_rows(spark, scratch, "order_payments", [("a", "boleto", 1)], payments)
        return {r["order_id"]: r for r in models.late_delivery_features(spark, scratch, smoothing=1.0).collect()}

    late, later = features("10"), features("30")
    for order in "ab":
        assert late[order] == later[order]
    assert late["a"]["seller_late_rate"] == 0.0 and late["b"]["seller_late_rate"] == 1.0
    in_time = features("04")
    assert in_time["a"] == late["a"] and in_time["b"]["seller_late_rate"] == pytest.approx(0.5)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_shrunk_late_rate_matches_brute_force(spark, root_name):
    root = table_root(root_name)
    got = sellers.seller_late_rate_shrunk(spark, root).toPandas().set_index("seller_id").sort_index()
    from porchlight.plans.context import METRICS_CTE_SQL

    raw = duck(root).execute(
        METRICS_CTE_SQL
        + """SELECT l.seller_id, count(*) AS n, count(*) FILTER (WHERE delivery_delta > 0) AS k
        FROM order_lines l JOIN metrics m USING (order_id) GROUP BY 1"""
    ).df().set_index("seller_id").sort_index()
    mu = raw.k.sum() / raw.n.sum()
    rate = raw.k / raw.n
    noise = (1.0 / raw.n).mean()
    between = (((rate - rate.mean()) ** 2).mean() - mu * (1 - mu) * noise) / (1 - noise)
    strength = mu * (1 - mu) / between - 1 if between > 0 else None
    if strength is not None and strength <= 0:
        strength = None
    expected = (raw.k + mu * strength) / (raw.n + strength) * 100 if strength else pd.Series(mu * 100, index=raw.index)
    assert list(got.index) == list(raw.index)
    assert (got.row_count == raw.n).all() and (got.late_count == raw.k).all()
    assert ((got.shrunk_pct_delayed - expected).abs() < 1e-9).all()
    small = got[got.row_count <= 2]
    assert ((small.shrunk_pct_delayed - mu * 100).abs() <= (small.pct_delayed - mu * 100).abs() + 1e-9).all()


def test_shrinking_recovers_a_known_prior(spark):
    # Simulated sellers: late rates from Beta(2, 18), so the prior's strength is 20.
    r = np.random.default_rng(4)
    n = r.integers(1, 30, 40_000)
    rows = pd.DataFrame({"seller_id": np.arange(len(n)).astype(str), "row_count": n, "late_count": r.binomial(n, r.beta(2, 18, len(n)))})
    strength = sellers.shrink_late_rates(spark.createDataFrame(rows)).first()["prior_strength"]
    assert 18 < strength < 22
