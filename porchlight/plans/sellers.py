"""Seller analyses: late rates, seller-level correlation, scorecards and delay legs.

Order lines name the seller. Joins between lines, current orders and reviews
are all on order_id, so they share one hash partitioning; per-seller
aggregations are partial before their shuffle, which keeps a seller that
holds a large share of all lines from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.functions.times import day_diff, parse_time
from porchlight.operators.orders import APPROVED, CARRIER, DELIVERED, PURCHASED
from porchlight.operators.ranking import descending_position, rank_within
from porchlight.operators.rolling import trailing_scorecard
from porchlight.operators.scorecard import scorecard
from porchlight.operators.variance import group_means
from porchlight.plans.context import METRICS_CTE_SQL, MarketData, pearson_sql, rounded_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

# Platform late rate (percent of lines) and the factor above which a seller is flagged.
PLATFORM_LATE_PCT = 9.6
UNDERPERFORMER_FACTOR = 1.5
# A seller needs more than this many lines to be judged.
MIN_LINES_EXCLUSIVE = 10


# ---------------------------------------------------------------- operators


def late_rate(lines_with_delta: DataFrame, keys: list[str]) -> DataFrame:
    """row_count and unrounded pct_delayed per group; NULL deltas count as not late."""
    n = F.count(F.lit(1))
    return lines_with_delta.groupBy(*keys).agg(
        n.alias("row_count"),
        (F.count_if(F.col("delivery_delta") > 0) * F.lit(100.0) / n).alias("pct_delayed"),
    )


def underperformers(
    rates: DataFrame,
    baseline_pct: float | None = PLATFORM_LATE_PCT,
    factor: float = UNDERPERFORMER_FACTOR,
    min_rows_exclusive: int = MIN_LINES_EXCLUSIVE,
) -> DataFrame:
    """Groups above factor x baseline (double arithmetic) with enough rows, worst first.

    ``baseline_pct=None`` measures the baseline from the same rows: late rows
    over all rows of every group, in percent.
    """
    if baseline_pct is None:
        measured = rates.agg(
            F.sum(F.col("pct_delayed") * F.col("row_count")) / F.sum("row_count")
        ).scalar()
        cutoff = F.lit(float(factor)) * measured
    else:
        cutoff = F.lit(float(factor)) * F.lit(float(baseline_pct))
    return (
        rates.where((F.col("row_count") > min_rows_exclusive) & (F.col("pct_delayed") > cutoff))
        .select("seller_id", "pct_delayed")
        .orderBy(F.col("pct_delayed").desc(), F.col("seller_id").asc())
    )


def _lines_with_delta(data: MarketData) -> DataFrame:
    return data.table("order_lines").select("order_id", "seller_id").join(
        data.metrics().select("order_id", "delivery_delta"), "order_id"
    )


def _seller_means(data: MarketData, grain: str = "row") -> DataFrame:
    """Seller means over review-line rows (``grain='row'``) or over distinct reviewed orders.

    The row grain weighs an order by its lines times its reviews, as the
    published seller figures did; ``grain='order'`` counts each reviewed
    order of a seller once, with the order's mean score.
    """
    lines = data.table("order_lines").select("order_id", "seller_id")
    if grain == "row":
        rows = (
            data.metrics()
            .select("order_id", "delivery_delta")
            .join(data.table("order_reviews").select("order_id", "review_score"), "order_id")
            .join(lines, "order_id")
        )
        score = "review_score"
    elif grain == "order":
        reviewed = data.facts().join(data.table("order_reviews").select("order_id").distinct(), "order_id")
        rows = reviewed.select("order_id", "delivery_delta", "order_mean_score").join(lines.distinct(), "order_id")
        score = "order_mean_score"
    else:
        raise ValueError(f"grain must be 'row' or 'order', not {grain!r}")
    return group_means(rows, ["seller_id"], {"avg_delivery_delta": "delivery_delta", "avg_review_score": score})


# ---------------------------------------------------------------- jobs


def seller_means(spark: SparkSession, root: str, grain: str = "row") -> DataFrame:
    """Mean delivery delta and review score per seller over every review-line pair.

    ``grain='order'`` counts each reviewed order of a seller once instead.
    """
    return _seller_means(MarketData(spark, root), grain)


SELLER_ROWS_SQL = """, seller_rows AS (
    SELECT l.seller_id, m.delivery_delta, r.review_score
    FROM metrics m JOIN order_reviews r USING (order_id) JOIN order_lines l USING (order_id)),
seller_means AS (
    SELECT seller_id, avg(delivery_delta) AS avg_delivery_delta, avg(review_score) AS avg_review_score
    FROM seller_rows GROUP BY seller_id)
"""

SELLER_MEANS_SQL = METRICS_CTE_SQL + SELLER_ROWS_SQL + "SELECT * FROM seller_means"


def seller_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between sellers' mean delta and mean score, each seller once."""
    means = _seller_means(MarketData(spark, root))
    return means.agg(pearson_r("avg_delivery_delta", "avg_review_score").alias("corr_seller_delta_vs_review"))


SELLER_CORRELATION_SQL = (
    METRICS_CTE_SQL
    + SELLER_ROWS_SQL
    + f"SELECT {pearson_sql('avg_delivery_delta', 'avg_review_score')} AS corr_seller_delta_vs_review FROM seller_means"
)


def seller_late_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of each seller's order lines delivered after the promised date."""
    return late_rate(_lines_with_delta(MarketData(spark, root)), ["seller_id"])


LATE_RATE_CTE_SQL = """, late_rates AS (
    SELECT l.seller_id, count(*) AS row_count,
        count(*) FILTER (WHERE m.delivery_delta > 0) * 100.0 / count(*) AS pct_delayed
    FROM order_lines l JOIN metrics m USING (order_id) GROUP BY l.seller_id)
"""

SELLER_LATE_RATE_SQL = METRICS_CTE_SQL + LATE_RATE_CTE_SQL + "SELECT * FROM late_rates"


def underperforming_sellers(
    spark: SparkSession, root: str, baseline_pct: float | None = PLATFORM_LATE_PCT
) -> DataFrame:
    """Sellers late on more than 1.5 x 9.6% of lines, with more than 10 lines, worst first.

    ``baseline_pct=None`` replaces the published 9.6% platform rate with the
    rate measured on the same lines.
    """
    return underperformers(late_rate(_lines_with_delta(MarketData(spark, root)), ["seller_id"]), baseline_pct)


UNDERPERFORMING_SELLERS_SQL = (
    METRICS_CTE_SQL
    + LATE_RATE_CTE_SQL
    + """SELECT seller_id, pct_delayed FROM late_rates
WHERE row_count > 10 AND pct_delayed > CAST(1.5 AS DOUBLE) * CAST(9.6 AS DOUBLE)
ORDER BY pct_delayed DESC, seller_id"""
)


def seller_volume(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Sellers with fewer than ``threshold`` distinct orders, and the rest."""
    lines = MarketData(spark, root).table("order_lines")
    per_seller = lines.select("seller_id", "order_id").distinct().groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    band = F.when(F.col("orders") < threshold, F.lit(f"under_{threshold}")).otherwise(F.lit(f"{threshold}_or_more"))
    return per_seller.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("seller_count"))


SELLER_VOLUME_SQL = """SELECT CASE WHEN n < 10 THEN 'under_10' ELSE '10_or_more' END AS band, count(*) AS seller_count
FROM (SELECT seller_id, count(DISTINCT order_id) AS n FROM order_lines GROUP BY seller_id) GROUP BY 1"""


def seller_ranking(spark: SparkSession, root: str, min_rows: int = MIN_LINES_EXCLUSIVE + 1) -> DataFrame:
    """Sellers with at least ``min_rows`` lines ranked by late rate within their state."""
    data = MarketData(spark, root)
    rates = late_rate(_lines_with_delta(data), ["seller_id"]).where(F.col("row_count") >= min_rows)
    with_state = rates.join(data.table("merchants").select("seller_id", "seller_state"), "seller_id")
    ranked = rank_within(with_state, ["seller_state"], "pct_delayed", "late_rank")
    return ranked.select("seller_id", "seller_state", "row_count", "pct_delayed", "late_rank")


SELLER_RANKING_SQL = (
    METRICS_CTE_SQL
    + LATE_RATE_CTE_SQL
    + """SELECT r.seller_id, s.seller_state, r.row_count, r.pct_delayed,
    CAST(rank() OVER (PARTITION BY s.seller_state ORDER BY r.pct_delayed DESC) AS INTEGER) AS late_rank
FROM late_rates r JOIN merchants s USING (seller_id) WHERE r.row_count >= 11"""
)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Orders, late share, mean delta and mean order score per seller, without fan-out."""
    data = MarketData(spark, root)
    return scorecard(data.table("order_lines"), data.facts(), ["seller_id"])


def scorecard_select_sql(keys: str) -> str:
    """Scorecard aggregates over a ``pairs`` CTE of distinct (group, order) rows with facts."""
    return f"""SELECT {keys}, count(*) AS order_count,
    {rounded_sql('100 * count(*) FILTER (WHERE delivery_delta > 0)', 'count(*)', 1)} AS pct_delayed,
    {rounded_sql('sum(delivery_delta)', 'count(delivery_delta)', 1)} AS avg_delivery_delta,
    {rounded_sql('sum(order_mean_score)', 'count(order_mean_score)', 2)} AS avg_review_score
FROM pairs GROUP BY {keys}"""


SELLER_SCORECARD_SQL = (
    METRICS_CTE_SQL
    + """, pairs AS (SELECT DISTINCT l.seller_id, f.order_id, f.delivery_delta, f.order_mean_score
    FROM order_lines l JOIN facts f USING (order_id))
"""
    + scorecard_select_sql("seller_id")
)


def seller_delay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: mean dispatch and carrier-transit days of its orders, and late orders."""
    data = MarketData(spark, root)
    legs = (
        data.metrics()
        .where(F.col(APPROVED).isNotNull() & F.col(CARRIER).isNotNull() & F.col(DELIVERED).isNotNull())
        .select(
            "order_id",
            "delivery_delta",
            day_diff(CARRIER, APPROVED).alias("dispatch"),
            day_diff(DELIVERED, CARRIER).alias("transit"),
        )
    )
    pairs = data.table("order_lines").select("seller_id", "order_id").join(legs, "order_id").distinct()
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        round_ratio(F.sum("dispatch"), F.count("dispatch"), 1).alias("avg_dispatch_days"),
        round_ratio(F.sum("transit"), F.count("transit"), 1).alias("avg_transit_days"),
        F.count_if(F.col("delivery_delta") > 0).alias("late_count"),
    )


SELLER_DELAY_ATTRIBUTION_SQL = (
    METRICS_CTE_SQL
    + f""", pairs AS (SELECT DISTINCT l.seller_id, m.order_id, m.delivery_delta,
        date_diff('day', CAST(m.order_approved_at AS DATE), CAST(m.order_delivered_carrier_date AS DATE)) AS dispatch,
        date_diff('day', CAST(m.order_delivered_carrier_date AS DATE), CAST(m.order_delivered_customer_date AS DATE)) AS transit
    FROM order_lines l JOIN metrics m USING (order_id)
    WHERE m.order_approved_at IS NOT NULL AND m.order_delivered_carrier_date IS NOT NULL
      AND m.order_delivered_customer_date IS NOT NULL)
SELECT seller_id, count(*) AS order_count,
    {rounded_sql('sum(dispatch)', 'count(dispatch)', 1)} AS avg_dispatch_days,
    {rounded_sql('sum(transit)', 'count(transit)', 1)} AS avg_transit_days,
    count(*) FILTER (WHERE delivery_delta > 0) AS late_count
FROM pairs GROUP BY seller_id"""
)


def seller_shipping_limit_breach(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: lines handed to the carrier after their shipping limit (the seller's own delay)."""
    data = MarketData(spark, root)
    lines = data.table("order_lines").select(
        "order_id", "seller_id", parse_time("shipping_limit_date").alias("limit_at")
    )
    joined = lines.join(data.typed_orders().select("order_id", CARRIER), "order_id")
    checked = F.col("limit_at").isNotNull() & F.col(CARRIER).isNotNull()
    breach = F.count_if(checked & (F.col(CARRIER) > F.col("limit_at")))
    n_checked = F.count_if(checked)
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        n_checked.alias("checked_count"),
        breach.alias("breach_count"),
        round_ratio(breach * F.lit(100), n_checked, 1).alias("pct_breach"),
    )


SELLER_SHIPPING_LIMIT_BREACH_SQL = (
    METRICS_CTE_SQL
    + f""", checked AS (
    SELECT l.seller_id,
        CASE WHEN regexp_full_match(l.shipping_limit_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
             THEN coalesce(try_strptime(l.shipping_limit_date, '%Y-%m-%d %H:%M:%S'), try_strptime(l.shipping_limit_date, '%Y-%m-%d')) END AS limit_at,
        t.order_delivered_carrier_date AS carrier_at
    FROM order_lines l JOIN typed_orders t USING (order_id))
SELECT seller_id, count(*) AS line_count,
    count(*) FILTER (WHERE limit_at IS NOT NULL AND carrier_at IS NOT NULL) AS checked_count,
    count(*) FILTER (WHERE carrier_at > limit_at) AS breach_count,
    {rounded_sql('100 * count(*) FILTER (WHERE carrier_at > limit_at)', 'count(*) FILTER (WHERE limit_at IS NOT NULL AND carrier_at IS NOT NULL)', 1)} AS pct_breach
FROM checked GROUP BY seller_id"""
)


def seller_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The seller analysis end to end: a platform row with the seller-level r, then the
    underperformers with their position (1 = worst, ties by seller_id).

    The underperformer list is written as ``<out>/underperforming_sellers``.
    """
    out = out or work_dir(spark, "seller_report")
    data = MarketData(spark, root)
    flagged = underperformers(late_rate(_lines_with_delta(data), ["seller_id"]))
    write_table(flagged, f"{out}/underperforming_sellers")
    written = spark.read.parquet(f"{out}/underperforming_sellers")
    positioned = descending_position(written, "pct_delayed", "seller_id", "late_position")
    sellers = positioned.select(
        "seller_id", "late_position", "pct_delayed", F.lit(None).cast("double").alias("corr_seller_delta_vs_review")
    )
    platform = (
        _seller_means(data)
        .agg(pearson_r("avg_delivery_delta", "avg_review_score").alias("corr_seller_delta_vs_review"))
        .select(
            F.lit(None).cast("string").alias("seller_id"),
            F.lit(None).cast("int").alias("late_position"),
            F.lit(None).cast("double").alias("pct_delayed"),
            "corr_seller_delta_vs_review",
        )
    )
    return platform.unionByName(sellers)


SELLER_REPORT_SQL = (
    METRICS_CTE_SQL
    + SELLER_ROWS_SQL
    + LATE_RATE_CTE_SQL
    + f"""SELECT NULL AS seller_id, NULL::INTEGER AS late_position, NULL::DOUBLE AS pct_delayed,
    {pearson_sql('avg_delivery_delta', 'avg_review_score')} AS corr_seller_delta_vs_review FROM seller_means
UNION ALL
SELECT seller_id, CAST(row_number() OVER (ORDER BY pct_delayed DESC, seller_id) AS INTEGER), pct_delayed, NULL
FROM late_rates WHERE row_count > 10 AND pct_delayed > CAST(1.5 AS DOUBLE) * CAST(9.6 AS DOUBLE)"""
)


def seller_late_rate_shrunk(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per seller shrunk toward the platform rate by a fitted Beta prior.

    Each seller's late lines k out of n lines are modelled as binomial with a
    seller rate drawn from Beta(alpha, beta). The prior is fitted by the
    method of moments over sellers: its mean is the platform rate, and its
    variance is the spread of seller rates left after removing the binomial
    noise expected from their line counts. The shrunk rate is the posterior
    mean (k + alpha) / (n + alpha + beta), so a seller with few lines stays
    near the platform rate and small sellers can be ranked with large ones.
    When sellers vary no more than noise explains, every rate shrinks to
    the platform rate.
    """
    lines = _lines_with_delta(MarketData(spark, root))
    return shrink_late_rates(
        lines.groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("delivery_delta") > 0).alias("late_count")
        )
    )


def shrink_late_rates(per_seller: DataFrame) -> DataFrame:
    """Shrunk late rates from (seller_id, row_count, late_count).

    The binomial noise of a seller is rate * (1 - rate) / n. Averaged over the
    prior, rate * (1 - rate) is mu * (1 - mu) less the prior's variance, so the
    spread left after removing mu * (1 - mu) * avg(1/n) is that variance times
    1 - avg(1/n).
    """
    rate = F.col("late_count") / F.col("row_count")
    fit = per_seller.agg(
        (F.sum("late_count") / F.sum("row_count")).alias("mu"),
        F.var_pop(rate).alias("spread"),
        F.avg(F.lit(1.0) / F.col("row_count")).alias("inv_n"),
    )
    # One scalar subquery carries the three fitted moments; it is placed in a column
    # once so the expressions below refer to that column, not to copies of the subquery.
    per_seller = per_seller.withColumn("_prior", fit.select(F.struct("mu", "spread", "inv_n")).scalar())
    mu, spread, inv_n = F.col("_prior.mu"), F.col("_prior.spread"), F.col("_prior.inv_n")
    between = F.when(inv_n < 1, (spread - mu * (F.lit(1.0) - mu) * inv_n) / (F.lit(1.0) - inv_n))
    # Prior strength alpha + beta; NULL means "no spread beyond noise": shrink fully.
    strength = F.when(between > 0, mu * (F.lit(1.0) - mu) / between - F.lit(1.0))
    strength = F.when(strength > 0, strength)
    shrunk = F.when(
        strength.isNull(), mu * F.lit(100.0)
    ).otherwise((F.col("late_count") + mu * strength) / (F.col("row_count") + strength) * F.lit(100.0))
    return per_seller.select(
        "seller_id",
        "row_count",
        "late_count",
        (rate * F.lit(100.0)).alias("pct_delayed"),
        shrunk.alias("shrunk_pct_delayed"),
        (mu * F.lit(100.0)).alias("platform_pct_delayed"),
        strength.alias("prior_strength"),
    )


def rolling_delivery_metrics(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day scorecard per seller for each purchase day on which it received orders.

    Pairs are distinct (seller, order) with a valid purchase time; a day's
    scorecard covers the seller's pairs purchased from day - (days - 1)
    through that day.
    """
    data = MarketData(spark, root)
    facts = data.facts().where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        F.col("order_purchase_timestamp").cast("date").alias("purchase_day"),
        "delivery_delta",
        "order_mean_score",
    )
    pairs = data.table("order_lines").select("seller_id", "order_id").join(facts, "order_id").distinct()
    return trailing_scorecard(pairs, "seller_id", "purchase_day", days)


ROLLING_DELIVERY_METRICS_SQL = (
    METRICS_CTE_SQL
    + f""", pairs AS (SELECT DISTINCT l.seller_id, f.order_id, CAST(f.order_purchase_timestamp AS DATE) AS purchase_day,
        f.delivery_delta, f.order_mean_score
    FROM order_lines l JOIN facts f USING (order_id) WHERE f.order_purchase_timestamp IS NOT NULL),
days AS (SELECT DISTINCT seller_id, purchase_day FROM pairs)
SELECT d.seller_id, d.purchase_day, count(*) AS order_count,
    {rounded_sql('100 * count(*) FILTER (WHERE p.delivery_delta > 0)', 'count(*)', 1)} AS pct_delayed,
    {rounded_sql('sum(p.delivery_delta)', 'count(p.delivery_delta)', 1)} AS avg_delivery_delta,
    {rounded_sql('sum(p.order_mean_score)', 'count(p.order_mean_score)', 2)} AS avg_review_score
FROM days d JOIN pairs p ON p.seller_id = d.seller_id
    AND p.purchase_day BETWEEN d.purchase_day - INTERVAL 29 DAY AND d.purchase_day
GROUP BY d.seller_id, d.purchase_day"""
)


def underperformer_follow_up(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Month by month, how sellers did who were underperforming, were not, or had too few lines to tell.

    A seller's group in a month follows from its earlier lines, of which those
    count as late that were late and delivered before the month began. Flagged
    sellers that stay late despite interventions show up in pct_delayed. Each month's
    underperforming sellers are written as ``<out>/underperforming_by_month``.
    """
    out = out or work_dir(spark, "underperformer_follow_up")
    data = MarketData(spark, root)
    placed_in, arrived_in = (F.trunc(F.col(c).cast("date"), "month") for c in (PURCHASED, DELIVERED))
    late_in = F.when(F.col("delivery_delta") > 0, F.greatest(placed_in, arrived_in))
    orders = data.metrics().where(F.col(PURCHASED).isNotNull()).select("order_id", placed_in.alias("month"), late_in.alias("late_in"))
    lines = data.table("order_lines").select("order_id", "seller_id").join(orders, "order_id")
    # Lines count in their month, and late ones again in the month in which that was known.
    counted = lines.groupBy("seller_id", "month", "late_in").agg(F.count(F.lit(1)).alias("n"))
    write_table(counted, f"{out}/seller_months")
    counted = spark.read.parquet(f"{out}/seller_months")
    late_lines = F.when(F.col("late_in").isNotNull(), F.col("n")).otherwise(0)
    placed = counted.select("seller_id", "month", "n", late_lines.alias("late"), F.lit(0).alias("arrived_late"))
    none = F.lit(0)
    arrived = counted.where("late_in is not null").select("seller_id", "late_in", none, none, "n")
    months = placed.unionAll(arrived).groupBy("seller_id", "month").agg(*(F.sum(c).alias(c) for c in ("n", "late", "arrived_late")))
    before = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    seen, late = F.coalesce(F.sum("n").over(before), F.lit(0)), F.coalesce(F.sum("arrived_late").over(before), F.lit(0))
    known = months.withColumns({"seen": seen, "seen_late": late}).where("n > 0")
    over = F.try_divide(F.lit(100.0) * F.col("seen_late"), F.col("seen")) > UNDERPERFORMER_FACTOR * PLATFORM_LATE_PCT
    group = F.when(F.col("seen") <= MIN_LINES_EXCLUSIVE, "too_few").when(over, "underperforming").otherwise("other")
    known = known.select("seller_id", F.date_format("month", "yyyy-MM").alias("purchase_month"), group.alias("seller_group"), "n", "late")
    write_table(known, f"{out}/seller_groups")
    known = spark.read.parquet(f"{out}/seller_groups")
    write_table(known.where("seller_group = 'underperforming'").select("purchase_month", "seller_id"), f"{out}/underperforming_by_month")
    return known.groupBy("purchase_month", "seller_group").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum("n").alias("line_count"),
        F.sum("late").alias("late_count"),
        round_ratio(F.sum("late") * 100, F.sum("n"), 1).alias("pct_delayed"),
    )


UNDERPERFORMER_FOLLOW_UP_SQL = (
    METRICS_CTE_SQL
    + f""", seller_lines AS (
    SELECT l.seller_id, date_trunc('month', m.order_purchase_timestamp) AS month, coalesce(m.delivery_delta > 0, false) AS late,
        m.order_delivered_customer_date AS delivered
    FROM order_lines l JOIN metrics m USING (order_id) WHERE m.order_purchase_timestamp IS NOT NULL),
history AS (
    SELECT a.seller_id, a.month, count(b.month) AS seen, count(*) FILTER (WHERE b.late AND b.delivered < a.month) AS seen_late
    FROM (SELECT DISTINCT seller_id, month FROM seller_lines) a
    LEFT JOIN seller_lines b ON a.seller_id = b.seller_id AND b.month < a.month GROUP BY 1, 2)
SELECT strftime(month, '%Y-%m') AS purchase_month,
    CASE WHEN seen <= 10 THEN 'too_few' WHEN 100.0::DOUBLE * seen_late / seen > 1.5::DOUBLE * 9.6::DOUBLE THEN 'underperforming' ELSE 'other' END AS seller_group,
    count(DISTINCT seller_id) AS seller_count, count(*) AS line_count, count(*) FILTER (WHERE late) AS late_count,
    {rounded_sql('100 * count(*) FILTER (WHERE late)', 'count(*)', 1)} AS pct_delayed
FROM seller_lines JOIN history USING (seller_id, month) GROUP BY 1, 2"""
)
