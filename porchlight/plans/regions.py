"""Regional analyses: buyer and seller geography against delivery and satisfaction.

A city is the pair (state, city) and a zip group adds the zip prefix; text is
compared exactly as stored, so differently written names stay apart. Review
rows join current orders on order_id and buyers on customer_id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.rounding import round_half_away, round_ratio
from porchlight.functions.stats import pearson_r
from porchlight.functions.times import day_diff
from porchlight.operators.orders import CARRIER, DELIVERED
from porchlight.operators.percentiles import nearest_rank_percentiles
from porchlight.operators.scorecard import hierarchy_scorecard, rollup_scorecard, scorecard_aggregates
from porchlight.operators.variance import group_means, variance_of_means
from porchlight.plans.context import CURRENT_ORDERS_SQL, METRICS_CTE_SQL, MarketData, pearson_sql, rounded_sql
from porchlight.plans.sellers import scorecard_select_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table

MEANS = {"avg_review_score": "review_score", "avg_delivery_delta": "delivery_delta"}
BUYER_GEO = ["customer_state", "customer_city", "customer_zip_code_prefix"]
SELLER_GEO = ["seller_state", "seller_city", "seller_zip_code_prefix"]
GEO_LEVELS = ["all", "state", "city", "zip"]


def review_geo_rows(data: MarketData) -> DataFrame:
    """One row per review of a current order, with its delta and the buyer's geography."""
    orders = data.metrics().select("order_id", "customer_id", "delivery_delta")
    return (
        data.table("order_reviews")
        .select("order_id", "review_score")
        .join(orders, "order_id")
        .join(data.table("buyers").select("customer_id", *BUYER_GEO), "customer_id")
    )


def _state_means(data: MarketData) -> DataFrame:
    return group_means(review_geo_rows(data), ["customer_state"], MEANS)


def _city_means(data: MarketData) -> DataFrame:
    return group_means(review_geo_rows(data), ["customer_state", "customer_city"], MEANS)


def state_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and delivery delta per buyer state (over review rows)."""
    return _state_means(MarketData(spark, root))


GEO_ROWS_SQL = """, geo_rows AS (
    SELECT r.review_score, m.delivery_delta, b.customer_state, b.customer_city, b.customer_zip_code_prefix
    FROM order_reviews r JOIN metrics m USING (order_id) JOIN buyers b ON b.customer_id = m.customer_id),
state_means AS (
    SELECT customer_state, avg(review_score) AS avg_review_score, avg(delivery_delta) AS avg_delivery_delta
    FROM geo_rows GROUP BY customer_state),
city_means AS (
    SELECT customer_city, customer_state, avg(review_score) AS avg_review_score, avg(delivery_delta) AS avg_delivery_delta
    FROM geo_rows GROUP BY customer_state, customer_city)
"""

STATE_MEANS_SQL = METRICS_CTE_SQL + GEO_ROWS_SQL + "SELECT * FROM state_means"


def _correlate_means(state_means: DataFrame) -> DataFrame:
    return state_means.agg(pearson_r("avg_delivery_delta", "avg_review_score").alias("corr_state_delta_vs_review"))


def state_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between state mean delta and state mean score."""
    return _correlate_means(_state_means(MarketData(spark, root)))


STATE_CORRELATION_SQL = (
    METRICS_CTE_SQL
    + GEO_ROWS_SQL
    + f"SELECT {pearson_sql('avg_delivery_delta', 'avg_review_score')} AS corr_state_delta_vs_review FROM state_means"
)


def city_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and delivery delta per (state, city)."""
    return _city_means(MarketData(spark, root)).select(
        "customer_city", "customer_state", "avg_review_score", "avg_delivery_delta"
    )


CITY_MEANS_SQL = METRICS_CTE_SQL + GEO_ROWS_SQL + "SELECT * FROM city_means"


def _within(city_means: DataFrame) -> DataFrame:
    return variance_of_means(
        city_means, ["customer_state"], {"var_reviews": "avg_review_score", "var_delivery_delta": "avg_delivery_delta"}
    ).orderBy(F.col("var_reviews").desc_nulls_last(), F.col("customer_state"))


def within_state_variance(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of city means inside each state, highest score variance first."""
    return _within(_city_means(MarketData(spark, root)))


WITHIN_STATE_VARIANCE_SQL = (
    METRICS_CTE_SQL
    + GEO_ROWS_SQL
    + """SELECT customer_state, var_pop(avg_review_score) AS var_reviews, var_pop(avg_delivery_delta) AS var_delivery_delta
FROM city_means GROUP BY customer_state ORDER BY var_reviews DESC NULLS LAST, customer_state"""
)


def _between(state_means: DataFrame) -> DataFrame:
    return variance_of_means(
        state_means,
        [],
        {"var_between_state_reviews": "avg_review_score", "var_between_state_deltas": "avg_delivery_delta"},
    )


def between_state_variance(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of the state means (means from review rows, not city means)."""
    return _between(_state_means(MarketData(spark, root)))


BETWEEN_STATE_VARIANCE_SQL = (
    METRICS_CTE_SQL
    + GEO_ROWS_SQL
    + """SELECT var_pop(avg_review_score) AS var_between_state_reviews, var_pop(avg_delivery_delta) AS var_between_state_deltas
FROM state_means"""
)


def regional_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """State correlation, within-state and between-state variance as one long table.

    Reviews are joined to orders and buyers once and reduced to sums per city
    (``<out>/city_sums``), from which every result is computed. Each result is
    written as ``<out>/<section>``; returns (section, customer_state, metric,
    value).
    """
    out = out or work_dir(spark, "regional_report")
    sums = [f(c).alias(f"{c}_{f.__name__}") for c in MEANS.values() for f in (F.sum, F.count)]
    by_city = review_geo_rows(MarketData(spark, root)).groupBy("customer_state", "customer_city").agg(*sums)
    write_table(by_city, f"{out}/city_sums")
    cities = spark.read.parquet(f"{out}/city_sums")

    def means(*keys: str) -> DataFrame:
        mean = {alias: F.try_divide(F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}_count")) for alias, c in MEANS.items()}
        return cities.groupBy(*keys).agg(*[value.alias(alias) for alias, value in mean.items()])

    results = {
        "state_correlation": _correlate_means(means("customer_state")),
        "within_state_variance": _within(means("customer_state", "customer_city")),
        "between_state_variance": _between(means("customer_state")),
    }
    parts = []
    for section, df in results.items():
        write_table(df, f"{out}/{section}")
        written = spark.read.parquet(f"{out}/{section}")
        values = [c for c in written.columns if c != "customer_state"]
        state = F.col("customer_state") if "customer_state" in written.columns else F.lit(None).cast("string")
        long = written.select(state.alias("customer_state"), *[F.col(c).cast("double") for c in values]).unpivot(
            "customer_state", values, "metric", "value"
        )
        parts.append(long.select(F.lit(section).alias("section"), "customer_state", "metric", "value"))
    return reduce(DataFrame.unionByName, parts)


def customer_geo_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard for destinations at state, city and zip level, plus a grand total."""
    data = MarketData(spark, root)
    buyers = data.table("buyers").select("customer_id", *BUYER_GEO)
    orders = data.facts().select("order_id", "customer_id", "delivery_delta", "order_mean_score").join(buyers, "customer_id")
    return rollup_scorecard(orders, GEO_LEVELS, BUYER_GEO)


def _levels_sql(keys: list[str], rows_cte: str) -> str:
    selects = []
    for depth, name in enumerate(GEO_LEVELS):
        cols = ", ".join(k if i < depth else f"NULL::VARCHAR AS {k}" for i, k in enumerate(keys))
        selects.append(f"SELECT DISTINCT '{name}' AS level, {cols}, order_id, delivery_delta, order_mean_score FROM {rows_cte}")
    return ", pairs AS (" + " UNION ALL ".join(selects) + ")\n"


CUSTOMER_GEO_HIERARCHY_SQL = (
    METRICS_CTE_SQL
    + """, geo AS (SELECT b.customer_state, b.customer_city, b.customer_zip_code_prefix, f.order_id, f.delivery_delta, f.order_mean_score
    FROM facts f JOIN buyers b ON b.customer_id = f.customer_id)
"""
    + _levels_sql(BUYER_GEO, "geo")
    + scorecard_select_sql("level, " + ", ".join(BUYER_GEO))
)


def seller_geo_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard for origins at seller state, city and zip level, plus a grand total.

    An order counts once per origin group however many lines or sellers it has there.
    """
    data = MarketData(spark, root)
    rows = data.table("order_lines").select("order_id", "seller_id").join(
        data.table("merchants").select("seller_id", *SELLER_GEO), "seller_id"
    )
    levels = [(name, SELLER_GEO[:depth]) for depth, name in enumerate(GEO_LEVELS)]
    return hierarchy_scorecard(rows, data.facts(), levels, SELLER_GEO).select(
        "level", *SELLER_GEO, "order_count", "pct_delayed", "avg_delivery_delta", "avg_review_score"
    )


SELLER_GEO_HIERARCHY_SQL = (
    METRICS_CTE_SQL
    + """, geo AS (SELECT s.seller_state, s.seller_city, s.seller_zip_code_prefix, f.order_id, f.delivery_delta, f.order_mean_score
    FROM order_lines l JOIN merchants s USING (seller_id) JOIN facts f USING (order_id))
"""
    + _levels_sql(SELLER_GEO, "geo")
    + scorecard_select_sql("level, " + ", ".join(SELLER_GEO))
)


def geo_level_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Mean population variance of delivery-delta means at state, city and zip level.

    state: variance of state means; city: mean over states of the variance
    of their city means; zip: mean over cities of the variance of their zip
    means. The level with the largest value is where delivery diverges most.
    """
    # Zip-level sums and counts are built once; city and state means are rolled up
    # from them (a mean is the sum over its zips' sums over the sum of their counts),
    # so the review rows are joined and scanned once for all three levels.
    rows = review_geo_rows(MarketData(spark, root))
    zips = rows.groupBy(*BUYER_GEO).agg(
        F.sum("delivery_delta").alias("s"), F.count("delivery_delta").alias("n")
    )

    def level_means(keys: list[str]) -> DataFrame:
        summed = zips.groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        return summed.select(*keys, F.try_divide(F.col("s").cast("double"), F.col("n")).alias("m"))

    by_state = variance_of_means(level_means(["customer_state"]), [], {"v": "m"})
    by_city = variance_of_means(level_means(["customer_state", "customer_city"]), ["customer_state"], {"v": "m"}).agg(
        F.avg("v").alias("v")
    )
    by_zip = variance_of_means(
        zips.select(*BUYER_GEO, F.try_divide(F.col("s").cast("double"), F.col("n")).alias("m")),
        ["customer_state", "customer_city"],
        {"v": "m"},
    ).agg(F.avg("v").alias("v"))
    parts = [
        df.select(F.lit(name).alias("level"), F.col("v").alias("avg_var_delivery_delta"))
        for name, df in (("state", by_state), ("city", by_city), ("zip", by_zip))
    ]
    return reduce(DataFrame.unionByName, parts)


GEO_LEVEL_DIVERGENCE_SQL = (
    METRICS_CTE_SQL
    + GEO_ROWS_SQL
    + """, zm AS (SELECT customer_state, customer_city, customer_zip_code_prefix, avg(delivery_delta) AS m FROM geo_rows GROUP BY ALL),
zv AS (SELECT customer_state, customer_city, var_pop(m) AS v FROM zm GROUP BY ALL),
cv AS (SELECT customer_state, var_pop(avg_delivery_delta) AS v FROM city_means GROUP BY ALL)
SELECT 'state' AS level, var_pop(avg_delivery_delta) AS avg_var_delivery_delta FROM state_means
UNION ALL SELECT 'city', avg(v) FROM cv
UNION ALL SELECT 'zip', avg(v) FROM zv"""
)


ROUTE = ["seller_state", "customer_state"]


def route_orders(data: MarketData, orders: DataFrame) -> DataFrame:
    """Each of ``orders`` once for every (seller state, buyer state) route that its lines take.

    Both states are added before lines and orders meet, so lines are shuffled by order once.
    """
    sellers = data.table("merchants").select("seller_id", "seller_state")
    buyers = data.table("buyers").select("customer_id", "customer_state")
    lines = data.table("order_lines").select("order_id", "seller_id").join(sellers, "seller_id").drop("seller_id")
    return lines.join(orders.join(buyers, "customer_id").drop("customer_id"), "order_id").dropDuplicates(["order_id", "seller_state"])


def state_route_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Delivery scorecard per (seller state, buyer state) route."""
    data = MarketData(spark, root)
    facts = data.facts().select("order_id", "customer_id", "delivery_delta", "order_mean_score")
    return route_orders(data, facts).groupBy(*ROUTE).agg(*scorecard_aggregates())


ROUTE_ROWS_SQL = """, routes AS (
    SELECT DISTINCT s.seller_state, b.customer_state, f.order_id, f.delivery_delta, f.order_mean_score
    FROM order_lines l JOIN merchants s USING (seller_id) JOIN facts f USING (order_id)
    JOIN buyers b ON b.customer_id = f.customer_id)
"""

STATE_ROUTE_SCORECARD_SQL = (
    METRICS_CTE_SQL + ROUTE_ROWS_SQL + ", pairs AS (SELECT * FROM routes)\n" + scorecard_select_sql("seller_state, customer_state")
)


def route_transit_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per route, mean days in seller dispatch and in carrier transit, for late orders and for the others.

    A route whose late orders differ in transit has slow carriers; one whose
    late orders differ in dispatch has slow sellers.
    """
    data = MarketData(spark, root)
    legs = data.metrics().where(F.col("delivery_delta").isNotNull()).select(
        "order_id",
        "customer_id",
        (F.col("delivery_delta") > 0).alias("late"),
        F.col("dispatch_speed").alias("dispatch"),
        day_diff(DELIVERED, CARRIER).alias("transit"),
    )
    pairs = route_orders(data, legs.where("dispatch is not null and transit is not null"))
    late = F.count_if("late")
    means = []
    for name, counted in (("late", F.col("late")), ("other", ~F.col("late"))):
        for leg in ("dispatch", "transit"):
            means.append(round_ratio(F.sum(F.when(counted, F.col(leg))), F.count_if(counted), 1).alias(f"{name}_{leg}_days"))
    return pairs.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("order_count"), late.alias("late_count"), *means)


ROUTE_TRANSIT_ATTRIBUTION_SQL = (
    METRICS_CTE_SQL
    + """, legs AS (
    SELECT DISTINCT s.seller_state, b.customer_state, m.order_id, m.delivery_delta > 0 AS late, m.dispatch_speed AS dispatch,
        date_diff('day', CAST(m.order_delivered_carrier_date AS DATE), CAST(m.order_delivered_customer_date AS DATE)) AS transit
    FROM order_lines l JOIN merchants s USING (seller_id) JOIN metrics m USING (order_id) JOIN buyers b ON b.customer_id = m.customer_id
    WHERE m.delivery_delta IS NOT NULL AND m.dispatch_speed IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS order_count, count(*) FILTER (WHERE late) AS late_count, """
    + ", ".join(
        rounded_sql(f"sum({leg}) FILTER (WHERE {kind})", f"count(*) FILTER (WHERE {kind})", 1) + f" AS {name}_{leg}_days"
        for name, kind in (("late", "late"), ("other", "NOT late"))
        for leg in ("dispatch", "transit")
    )
    + " FROM legs GROUP BY 1, 2"
)


# Shipments are compared with others that travel as far, to this many kilometres.
BAND_KM = 100


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance of two positions in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2)
    return 2 * 6371 * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def route_pace_for_distance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per route, mean carrier days beside the mean of all shipments that travel as far.

    Distances lie between the median positions of both zip prefixes. A route far
    slower than expected has a carrier to renegotiate with or to switch.
    """
    out = out or work_dir(spark, "route_pace_for_distance")
    data = MarketData(spark, root)
    points, zip_code = data.table("zip_points").where("geolocation_zip_code_prefix is not null").distinct(), "geolocation_zip_code_prefix"
    lat, lng = (nearest_rank_percentiles(points, [zip_code], f"geolocation_{c}", {c: 50}).select(zip_code, c) for c in ("lat", "lng"))
    write_table(lat.join(lng, zip_code), f"{out}/zip_positions")
    places = spark.read.parquet(f"{out}/zip_positions")

    def placed(table: str, key: str, side: str) -> DataFrame:
        at = places.select(F.col(zip_code).alias(f"{side}_zip_code_prefix"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return data.table(table).join(at, f"{side}_zip_code_prefix").select(key, f"{side}_state", f"{side}_lat", f"{side}_lng")

    transit = day_diff(DELIVERED, CARRIER).alias("transit")
    orders = data.typed_orders().select("order_id", "customer_id", transit).where("transit is not null").join(placed("buyers", "customer_id", "customer"), "customer_id")
    lines = data.table("order_lines").select("order_id", "seller_id").join(placed("merchants", "seller_id", "seller"), "seller_id")
    shipments = lines.join(orders, "order_id").dropDuplicates(["order_id", "seller_id"])
    shipments = shipments.withColumn("km", distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
    # From here on the rows are bounded by routes and distances.
    counted = shipments.groupBy(*ROUTE, F.floor(F.col("km") / BAND_KM).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("km").alias("km"), F.sum("transit").alias("transit")
    )
    write_table(counted, f"{out}/route_bands")
    counted = spark.read.parquet(f"{out}/route_bands")
    bands = counted.groupBy("band").agg((F.sum("transit") / F.sum("n")).alias("expected"))
    n = F.sum("n")
    return counted.join(bands, "band").groupBy(*ROUTE).agg(
        n.alias("shipments"),
        (F.sum("km") / n).alias("avg_distance_km"),
        (F.sum("transit") / n).alias("avg_transit_days"),
        (F.sum(F.col("expected") * F.col("n")) / n).alias("avg_expected_days"),
    )


ROUTE_PACE_FOR_DISTANCE_SQL = (
    METRICS_CTE_SQL
    + """, places AS (
    SELECT geolocation_zip_code_prefix AS zip, quantile_disc(geolocation_lat, 0.5) AS lat, quantile_disc(geolocation_lng, 0.5) AS lng
    FROM (SELECT DISTINCT * FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 1),
shipped AS (
    SELECT DISTINCT l.seller_id, l.order_id, s.seller_state, b.customer_state,
        date_diff('day', CAST(o.order_delivered_carrier_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS transit,
        2 * 6371 * asin(sqrt(pow(sin(radians(q.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lng - p.lng) / 2), 2))) AS km
    FROM order_lines l JOIN merchants s USING (seller_id) JOIN typed_orders o USING (order_id) JOIN buyers b USING (customer_id)
    JOIN places p ON p.zip = s.seller_zip_code_prefix JOIN places q ON q.zip = b.customer_zip_code_prefix
    WHERE o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL),
compared AS (SELECT *, avg(transit) OVER (PARTITION BY floor(km / 100)) AS expected FROM shipped)
SELECT seller_state, customer_state, count(*) AS shipments, avg(km) AS avg_distance_km, avg(transit) AS avg_transit_days,
    avg(expected) AS avg_expected_days FROM compared GROUP BY 1, 2"""
)


def freight_share_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Freight as a share of what buyers paid per (seller state, buyer state) route, beside its late rate.

    Lines are first summed per (route, order), so each order counts once in
    the route's order and late counts while every line's price and freight
    is kept. An order is late when delivered after its estimated day;
    undelivered orders count as not late. Long routes paying a large freight
    share and still arriving late are where carrier terms need work.
    """
    data = MarketData(spark, root)
    lines = data.table("order_lines").select("order_id", "seller_id", "price", "freight_value")
    orders = data.metrics().select("order_id", "customer_id", "delivery_delta")
    sellers = data.table("merchants").select("seller_id", "seller_state")
    buyers = data.table("buyers").select("customer_id", "customer_state")
    per_order = (
        lines.join(orders, "order_id")
        .join(sellers, "seller_id")
        .join(buyers, "customer_id")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.max("delivery_delta").alias("delivery_delta"),
        )
    )
    orders_n = F.count(F.lit(1))
    late = F.count_if(F.col("delivery_delta") > 0)
    paid = F.sum("price") + F.sum("freight")
    return per_order.groupBy("seller_state", "customer_state").agg(
        orders_n.alias("order_count"),
        F.sum("lines").alias("line_count"),
        round_half_away(F.sum("price"), 2).alias("item_value"),
        round_half_away(F.sum("freight"), 2).alias("freight_value"),
        round_ratio(F.sum("freight") * F.lit(100), paid, 2).alias("pct_freight"),
        round_ratio(late * F.lit(100), orders_n, 1).alias("pct_late"),
    )


FREIGHT_SHARE_BY_ROUTE_SQL = (
    METRICS_CTE_SQL
    + f""", per_order AS (
    SELECT s.seller_state, b.customer_state, l.order_id, count(*) AS lines, sum(l.price) AS price,
        sum(l.freight_value) AS freight, max(m.delivery_delta) AS delivery_delta
    FROM order_lines l JOIN metrics m USING (order_id) JOIN merchants s USING (seller_id)
    JOIN buyers b ON b.customer_id = m.customer_id
    GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, count(*) AS order_count, sum(lines) AS line_count,
    {rounded_sql('sum(price)', '1', 2)} AS item_value, {rounded_sql('sum(freight)', '1', 2)} AS freight_value,
    {rounded_sql('100 * sum(freight)', 'sum(price) + sum(freight)', 2)} AS pct_freight,
    {rounded_sql('100 * count(*) FILTER (WHERE delivery_delta > 0)', 'count(*)', 1)} AS pct_late
FROM per_order GROUP BY 1, 2"""
)


def route_estimate_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """Per route, exact nearest-rank median and 90th percentile of delivery delta, with range.

    A route whose median is far below zero has promises to tighten; a high
    90th percentile asks for a buffer.
    """
    data = MarketData(spark, root)
    orders = data.metrics().select("order_id", "customer_id", "delivery_delta").where(F.col("delivery_delta").isNotNull())
    pairs = route_orders(data, orders)
    out = nearest_rank_percentiles(
        pairs,
        ["seller_state", "customer_state"],
        "delivery_delta",
        {"p50_delivery_delta": 50, "p90_delivery_delta": 90},
        count_name="delivered_orders",
    )
    return out.select(
        "seller_state",
        "customer_state",
        "delivered_orders",
        "p50_delivery_delta",
        "p90_delivery_delta",
        "min_delivery_delta",
        "max_delivery_delta",
    )


ROUTE_ESTIMATE_RECALIBRATION_SQL = (
    METRICS_CTE_SQL
    + ROUTE_ROWS_SQL
    + """, d AS (SELECT seller_state, customer_state, delivery_delta,
        row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY delivery_delta) AS rn,
        count(*) OVER (PARTITION BY seller_state, customer_state) AS n
    FROM routes WHERE delivery_delta IS NOT NULL)
SELECT seller_state, customer_state, max(n) AS delivered_orders,
    min(delivery_delta) FILTER (WHERE rn * 100 >= n * 50) AS p50_delivery_delta,
    min(delivery_delta) FILTER (WHERE rn * 100 >= n * 90) AS p90_delivery_delta,
    min(delivery_delta) AS min_delivery_delta, max(delivery_delta) AS max_delivery_delta
FROM d GROUP BY seller_state, customer_state"""
)


def approx_delta_quantiles_by_state(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery delta per buyer state.

    Uses Spark's mergeable quantile sketch: rank error at most
    delivered_orders / accuracy, partial per task, so a state with a third of
    all orders costs no more than others.
    """
    data = MarketData(spark, root)
    rows = (
        data.metrics()
        .select("customer_id", "delivery_delta")
        .where(F.col("delivery_delta").isNotNull())
        .join(data.table("buyers").select("customer_id", "customer_state"), "customer_id")
    )
    q = F.percentile_approx("delivery_delta", [0.5, 0.9], accuracy)
    return rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q")).select(
        "customer_state",
        "delivered_orders",
        F.col("_q")[0].cast("bigint").alias("p50_delivery_delta"),
        F.col("_q")[1].cast("bigint").alias("p90_delivery_delta"),
    )


def approx_distinct_buyers_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyer persons per state (HyperLogLog++, relative error ``rsd``)."""
    data = MarketData(spark, root)
    rows = data.current_orders().select("customer_id").join(
        data.table("buyers").select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    return rows.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("persons_estimate")
    )


DISTINCT_BUYERS_BY_STATE_SQL = (
    "WITH"
    + CURRENT_ORDERS_SQL
    + """
SELECT b.customer_state, count(DISTINCT b.customer_unique_id) AS persons_estimate
FROM current_orders o JOIN buyers b USING (customer_id) GROUP BY 1"""
)


def buyer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyer persons who placed two or more distinct orders."""
    data = MarketData(spark, root)
    rows = data.current_orders().select("order_id", "customer_id").join(
        data.table("buyers").select("customer_id", "customer_unique_id"), "customer_id"
    )
    per_person = rows.select("customer_unique_id", "order_id").distinct().groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    persons = F.count(F.lit(1))
    repeat = F.count_if(F.col("orders") >= 2)
    return per_person.agg(
        persons.alias("persons"),
        repeat.alias("repeat_persons"),
        round_ratio(repeat * F.lit(100), persons, 1).alias("pct_repeat"),
    )


BUYER_REPEAT_RATE_SQL = (
    "WITH"
    + CURRENT_ORDERS_SQL
    + f""", per_person AS (SELECT b.customer_unique_id, count(DISTINCT o.order_id) AS orders
    FROM current_orders o JOIN buyers b USING (customer_id) GROUP BY 1)
SELECT count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
    {rounded_sql('100 * count(*) FILTER (WHERE orders >= 2)', 'count(*)', 1)} AS pct_repeat FROM per_person"""
)


def zip_prefix_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean map position and distinct point count per zip prefix (exact repeats collapsed)."""
    points = MarketData(spark, root).table("zip_points")
    return (
        points.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .distinct()
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.count(F.lit(1)).alias("point_count"),
            F.avg("geolocation_lat").alias("mean_lat"),
            F.avg("geolocation_lng").alias("mean_lng"),
        )
    )


ZIP_PREFIX_CENTROIDS_SQL = """SELECT geolocation_zip_code_prefix, count(*) AS point_count,
    avg(geolocation_lat) AS mean_lat, avg(geolocation_lng) AS mean_lng
FROM (SELECT DISTINCT * FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 1"""
