"""Review behaviour against delivery: written complaints, answer times, and what else moves scores."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from porchlight.functions.buckets import DELTA_BUCKETS, bucket_label
from porchlight.functions.rounding import round_ratio
from porchlight.functions.times import day_diff, parse_time
from porchlight.operators.orders import APPROVED, CARRIER, DELIVERED, PURCHASED
from porchlight.plans.context import METRICS_CTE_SQL, MarketData, rounded_sql
from porchlight.session import work_dir
from porchlight.sources.sink import write_table


def comment_rate_by_delivery_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery-delta bucket: review rows, reviews with a written message, their share and mean score.

    A written message is a non-NULL message with at least one non-space
    character. Late buckets writing far more often shows that lateness, not
    only the score, drives complaints.
    """
    data = MarketData(spark, root)
    reviews = data.table("order_reviews").select("order_id", "review_score", "review_comment_message")
    rows = data.metrics().select("order_id", "delivery_delta").join(reviews, "order_id")
    written = F.count_if(F.coalesce(F.trim(F.col("review_comment_message")) != "", F.lit(False)))
    n = F.count(F.lit(1))
    return (
        rows.groupBy(bucket_label("delivery_delta", DELTA_BUCKETS).alias("delivery_delta_bucket"))
        .agg(
            n.alias("review_count"),
            written.alias("commented_count"),
            round_ratio(written * F.lit(100), n, 1).alias("pct_commented"),
            round_ratio(F.sum("review_score"), F.count("review_score"), 2).alias("avg_review_score"),
        )
        .orderBy("delivery_delta_bucket")
    )


def _bucket_case_sql(col: str) -> str:
    parts = [f"WHEN {col} <= {bound} THEN '{label}'" for bound, label in DELTA_BUCKETS if bound is not None]
    return "CASE " + " ".join(parts) + f" ELSE '{DELTA_BUCKETS[-1][1]}' END"


COMMENT_RATE_BY_DELIVERY_BUCKET_SQL = (
    METRICS_CTE_SQL
    + f"""SELECT {_bucket_case_sql('delivery_delta')} AS delivery_delta_bucket, count(*) AS review_count,
    count(*) FILTER (WHERE trim(review_comment_message, ' ') <> '') AS commented_count,
    {rounded_sql("100 * count(*) FILTER (WHERE trim(review_comment_message, ' ') <> '')", 'count(*)', 1)} AS pct_commented,
    {rounded_sql('sum(review_score)', 'count(review_score)', 2)} AS avg_review_score
FROM metrics JOIN order_reviews USING (order_id) GROUP BY 1 ORDER BY 1"""
)


def review_answer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per review score (missing scores as their own row): reviews, answered reviews and mean answer days.

    An answered review has valid creation and answer times; the lag is the
    difference of their calendar dates.
    """
    reviews = MarketData(spark, root).table("order_reviews")
    lag = day_diff(parse_time("review_answer_timestamp"), parse_time("review_creation_date"))
    rows = reviews.select("review_score", lag.alias("lag"))
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("lag").alias("answered_count"),
        round_ratio(F.sum("lag"), F.count("lag"), 1).alias("avg_answer_days"),
    )


def _parsed_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%d')) END"
    )


REVIEW_ANSWER_LAG_SQL = f"""WITH r AS (SELECT review_score,
        date_diff('day', CAST({_parsed_sql('review_creation_date')} AS DATE), CAST({_parsed_sql('review_answer_timestamp')} AS DATE)) AS lag
    FROM order_reviews)
SELECT review_score, count(*) AS review_count, count(lag) AS answered_count,
    {rounded_sql('sum(lag)', 'count(lag)', 1)} AS avg_answer_days
FROM r GROUP BY 1"""


def repeat_buyer_after_late(spark: SparkSession, root: str) -> DataFrame:
    """Whether a person's first order being late goes with ordering again less often.

    Persons are ``customer_unique_id`` values over current orders that have a
    buyer row and a valid purchase time. A person's first order is the
    earliest purchase (ties by order_id); it is ``late`` when delivered after
    its estimated day, ``on_time`` when delivered by it, and
    ``not_delivered`` otherwise. A repeat person has any further order.
    The per-person step is one partial aggregate, so a person with very many
    orders never meets them all in one task before the map-side combine.
    """
    data = MarketData(spark, root)
    orders = data.metrics().where(F.col("order_purchase_timestamp").isNotNull())
    persons = (
        orders.select("order_id", "customer_id", "order_purchase_timestamp", "delivery_delta")
        .join(data.table("buyers").select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.min_by("delivery_delta", F.struct("order_purchase_timestamp", "order_id")).alias("first_delta"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    first_class = (
        F.when(F.col("first_delta") > 0, F.lit("late"))
        .when(F.col("first_delta").isNotNull(), F.lit("on_time"))
        .otherwise(F.lit("not_delivered"))
    )
    repeat = F.count_if(F.col("orders") > 1)
    n = F.count(F.lit(1))
    return persons.groupBy(first_class.alias("first_order_class")).agg(
        n.alias("person_count"),
        repeat.alias("repeat_count"),
        round_ratio(repeat * F.lit(100), n, 2).alias("pct_repeat"),
    )


REPEAT_BUYER_AFTER_LATE_SQL = (
    METRICS_CTE_SQL
    + f""", persons AS (
    SELECT b.customer_unique_id,
        arg_min_null(m.delivery_delta, (m.order_purchase_timestamp, m.order_id)) AS first_delta, count(*) AS orders
    FROM metrics m JOIN buyers b USING (customer_id)
    WHERE m.order_purchase_timestamp IS NOT NULL
    GROUP BY b.customer_unique_id)
SELECT CASE WHEN first_delta > 0 THEN 'late' WHEN first_delta IS NOT NULL THEN 'on_time' ELSE 'not_delivered' END
        AS first_order_class,
    count(*) AS person_count, count(*) FILTER (WHERE orders > 1) AS repeat_count,
    {rounded_sql('100 * count(*) FILTER (WHERE orders > 1)', 'count(*)', 2)} AS pct_repeat
FROM persons GROUP BY 1"""
)


def repeat_after_late_by_state(spark: SparkSession, root: str) -> DataFrame:
    """``repeat_buyer_after_late`` split by the buyer state of each person's first order.

    Shows whether the repeat business lost after a late first delivery is
    lost everywhere or in a few regions. The first order is the earliest
    purchase (ties by order_id, then state); a missing buyer state is its
    own group.
    """
    data = MarketData(spark, root)
    orders = data.metrics().where(F.col("order_purchase_timestamp").isNotNull())
    first_key = F.struct("order_purchase_timestamp", "order_id", F.coalesce("customer_state", F.lit("")))
    persons = (
        orders.select("order_id", "customer_id", "order_purchase_timestamp", "delivery_delta")
        .join(data.table("buyers").select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.min_by(F.struct("delivery_delta", "customer_state"), first_key).alias("first"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    first_class = (
        F.when(F.col("first.delivery_delta") > 0, F.lit("late"))
        .when(F.col("first.delivery_delta").isNotNull(), F.lit("on_time"))
        .otherwise(F.lit("not_delivered"))
    )
    repeat = F.count_if(F.col("orders") > 1)
    n = F.count(F.lit(1))
    keys = [F.col("first.customer_state").alias("customer_state"), first_class.alias("first_order_class")]
    return persons.groupBy(*keys).agg(
        n.alias("person_count"),
        repeat.alias("repeat_count"),
        round_ratio(repeat * F.lit(100), n, 2).alias("pct_repeat"),
    )


REPEAT_AFTER_LATE_BY_STATE_SQL = (
    METRICS_CTE_SQL
    + f""", persons AS (
    SELECT b.customer_unique_id,
        arg_min_null({{'d': m.delivery_delta, 's': b.customer_state}},
            (m.order_purchase_timestamp, m.order_id, coalesce(b.customer_state, ''))) AS first, count(*) AS orders
    FROM metrics m JOIN buyers b USING (customer_id)
    WHERE m.order_purchase_timestamp IS NOT NULL
    GROUP BY b.customer_unique_id)
SELECT first.s AS customer_state,
    CASE WHEN first.d > 0 THEN 'late' WHEN first.d IS NOT NULL THEN 'on_time' ELSE 'not_delivered' END
        AS first_order_class,
    count(*) AS person_count, count(*) FILTER (WHERE orders > 1) AS repeat_count,
    {rounded_sql('100 * count(*) FILTER (WHERE orders > 1)', 'count(*)', 2)} AS pct_repeat
FROM persons GROUP BY 1, 2"""
)


def review_answer_lag_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: line count and late rate next to its reviews, answered reviews and mean answer days.

    Sellers are those with lines on current orders. A review counts once for
    each seller with a line on its order; the lag is measured as in
    ``review_answer_lag``. Sellers without reviews show zero counts and a
    NULL mean. Slow answers clustering at high late rates show where
    complaints pile up unanswered.

    Lines and reviews are both reduced per order first, so every join and
    the (order, seller) step share one partitioning by order_id and each
    table is scanned once.
    """
    data = MarketData(spark, root)
    pairs = (
        data.table("order_lines")
        .select("order_id", "seller_id")
        .join(data.metrics().select("order_id", "delivery_delta"), "order_id")
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("delivery_delta").alias("delivery_delta"))
    )
    lag = day_diff(parse_time("review_answer_timestamp"), parse_time("review_creation_date"))
    per_order = (
        data.table("order_reviews")
        .select("order_id", lag.alias("lag"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count("lag").alias("answered"), F.sum("lag").alias("lag_sum"))
    )
    lines = F.sum("lines")
    late_lines = F.sum(F.when(F.col("delivery_delta") > 0, F.col("lines")).otherwise(F.lit(0)))
    answered = F.coalesce(F.sum("answered"), F.lit(0))
    return (
        pairs.join(per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            lines.alias("line_count"),
            round_ratio(late_lines * F.lit(100), lines, 1).alias("pct_delayed"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("review_count"),
            answered.alias("answered_count"),
            round_ratio(F.sum("lag_sum"), F.sum("answered"), 1).alias("avg_answer_days"),
        )
    )


REVIEW_ANSWER_LAG_BY_SELLER_SQL = (
    METRICS_CTE_SQL
    + f""", late_rates AS (
    SELECT l.seller_id, count(*) AS line_count,
        {rounded_sql('100 * count(*) FILTER (WHERE m.delivery_delta > 0)', 'count(*)', 1)} AS pct_delayed
    FROM order_lines l JOIN metrics m USING (order_id) GROUP BY l.seller_id),
lags AS (
    SELECT order_id,
        date_diff('day', CAST({_parsed_sql('review_creation_date')} AS DATE), CAST({_parsed_sql('review_answer_timestamp')} AS DATE)) AS lag
    FROM order_reviews),
answered AS (
    SELECT p.seller_id, count(*) AS review_count, count(lag) AS answered_count,
        {rounded_sql('sum(lag)', 'count(lag)', 1)} AS avg_answer_days
    FROM (SELECT DISTINCT l.seller_id, l.order_id FROM order_lines l JOIN metrics m USING (order_id)) p
    JOIN lags USING (order_id) GROUP BY p.seller_id)
SELECT r.seller_id, r.line_count, r.pct_delayed,
    coalesce(a.review_count, 0) AS review_count, coalesce(a.answered_count, 0) AS answered_count, a.avg_answer_days
FROM late_rates r LEFT JOIN answered a USING (seller_id)"""
)


def score_drivers_beyond_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Categories, sellers and buyer states with their mean score beside the one that their deliveries explain.

    A review is expected to have the mean score of all reviews in its delivery
    bucket. It counts once for each category and seller among its order's lines
    and for its buyer's state. A negative score_gap is worse than delivery explains.
    """
    out = out or work_dir(spark, "score_drivers")
    data = MarketData(spark, root)
    scores = data.table("order_reviews").where("review_score is not null").groupBy("order_id")
    scores = scores.agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("total"))
    bucket = bucket_label("delivery_delta", DELTA_BUCKETS).alias("bucket")
    write_table(data.metrics().select("order_id", "customer_id", bucket).join(scores, "order_id"), f"{out}/reviewed_orders")
    orders = spark.read.parquet(f"{out}/reviewed_orders")

    names = data.table("category_names").select("product_category_name", "product_category_name_english")
    category = F.coalesce("product_category_name_english", "product_category_name")
    products = data.table("products").join(names, "product_category_name", "left").select("product_id", F.array(category).alias("category"))
    lines = data.table("order_lines").select("order_id", "seller_id", "product_id").join(products, "product_id", "left")

    def driver(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("driver"), value.alias("value"))

    # A line without a product row has no category, which differs from a category without a name.
    both = F.array(driver("seller", F.col("seller_id")), F.when(F.col("category").isNotNull(), driver("category", F.col("category")[0])))
    of_lines = lines.select("order_id", F.explode(both).alias("of")).where("of is not null").select("order_id", "of.driver", "of.value")
    of_lines = of_lines.join(orders.drop("customer_id"), "order_id").dropDuplicates(["order_id", "driver", "value"]).drop("order_id")
    buyers = data.table("buyers").select("customer_id", F.lit("customer_state").alias("driver"), F.col("customer_state").alias("value"))
    of_buyers = buyers.join(orders, "customer_id").select(of_lines.columns)

    summed = of_lines.unionAll(of_buyers).groupBy("driver", "value", "bucket").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    expected = orders.groupBy("bucket").agg((F.sum("total") / F.sum("n")).alias("mean"))
    n, total, explained = F.sum("n"), F.sum("total"), F.sum(F.col("n") * F.col("mean"))
    return summed.join(expected, "bucket").groupBy("driver", "value").agg(
        n.alias("review_count"),
        round_ratio(total, n, 2).alias("avg_review_score"),
        round_ratio(explained, n, 2).alias("avg_expected_score"),
        round_ratio(total - explained, n, 2).alias("score_gap"),
    )


SCORE_DRIVERS_BEYOND_DELIVERY_SQL = (
    METRICS_CTE_SQL
    + f""", scored AS (
    SELECT r.rowid_ AS review, m.order_id, m.customer_id, r.review_score,
        avg(r.review_score) OVER (PARTITION BY {_bucket_case_sql('m.delivery_delta')}) AS expected
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM order_reviews) r JOIN metrics m USING (order_id) WHERE r.review_score IS NOT NULL),
drivers AS (
    SELECT DISTINCT 'seller' AS driver, l.seller_id AS value, s.review, s.review_score, s.expected FROM scored s JOIN order_lines l USING (order_id)
    UNION ALL
    SELECT DISTINCT 'category', coalesce(c.product_category_name_english, p.product_category_name), s.review, s.review_score, s.expected
    FROM scored s JOIN order_lines l USING (order_id) JOIN products p USING (product_id)
    LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    UNION ALL
    SELECT 'customer_state', b.customer_state, s.review, s.review_score, s.expected FROM scored s JOIN buyers b USING (customer_id))
SELECT driver, value, count(*) AS review_count, {rounded_sql('sum(review_score)', 'count(*)', 2)} AS avg_review_score,
    {rounded_sql('sum(expected)', 'count(*)', 2)} AS avg_expected_score,
    {rounded_sql('(sum(review_score) - sum(expected))', 'count(*)', 2)} AS score_gap
FROM drivers GROUP BY 1, 2"""
)


def distinct_words(text: str) -> list[str]:
    """Runs of letters in lower case without accents, each once."""
    text = unicodedata.normalize("NFD", text.lower())
    others = {ord(c): None if unicodedata.category(c).startswith("M") else " " for c in set(text) if not c.isalpha()}
    return sorted(set(text.translate(others).split()))


@F.pandas_udf(T.ArrayType(T.StringType()))
def review_words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for text in texts:
        yield text.map(distinct_words)


def low_review_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Words of reviews of punctual orders, with the share of low and of other reviews that hold them.

    Words far more common among low reviews (a score of at most 2) tell what besides
    late delivery displeases buyers. Reviews without a word don't count.
    """
    out = out or work_dir(spark, "low_review_words")
    data = MarketData(spark, root)
    reviews = data.table("order_reviews").where("review_score is not null").select(
        "order_id", (F.col("review_score") <= 2).alias("low"), F.concat_ws("\n", "review_comment_title", "review_comment_message").alias("text")
    )
    rows = data.metrics().where("delivery_delta <= 0").select("order_id").join(reviews.where("text != ''"), "order_id")
    words = rows.select("low", review_words("text").alias("words")).where(F.size("words") > 0)
    # The empty word stands for all reviews.
    held = words.select("low", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    write_table(held.groupBy("word").agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("other")), f"{out}/word_counts")
    counts = spark.read.parquet(f"{out}/word_counts")
    n_low, n_other = (counts.where("word = ''").select(c).scalar() for c in ("low", "other"))
    return counts.where("word != ''").select(
        "word",
        F.col("low").alias("low_reviews"),
        F.col("other").alias("other_reviews"),
        F.try_divide(F.col("low") * F.lit(100.0), n_low).alias("pct_low"),
        F.try_divide(F.col("other") * F.lit(100.0), n_other).alias("pct_other"),
    )


def answer_lag_vs_score_change(spark: SparkSession, root: str) -> DataFrame:
    """How scores changed from a low first to a second order, by the days the shop took to answer the first review.

    A person's first two orders are those bought first (ties by order_id). Answers
    that came only after the second purchase count as none.
    """
    data = MarketData(spark, root)
    orders = data.typed_orders().where(F.col(PURCHASED).isNotNull()).join(data.table("buyers").select("customer_id", "customer_unique_id"), "customer_id")
    orders = orders.select(F.col("customer_unique_id").alias("person"), F.struct(F.col(PURCHASED).alias("at"), "order_id").alias("order"))
    # Only those who order again go on, so no person's orders are ever sorted.
    again = orders.groupBy("person").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = orders.join(again, "person").where(F.col("order") > F.col("first"))
    pairs = later.groupBy("person", "first").agg(F.min("order").alias("second"))
    both = F.array(F.struct("first.order_id", F.lit(True).alias("is_first")), F.struct("second.order_id", F.lit(False).alias("is_first")))
    pairs = pairs.select("person", F.col("second.at").alias("again_at"), F.explode(both).alias("of")).select("person", "again_at", "of.*")

    answered = parse_time("review_answer_timestamp")
    reviews = data.table("order_reviews").select(
        "order_id", "review_score", answered.alias("answered"), day_diff(answered, parse_time("review_creation_date")).alias("lag")
    )
    persons = pairs.join(reviews, "order_id").groupBy("person").agg(
        F.avg(F.when(F.col("is_first"), F.col("review_score"))).alias("first_score"),
        F.avg(F.when(~F.col("is_first"), F.col("review_score"))).alias("second_score"),
        F.min(F.when(F.col("is_first") & (F.col("answered") < F.col("again_at")), F.col("lag"))).alias("answer_days"),
    )
    persons = persons.where("first_score <= 2 and second_score is not null")
    n = F.count(F.lit(1))
    return persons.groupBy("answer_days").agg(
        n.alias("persons"),
        round_ratio(F.sum("first_score"), n, 2).alias("avg_first_score"),
        round_ratio(F.sum("second_score"), n, 2).alias("avg_second_score"),
        round_ratio(F.sum(F.col("second_score") - F.col("first_score")), n, 2).alias("avg_score_change"),
    )


ANSWER_LAG_VS_SCORE_CHANGE_SQL = (
    METRICS_CTE_SQL
    + f""", numbered AS (
    SELECT b.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS at,
        row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS k
    FROM typed_orders o JOIN buyers b USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
persons AS (
    SELECT a.person, any_value(f.order_mean_score) AS first_score, any_value(s.order_mean_score) AS second_score,
        min(date_diff('day', CAST({_parsed_sql('r.review_creation_date')} AS DATE), CAST({_parsed_sql('r.review_answer_timestamp')} AS DATE)))
            FILTER (WHERE {_parsed_sql('r.review_answer_timestamp')} < b.at) AS answer_days
    FROM numbered a JOIN numbered b ON a.person = b.person AND a.k = 1 AND b.k = 2
    JOIN review_means f ON f.order_id = a.order_id JOIN review_means s ON s.order_id = b.order_id
    JOIN order_reviews r ON r.order_id = a.order_id
    WHERE f.order_mean_score <= 2 AND s.order_mean_score IS NOT NULL GROUP BY 1)
SELECT answer_days, count(*) AS persons, {rounded_sql('sum(first_score)', 'count(*)', 2)} AS avg_first_score,
    {rounded_sql('sum(second_score)', 'count(*)', 2)} AS avg_second_score,
    {rounded_sql('sum(second_score - first_score)', 'count(*)', 2)} AS avg_score_change
FROM persons GROUP BY 1"""
)


SCORE_FACTS = ("approval_days", "dispatch_days", "transit_days", "is_late", "items_value", "freight_value")
# Facts of each model, which explains scores by these facts together.
SCORE_MODELS = {"delivery": SCORE_FACTS[:4], "delivery_and_price": SCORE_FACTS}


def score_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much a day of approval, dispatch or transit, a late delivery and price each change the score, others held equal.

    Least squares over delivered and reviewed orders with whole timelines. One
    pass gathers how all facts vary together; the equations have six unknowns
    at most. Effects and r_squared are NULL where there is nothing to compare.
    """
    data = MarketData(spark, root)
    lines = data.table("order_lines").groupBy("order_id").agg(F.sum("price").alias("items_value"), F.sum("freight_value").alias("freight_value"))
    scores = data.table("order_reviews").groupBy("order_id").agg(F.avg("review_score").alias("score")).where("score is not null")
    orders = data.metrics().select(
        "order_id",
        day_diff(APPROVED, PURCHASED).alias("approval_days"),
        day_diff(CARRIER, APPROVED).alias("dispatch_days"),
        day_diff(DELIVERED, CARRIER).alias("transit_days"),
        (F.col("delivery_delta") > 0).cast("int").alias("is_late"),
    )
    rows = orders.dropna().join(lines, "order_id").join(scores, "order_id")
    names = [*SCORE_FACTS, "score"]
    together = rows.agg(*(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) for a in names for b in names)).first()
    varied = np.array([0.0 if v is None else v for v in together]).reshape(len(names), -1)
    found = []
    for model, facts in SCORE_MODELS.items():
        at = [names.index(f) for f in facts]
        # Facts are compared in units of their own spread, as money and days differ much.
        spread = np.sqrt(np.maximum(np.diag(varied)[at], 0))
        unit = np.where(spread > 0, spread, 1)
        effects = np.linalg.lstsq(varied[np.ix_(at, at)] / np.outer(unit, unit), varied[at, -1] / unit, rcond=1e-12)[0] / unit
        explained = float(effects @ varied[at, -1] / varied[-1, -1]) if varied[-1, -1] > 0 else None
        found += [(model, fact, float(effect) if together[0] is not None else None, explained) for fact, effect in zip(facts, effects, strict=True)]
    return spark.createDataFrame(found, "model string, fact string, effect double, r_squared double")
