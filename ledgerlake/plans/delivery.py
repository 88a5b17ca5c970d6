"""Food-delivery models: current order state, deliveries fact, user behaviour and user dimension.

Orders arrive as snapshots; every model starts from the newest snapshot per order, a per-key
top-1 that Spark pre-aggregates before its shuffle. Per-user figures are aggregated and joined
back instead of using per-user windows, so a user with a huge share of orders is combined
partially in every task rather than landing whole in one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import sha256_hex
from ..functions.parse import years_crossed
from ..operators.dedup import keep_first
from ..sources import sinks
from ..sources.tables import read_table
from ..session import new_run_dir

AS_OF = dt.date(2026, 6, 30)

FACT_COLUMNS = ("order_id", "order_date", "user_id", "outlet_id", "cuisine_type", "rider_id", "item_total",
                "delivery_fee", "platform_discount", "final_amount_paid", "surge_multiplier", "actual_delivery_mins",
                "total_fulfilment_mins", "order_status", "food_rating", "rider_rating", "_loaded_at")

NUMERIC_ORDER_COLUMNS = ("item_total", "delivery_fee", "platform_discount", "final_amount_paid", "surge_multiplier")


def snapshot_order() -> list[Column]:
    """Newest snapshot first: greatest load time, larger amount paid, later delivery (NULL lowest)."""
    return [F.col("loaded_at").desc_nulls_last(), F.col("final_amount_paid").desc_nulls_last(),
            F.col("delivered_at").desc_nulls_last()]


def latest_orders(orders: DataFrame) -> DataFrame:
    """Current state of every order: its newest snapshot; NULL order ids dropped."""
    return keep_first(orders.where(F.col("order_id").isNotNull()), ["order_id"], snapshot_order())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per order: the latest, ties to the larger rating id."""
    return keep_first(ratings, ["order_id"], [F.col("rating_timestamp").desc_nulls_last(),
                                              F.col("rating_id").desc_nulls_last()], tie_break_all=False)


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes between two times, each truncated to the minute first."""
    return ((F.unix_seconds(F.date_trunc("minute", F.col(end)))
             - F.unix_seconds(F.date_trunc("minute", F.col(start)))) / 60).cast("long")


def fact_deliveries(orders: DataFrame, outlets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Deliveries with cuisine, delivery and fulfilment minutes and the order's rating (0 if none)."""
    rating = latest_ratings(ratings).select("order_id", F.col("user_rating_for_food").alias("_food"),
                                            F.col("user_rating_for_rider").alias("_rider"))
    return (orders.join(outlets.select("outlet_id", "cuisine_type"), "outlet_id")
            .join(rating, "order_id", "left")
            .select("order_id", F.to_date("order_placed_at").alias("order_date"), "user_id", "outlet_id",
                    "cuisine_type", "rider_id", "item_total", "delivery_fee", "platform_discount", "final_amount_paid",
                    "surge_multiplier", minutes_between("picked_up_at", "delivered_at").alias("actual_delivery_mins"),
                    minutes_between("order_placed_at", "delivered_at").alias("total_fulfilment_mins"),
                    "order_status", F.coalesce("_food", F.lit(0)).cast("int").alias("food_rating"),
                    F.coalesce("_rider", F.lit(0)).cast("int").alias("rider_rating"),
                    F.col("loaded_at").alias("_loaded_at")))


def load_deliveries_incrementally(spark: SparkSession, orders: DataFrame, outlets: DataFrame, ratings: DataFrame,
                                  path: str, up_to=None) -> int:
    """One incremental run: snapshots newer than the fact's high-water mark, upserted by order_id."""
    mark = sinks.high_water_mark(spark, path, "_loaded_at")
    new = orders if mark is None else orders.where(F.col("loaded_at") > F.lit(mark))
    if up_to is not None:
        new = new.where(F.col("loaded_at") <= F.lit(up_to))
    latest = latest_orders(new)
    folder = new_run_dir(spark, "deliveries_batch")
    latest.write.parquet(os.path.join(folder, "latest"))
    latest = spark.read.parquet(os.path.join(folder, "latest"))
    fact_deliveries(latest, outlets, ratings).write.parquet(os.path.join(folder, "rows"))
    batch = spark.read.parquet(os.path.join(folder, "rows"))
    n = batch.count()
    if n or not latest.isEmpty():
        sinks.upsert(spark, batch, path, "order_id", "order_date", replaced=latest)
    return n


def user_behaviour(orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user: orders, mean value, last order, outlets, modal payment, mean hour, cancellations,
    discounts and mean food rating given."""
    current = latest_orders(orders).where(F.col("user_id").isNotNull())
    rating = latest_ratings(ratings).select("order_id", F.col("user_rating_for_food").alias("_food"))
    rows = current.join(rating, "order_id", "left")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("final_amount_paid").cast("double").alias("avg_order_value"),
        F.max("order_placed_at").alias("last_order_at"),
        F.count_distinct("outlet_id").alias("unique_outlets"),
        F.mode("payment_method", deterministic=True).alias("preferred_payment"),
        F.avg(F.hour("order_placed_at")).cast("double").alias("avg_order_hour"),
        F.count_if(F.coalesce(F.col("order_status") == "CANCELLED", F.lit(False))).alias("cancelled_orders"),
        F.sum("platform_discount").cast("decimal(20,2)").alias("total_discount_availed"),
        F.avg("_food").cast("double").alias("avg_food_rating_given"),
    )


def dim_users(users: DataFrame, behaviour: DataFrame, as_of=AS_OF) -> DataFrame:
    """Users with account age, age, behaviour metrics and hashed contacts; no address or device."""
    b = behaviour.select("user_id", "total_orders", "avg_order_value", "avg_order_hour",
                         F.col("preferred_payment").alias("most_used_payment"), "cancelled_orders",
                         "total_discount_availed")
    return users.join(b, "user_id", "left").select(
        "user_id", "signup_date", "is_premium", "preferred_payment",
        F.datediff(F.lit(as_of), F.col("signup_date")).cast("int").alias("account_age_days"),
        years_crossed(F.col("date_of_birth"), F.lit(as_of)).alias("age_approx"),
        "total_orders", "avg_order_value", "avg_order_hour", "most_used_payment", "cancelled_orders",
        "total_discount_availed",
        sha256_hex("registered_email").alias("email_hash"), sha256_hex("mobile_number").alias("phone_hash"),
        F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)).cast("timestamp")
        .alias("_loaded_at"))


def above_own_average(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Current orders whose amount is above their own user's mean, with user name and premium flag."""
    current = latest_orders(orders).where(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "final_amount_paid")
    means = current.groupBy("user_id").agg(F.avg("final_amount_paid").cast("double").alias("user_avg_amount"))
    return (current.join(means, "user_id")
            .where(F.col("final_amount_paid").cast("double") > F.col("user_avg_amount"))
            .join(users.select("user_id", "full_name", "is_premium"), "user_id", "left")
            .select("order_id", "user_id", "final_amount_paid", "user_avg_amount", "full_name", "is_premium"))


def correlations(df: DataFrame, columns=NUMERIC_ORDER_COLUMNS) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are set, in one pass;
    NULL when fewer than two such rows or either column is constant over them."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(x, y).alias(f"r{i}"),
                 F.stddev_pop(x).alias(f"sx{i}"), F.stddev_pop(y).alias(f"sy{i}")]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").cast("long").alias("n_rows"),
                     F.when((F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                            F.col(f"r{i}")).alias("correlation"))
            for i, (a, b) in enumerate(pairs)]
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def outlet_payouts(orders: DataFrame, outlets: DataFrame) -> DataFrame:
    """Weekly statement per outlet: delivered item sales, the platform's commission and the amount due.

    Inactive outlets are paid too. One that the outlet master lacks keeps its row, without a commission or payout.
    """
    delivered = latest_orders(orders).where(F.col("order_status") == "DELIVERED")
    weeks = (delivered.groupBy("outlet_id", F.to_date(F.date_trunc("week", "order_placed_at")).alias("week_start"))
             .agg(F.count("*").alias("order_count"), F.sum("item_total").cast("decimal(20,2)").alias("item_sales")))
    sales = F.col("item_sales").cast("double")
    commission = sales * F.col("commission_pct") / 100
    return (weeks.join(outlets.select("outlet_id", "commission_pct"), "outlet_id", "left")
            .select("outlet_id", "week_start", "order_count", "item_sales", "commission_pct",
                    commission.alias("commission"), (sales - commission).alias("payout")))


# --- query entry points ----------------------------------------------------------------------

def build_outlet_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Payouts of all outlets and weeks."""
    return outlet_payouts(_orders(spark, root), read_table(spark, root, "outlets"))


def _orders(spark, root):
    return read_table(spark, root, "food_orders")


SECOND_RUN_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def build_fact_deliveries_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the deliveries fact in a fresh folder with two incremental runs and an idle re-run."""
    orders = _orders(spark, root)
    outlets, ratings = read_table(spark, root, "outlets"), read_table(spark, root, "food_ratings")
    path = os.path.join(new_run_dir(spark, "fct_deliveries"), "table")
    load_deliveries_incrementally(spark, orders, outlets, ratings, path, up_to=SECOND_RUN_FROM)
    load_deliveries_incrementally(spark, orders, outlets, ratings, path)
    load_deliveries_incrementally(spark, orders, outlets, ratings, path)
    return sinks.read_or_empty(spark, path, fact_deliveries(orders, outlets, ratings)).select(*FACT_COLUMNS)


def build_user_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return user_behaviour(_orders(spark, root), read_table(spark, root, "food_ratings"))


def build_dim_users(spark: SparkSession, root: str) -> DataFrame:
    behaviour = user_behaviour(_orders(spark, root), read_table(spark, root, "food_ratings"))
    return dim_users(read_table(spark, root, "food_users"), behaviour)


def build_orders_above_customer_average(spark: SparkSession, root: str) -> DataFrame:
    return above_own_average(_orders(spark, root), read_table(spark, root, "food_users"))


def build_numeric_correlations(spark: SparkSession, root: str) -> DataFrame:
    current = keep_first(_orders(spark, root).where(F.col("order_id").isNotNull()), ["order_id"],
                         snapshot_order())
    return correlations(current)


# Load time separating the order table from the batch upserted into it.
UPSERT_BATCH_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
ORDER_TABLE_COLUMNS = ("order_id", "order_status", "final_amount_paid", "delivered_at", "loaded_at")


def build_upsert_food_orders(spark: SparkSession, root: str) -> DataFrame:
    """Persist the latest snapshots loaded before the cut-off as the order table (partitioned by
    order date), upsert the latest snapshots loaded after it, and return the table."""
    orders = _orders(spark, root).withColumn("order_date", F.to_date("order_placed_at"))
    cols = [*ORDER_TABLE_COLUMNS, "order_date"]
    target = latest_orders(orders.where(F.col("loaded_at") < F.lit(UPSERT_BATCH_FROM))).select(*cols)
    batch = latest_orders(orders.where(F.col("loaded_at") >= F.lit(UPSERT_BATCH_FROM))).select(*cols)
    path = os.path.join(new_run_dir(spark, "orders"), "table")
    sinks.write_partitioned(target, path, "order_date")
    sinks.upsert(spark, batch, path, "order_id", "order_date")
    return sinks.read_or_empty(spark, path, target).select(*ORDER_TABLE_COLUMNS)


def build_delivery_models(spark: SparkSession, root: str) -> DataFrame:
    """Build the delivery models in dependency order and report each one's size."""
    orders = _orders(spark, root)
    users, outlets = read_table(spark, root, "food_users"), read_table(spark, root, "outlets")
    ratings = read_table(spark, root, "food_ratings")
    folder = new_run_dir(spark, "delivery_models")
    report = []

    def publish(name, kind, df):
        if kind == "table":
            out = sinks.materialize(spark, df, name, "table", os.path.join(folder, name))
        else:
            out = sinks.materialize(spark, df, name, "view")
        report.append((name, kind, out.count()))
        return out

    stg_orders = publish("stg_orders", "view", orders.where(F.col("order_id").isNotNull()))
    stg_users = publish("stg_users", "view", users.where(F.col("user_id").isNotNull()))
    stg_outlets = publish("stg_outlets", "view", outlets)
    stg_ratings = publish("stg_ratings", "view", ratings)
    fact_path = os.path.join(folder, "fct_deliveries")
    load_deliveries_incrementally(spark, stg_orders, stg_outlets, stg_ratings, fact_path)
    fact = sinks.read_or_empty(spark, fact_path, fact_deliveries(orders, outlets, ratings))
    fact.createOrReplaceTempView("fct_deliveries")
    report.append(("fct_deliveries", "incremental", fact.count()))
    behaviour = publish("int_user_behaviour", "table", user_behaviour(stg_orders, stg_ratings))
    publish("dim_users", "table", dim_users(stg_users, behaviour))
    return spark.createDataFrame(report, "model_name string, materialization string, row_count bigint")


# --- the same results stated in DuckDB SQL, for the tests ------------------------------------

# Order of the remaining columns that breaks ties between snapshots, as the library does.
SNAPSHOT_TIES_SQL = ", ".join(f"{c} NULLS FIRST" for c in (
    "user_id", "outlet_id", "rider_id", "order_placed_at", "order_confirmed_at", "picked_up_at", "delivered_at",
    "delivery_address", "drop_lat", "drop_lng", "item_total", "delivery_fee", "platform_discount", "final_amount_paid",
    "payment_method", "promo_code_used", "surge_multiplier", "order_status", "cancellation_reason"))

LATEST_ORDERS_CTE = f"""
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC,
          final_amount_paid DESC, delivered_at DESC NULLS LAST, {SNAPSHOT_TIES_SQL}) AS rn
        FROM food_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
rat AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
          ORDER BY rating_timestamp DESC, rating_id DESC) AS rn FROM food_ratings) WHERE rn = 1)"""

FACT_DELIVERIES_INCREMENTAL_SQL = f"""WITH {LATEST_ORDERS_CTE}
SELECT o.order_id, CAST(o.order_placed_at AS DATE) AS order_date, o.user_id, o.outlet_id, t.cuisine_type, o.rider_id,
  o.item_total, o.delivery_fee, o.platform_discount, o.final_amount_paid, o.surge_multiplier,
  CAST((epoch(date_trunc('minute', o.delivered_at)) - epoch(date_trunc('minute', o.picked_up_at))) / 60 AS BIGINT) AS actual_delivery_mins,
  CAST((epoch(date_trunc('minute', o.delivered_at)) - epoch(date_trunc('minute', o.order_placed_at))) / 60 AS BIGINT) AS total_fulfilment_mins,
  o.order_status, CAST(coalesce(r.user_rating_for_food, 0) AS INTEGER) AS food_rating,
  CAST(coalesce(r.user_rating_for_rider, 0) AS INTEGER) AS rider_rating, o.loaded_at AS _loaded_at
FROM cur o JOIN outlets t ON o.outlet_id = t.outlet_id LEFT JOIN rat r ON o.order_id = r.order_id"""

USER_BEHAVIOUR_CTE = LATEST_ORDERS_CTE + """,
pm AS (SELECT user_id, payment_method FROM (SELECT user_id, payment_method, row_number() OVER (PARTITION BY user_id
         ORDER BY count(*) DESC, payment_method) AS rn FROM cur WHERE user_id IS NOT NULL AND payment_method IS NOT NULL
         GROUP BY 1, 2) WHERE rn = 1),
ub AS (SELECT o.user_id, count(*) AS total_orders, CAST(avg(o.final_amount_paid) AS DOUBLE) AS avg_order_value,
         max(o.order_placed_at) AS last_order_at, count(DISTINCT o.outlet_id) AS unique_outlets,
         any_value(pm.payment_method) AS preferred_payment, CAST(avg(hour(o.order_placed_at)) AS DOUBLE) AS avg_order_hour,
         count(*) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled_orders,
         CAST(sum(o.platform_discount) AS DECIMAL(20,2)) AS total_discount_availed,
         CAST(avg(r.user_rating_for_food) AS DOUBLE) AS avg_food_rating_given
       FROM cur o LEFT JOIN rat r ON o.order_id = r.order_id LEFT JOIN pm ON o.user_id = pm.user_id
       WHERE o.user_id IS NOT NULL GROUP BY o.user_id)"""

USER_BEHAVIOUR_SQL = f"WITH {USER_BEHAVIOUR_CTE} SELECT * FROM ub"

DIM_USERS_SQL = f"""WITH {USER_BEHAVIOUR_CTE}
SELECT u.user_id, u.signup_date, u.is_premium, u.preferred_payment,
  CAST(DATE '2026-06-30' - u.signup_date AS INTEGER) AS account_age_days,
  CAST(2026 - year(u.date_of_birth) AS INTEGER) AS age_approx, ub.total_orders, ub.avg_order_value, ub.avg_order_hour,
  ub.preferred_payment AS most_used_payment, ub.cancelled_orders, ub.total_discount_availed,
  sha256(u.registered_email) AS email_hash, sha256(u.mobile_number) AS phone_hash,
  TIMESTAMPTZ '2026-06-30 00:00:00+00' AS _loaded_at
FROM food_users u LEFT JOIN ub ON u.user_id = ub.user_id"""

ORDERS_ABOVE_CUSTOMER_AVERAGE_SQL = f"""WITH {LATEST_ORDERS_CTE},
a AS (SELECT order_id, user_id, final_amount_paid, avg(final_amount_paid) OVER (PARTITION BY user_id) AS m
      FROM cur WHERE user_id IS NOT NULL)
SELECT a.order_id, a.user_id, a.final_amount_paid, CAST(a.m AS DOUBLE) AS user_avg_amount, u.full_name, u.is_premium
FROM a LEFT JOIN food_users u ON a.user_id = u.user_id WHERE CAST(a.final_amount_paid AS DOUBLE) > CAST(a.m AS DOUBLE)"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n_rows, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_pop(CAST({a} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
            f"AND stddev_pop(CAST({b} AS DOUBLE)) FILTER (WHERE {both}) > 0 "
            f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {both}) END AS correlation FROM cur")


NUMERIC_CORRELATIONS_SQL = f"WITH {LATEST_ORDERS_CTE} " + " UNION ALL ".join(
    _corr_sql(a, b) for i, a in enumerate(NUMERIC_ORDER_COLUMNS) for b in NUMERIC_ORDER_COLUMNS[i + 1:])

UPSERT_FOOD_ORDERS_SQL = f"""
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC,
             final_amount_paid DESC, delivered_at DESC NULLS LAST, {SNAPSHOT_TIES_SQL}) AS rn
           FROM food_orders WHERE order_id IS NOT NULL AND loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC,
             final_amount_paid DESC, delivered_at DESC NULLS LAST, {SNAPSHOT_TIES_SQL}) AS rn
           FROM food_orders WHERE order_id IS NOT NULL AND loaded_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00') WHERE rn = 1)
SELECT order_id, order_status, final_amount_paid, delivered_at, loaded_at FROM t
WHERE order_id NOT IN (SELECT order_id FROM b)
UNION ALL SELECT order_id, order_status, final_amount_paid, delivered_at, loaded_at FROM b"""

DELIVERY_MODELS_BUILD_SQL = f"""
SELECT 'stg_orders' AS model_name, 'view' AS materialization, (SELECT count(*) FROM food_orders WHERE order_id IS NOT NULL) AS row_count
UNION ALL SELECT 'stg_users', 'view', (SELECT count(*) FROM food_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'stg_outlets', 'view', (SELECT count(*) FROM outlets)
UNION ALL SELECT 'stg_ratings', 'view', (SELECT count(*) FROM food_ratings)
UNION ALL SELECT 'fct_deliveries', 'incremental', (SELECT count(*) FROM ({FACT_DELIVERIES_INCREMENTAL_SQL}))
UNION ALL SELECT 'int_user_behaviour', 'table', (SELECT count(*) FROM ({USER_BEHAVIOUR_SQL}))
UNION ALL SELECT 'dim_users', 'table', (SELECT count(*) FROM ({DIM_USERS_SQL}))"""


OUTLET_PAYOUTS_SQL = f"""
WITH o AS (
  SELECT * FROM food_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, final_amount_paid DESC, delivered_at DESC NULLS LAST,
    {SNAPSHOT_TIES_SQL}) = 1),
w AS (
  SELECT outlet_id, CAST(date_trunc('week', order_placed_at) AS DATE) AS week_start, count(*) AS order_count,
    sum(item_total)::DECIMAL(20,2) AS item_sales
  FROM o WHERE order_status = 'DELIVERED' GROUP BY ALL)
SELECT outlet_id, week_start, order_count, item_sales, commission_pct, item_sales::DOUBLE * commission_pct / 100 AS commission,
  item_sales::DOUBLE - item_sales::DOUBLE * commission_pct / 100 AS payout
FROM w LEFT JOIN outlets USING (outlet_id)"""
