"""Fraud alerts, team totals, table relationships and the churn forecast: on small made-up tables with results worked out by hand,
and on the given tables against SQL, a plain search or the customers that really came back."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from helpers import assert_same, data_root, duckdb_over
from ledgerlake.operators.hierarchy import roll_up
from ledgerlake.plans import churn, fraud, relationships, teams
from ledgerlake.plans.silver import load_silver


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("build,sql", [(fraud.build_fraud_alerts, fraud.FRAUD_ALERTS_SQL), (teams.build_team_rollup, teams.TEAM_ROLLUP_SQL)])
def test_jobs_match_sql(spark, scale, build, sql):
    assert_same(build(spark, data_root(scale)), duckdb_over(data_root(scale)), sql)


def test_alerts_look_back_across_midnight(spark):
    start = dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.timezone.utc)

    def row(customer, number, minutes, status="COMPLETED", amount=10):
        return f"{customer}-{number}", customer, start + dt.timedelta(minutes=minutes), status, Decimal(amount)

    rows = [row("A", k, 15 * k) for k in range(5)]  # the fifth is exactly 60 minutes after the first
    rows += [row("B", k, 60 * k, "FAILED") for k in range(3)] + [row("B", 3, 24 * 60), row("B", 4, 24 * 60 + 1)]
    rows += [row("C", k, 2000 * k) for k in range(5)] + [row("C", 5, 20_000, amount=50), row("C", 6, 30_000, amount=84)]
    rows += [(f"none-{k}", None, start, "COMPLETED", Decimal(1)) for k in range(9)]
    table = (spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_ts timestamp, status string, amount decimal(18,2)")
             .withColumn("transaction_date", F.to_date("transaction_ts")))
    found = {r.transaction_id: (r.signals, r.severity) for r in fraud.fraud_alerts(table).collect()}
    # C-5 is exactly five times the mean; C-6 is above five times the new mean of 16.67.
    assert found == {"A-4": (["BURST"], "MEDIUM"), "B-3": (["AFTER_FAILURES"], "MEDIUM"), "C-6": (["HIGH_AMOUNT"], "MEDIUM")}
    impact = fraud.blocking_impact(fraud.fraud_alerts(table)).collect()
    assert [tuple(r) for r in impact] == [("MEDIUM", 3, 3)]


def test_totals_over_loops_and_long_lines(spark):
    # 1 <- 2 <- ... <- 40; 101 -> 102 -> 103 -> 104 -> 101 with 105 and 106 below; 201 reports to itself; 301 to someone unknown.
    parents = {1: None} | {k: k - 1 for k in range(2, 41)}
    parents |= {101: 102, 102: 103, 103: 104, 104: 101, 105: 101, 106: 105, 201: 201, 202: 201, 301: 999}
    nodes = spark.createDataFrame([(k, p, k) for k, p in parents.items()], "node long, parent long, weight long")
    found = {r.node: (r.weight, r.in_loop, r.levels_to_top) for r in roll_up(nodes, ["weight"]).collect()}

    def below(top):
        team = set()
        for k in parents:
            line, at = set(), parents[k]
            while at in parents and at not in line:
                line.add(at)
                at = parents[at]
            if top in line and k != top:
                team.add(k)
        return sum(team)

    looped = {101, 102, 103, 104, 201}
    levels = {k: k - 1 for k in range(1, 41)} | {301: 0}
    assert found == {k: (below(k), k in looped, levels.get(k)) for k in parents}


def test_relationships_equal_a_plain_search(spark):
    tables = {"people": spark.createDataFrame([("a ", 1), ("b", 2), ("b", 3), ("c", 4), ("d", 5), ("", 6), (None, 7)], "code string, id int"),
              "orders": spark.createDataFrame([(1, "a", 1.5)] * 8 + [(2, "b", 2.5), (99, " 1", 3.5)], "person long, code string, price double"),
              "empty": spark.createDataFrame([], "code string")}
    sides = {}
    for name, table in tables.items():
        for field in table.schema:
            if field.name != "price":
                cells = [r[0] for r in table.select(field.name).collect()]
                sides[name, field.name] = [v for v in (c.strip() if isinstance(c, str) else c for c in cells) if v not in ("", None)]
    expected = set()
    for child, own in sides.items():
        for parent, keys in sides.items():
            orphans = sum(v not in set(keys) for v in own)
            if child != parent and own and keys and len(set(keys)) >= 0.8 * len(keys) and len(own) - orphans >= 0.9 * len(own):
                expected.add((*child, *parent, len(own), orphans, 100 * (len(own) - orphans) / len(own)))
    found = relationships.table_relationships(tables).collect()
    assert {tuple(r) for r in found} == expected
    assert ("orders", "person", "people", "id", 10, 1, 90.0) in expected


def test_forecast_ranks_and_calibrates(spark):
    silver = load_silver(spark, data_root("sf0.01")).select("customer_id", "transaction_date")
    forecast = churn.churn_forecast(silver).toPandas()
    back = {r[0] for r in silver.where("transaction_date BETWEEN '2026-06-01' AND '2026-06-30'").select("customer_id").distinct().collect()}
    gone = ~forecast.customer_id.isin(back)

    def area(score):
        ranks, n = score.rank(), gone.sum()
        return (ranks[gone].sum() - n * (n + 1) / 2) / (n * (~gone).sum())

    assert area(forecast.churn_probability) >= area(-forecast.txn_count) - 0.03
    assert abs(forecast.churn_probability.mean() - gone.mean()) <= 0.1


def test_forecast_ignores_later_rows_and_needs_no_history(spark):
    first = spark.createDataFrame([("A", dt.date(2026, 5, 30)), ("B", dt.date(2026, 5, 31)), (None, dt.date(2026, 5, 1))], "customer_id string, transaction_date date")
    later = first.unionByName(spark.createDataFrame([("A", dt.date(2026, 6, 1)), ("C", dt.date(2026, 6, 2))], first.schema))
    for table in (first, later):
        assert sorted(tuple(r) for r in churn.churn_forecast(table).collect()) == [("A", 1, 0.5), ("B", 1, 0.5)]
    steady = spark.createDataFrame([("A", dt.date(2026, 1, 1) + dt.timedelta(k)) for k in range(150)], first.schema)
    (only,) = churn.churn_forecast(steady).collect()
    assert only.txn_count == 150 and 0 <= only.churn_probability <= 0.5


def test_forecast_works_in_a_session_that_observed_rows(spark):
    rows = Observation()
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get == {"n": 3}
    table = spark.createDataFrame([(who, dt.date(2026, 1, 1) + dt.timedelta(k)) for who, last in (("gone", 70), ("steady", 150)) for k in range(last)],
                                  "customer_id string, transaction_date date")
    found = {r.customer_id: r.churn_probability for r in churn.churn_forecast(table).collect()}
    assert 0 <= found["steady"] < 0.5 < found["gone"] <= 1
