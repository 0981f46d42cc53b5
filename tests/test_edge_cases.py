"""Hand-computed answers on small tables built here, including the odd rows real data hides."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom.functions.numeric import rounded_quotient
from stockroom.plans import derive, integrity, reports
from stockroom.sources.schemas import (CUSTOMER_MASTER, INVENTORY_SNAPSHOT, LOCATION_MASTER, RETURN_LINES,
                                       RETURN_REQUESTS, SALES_HISTORY, SKU_MASTER, TableSpec)


def table(spark, spec: TableSpec, rows: list[dict]):
    """A DataFrame of ``spec`` from partial rows; missing columns are NULL."""
    full = [tuple(r.get(c) for c in spec.names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def sale(txn, sku, revenue=None, day=dt.date(2024, 1, 15), cust="C1", state="TX", ordered=None, shipped=None,
         price=None, discount=None, ship=None, channel="EDI"):
    return {"transaction_id": txn, "sku_id": sku, "customer_id": cust, "state_code": state, "order_date": day,
            "ship_date": ship, "revenue": None if revenue is None else D(revenue), "units_ordered": ordered,
            "units_shipped": shipped, "unit_price": None if price is None else D(price),
            "discount_pct": None if discount is None else D(discount), "order_channel": channel}


def sku(sku_id, category="Brakes", cost=None, price=None, margin=None, flag=None):
    return {"sku_id": sku_id, "category": category, "unit_cost": None if cost is None else D(cost),
            "list_price": None if price is None else D(price),
            "gross_margin_pct": None if margin is None else D(margin), "is_private_label": flag}


# ----------------------------------------------------------------------------- exact rounding

def test_rounded_quotient(spark):
    df = spark.createDataFrame([(D("201.00"), D("200.00")), (D("-201.00"), D("200.00")), (D("1.00"), D("0.00"))],
                               "n decimal(22,2), d decimal(22,2)")
    got = [r[0] for r in df.select(rounded_quotient("n", "d", 2, 10)).collect()]
    assert got == [D("1.01"), D("-1.01"), None]
    small = spark.createDataFrame([(D("0.1234496"), D("1"))], "n decimal(20,7), d decimal(20,0)")
    assert small.select(rounded_quotient("n", "d", 4, 7)).first()[0] == D("0.1234")


# ----------------------------------------------------------------------------- reports

def test_revenue_trend_gaps_and_unsold_category(spark):
    skus = table(spark, SKU_MASTER, [sku("S1", "Brakes"), sku("S2", "Filters"), sku("S3", None)])
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "S1", "100.00", dt.date(2024, 1, 10)),
        sale("T2", "S1", "150.00", dt.date(2025, 1, 5)),
        sale("T3", "S1", "10.00", dt.date(2025, 2, 20)),
        sale("T4", "S3", "999.00", dt.date(2024, 6, 1)),   # product without a category adds nothing
        sale("T5", "S1", "5.00", None),                    # no order date adds nothing
    ])
    rows = {(r.category, r.month_start): r for r in reports.revenue_trend(sales, skus).collect()}
    assert len([k for k in rows if k[0] == "Brakes"]) == 14
    jan = rows[("Brakes", dt.date(2025, 1, 1))]
    assert (jan.revenue, jan.revenue_prior_year, jan.yoy_change, jan.yoy_pct) == (D("150.00"), D("100.00"), D("50.00"), D("50.00"))
    feb = rows[("Brakes", dt.date(2025, 2, 1))]
    assert (feb.revenue_prior_year, feb.yoy_change, feb.yoy_pct) == (D("0.00"), D("10.00"), None)
    assert all(r.revenue == 0 for k, r in rows.items() if k[0] == "Filters")
    assert len([k for k in rows if k[0] == "Filters"]) == 14
    assert all(k[0] in ("Brakes", "Filters") for k in rows)


def test_sku_pareto_crossing_row_and_ties(spark):
    skus = table(spark, SKU_MASTER, [sku("S1"), sku("S2"), sku("S3"), sku("S4")])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S1", "50"), sale("T2", "S2", "30"), sale("T3", "S3", "20")])
    out = reports.sku_pareto(sales, skus).collect()
    assert [r.cumulative_pct for r in out] == [D("50.00"), D("80.00"), D("100.00")]
    assert [r.pareto_segment[0] for r in out] == ["A", "A", "B"]
    tied = table(spark, SALES_HISTORY, [sale("T1", "S2", "50"), sale("T2", "S1", "50")])
    out = reports.sku_pareto(tied, skus).collect()
    assert [(r.revenue_rank, r.sku_id, r.cumulative_pct) for r in out] == [(1, "S1", D("50.00")), (2, "S2", D("100.00"))]


def test_customer_concentration_tiers(spark):
    customers = table(spark, CUSTOMER_MASTER, [{"customer_id": c} for c in ("C1", "C2", "C3")])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S", "50", cust="C1"), sale("T2", "S", "30", cust="C2"),
                                         sale("T3", "S", "20", cust="C3")])
    tiers = [r.concentration_tier[:6] for r in reports.customer_concentration(sales, customers).collect()]
    assert tiers == ["Tier 1", "Tier 2", "Tier 3"]


def test_regional_penetration_market_and_ranks(spark):
    locs = table(spark, LOCATION_MASTER, [
        {"state_code": "AA", "region": "R1", "registered_vehicles": 1000},
        {"state_code": "AB", "region": "R1", "registered_vehicles": 3000},
    ])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S", "100", state="AA"), sale("T2", "S", "100", state="AA")])
    r = reports.regional_penetration(sales, locs).first()
    assert (r.registered_vehicles, r.revenue_per_1k_vehicles) == (4000, D("50.00"))

    locs = table(spark, LOCATION_MASTER, [
        {"state_code": "S1", "region": "R1", "registered_vehicles": 1000},
        {"state_code": "S2", "region": "R2", "registered_vehicles": 1000},
        {"state_code": "S3", "region": "R3", "registered_vehicles": 1000},
        {"state_code": "S4", "region": "R4", "registered_vehicles": 0},
        {"state_code": "S5", "region": "R5", "registered_vehicles": 1000},
    ])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S", "2", state="S1"), sale("T2", "S", "2", state="S2"),
                                         sale("T3", "S", "1", state="S3"), sale("T4", "S", "7", state="S4")])
    ranks = {r.region: r.penetration_rank for r in reports.regional_penetration(sales, locs).collect()}
    assert ranks == {"R1": 1, "R2": 1, "R3": 3, "R4": 4}


def test_abc_classes_thresholds_and_degenerate_categories(spark):
    skus = table(spark, SKU_MASTER, [sku("S1"), sku("S2"), sku("S3"), sku("S4"),
                                     sku("X1", "Solo"), sku("Z1", "Zero"), sku("Z2", "Zero")])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S1", "80"), sale("T2", "S2", "15"), sale("T3", "S3", "5"),
                                         sale("T4", "X1", "12"), sale("T5", "Z1", "0")])
    abc = reports.abc_classification(sales, skus)
    got = {r.sku_id: (r.abc_class, r.cumulative_pct_in_category) for r in abc.collect()}
    assert [got[s][0] for s in ("S1", "S2", "S3", "S4")] == ["A", "B", "C", "C"]
    assert got["X1"] == ("C", D("100.0000"))
    assert got["Z1"] == ("C", None) and got["Z2"] == ("C", None)
    dist = {(r.category, r.abc_class): r for r in reports.abc_distribution(abc).collect()}
    assert [dist[("Brakes", c)].pct_of_skus for c in "ABC"] == [D("25.00"), D("25.00"), D("50.00")]
    assert [dist[("Brakes", c)].pct_of_category_revenue for c in "ABC"] == [D("80.00"), D("15.00"), D("5.00")]
    assert dist[("Zero", "C")].pct_of_category_revenue is None


def test_abc_uses_unrounded_share(spark):
    skus = table(spark, SKU_MASTER, [sku("S1"), sku("S2")])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S1", "800000004.00"), sale("T2", "S2", "199999996.00")])
    first = reports.abc_classification(sales, skus).first()
    assert (first.cumulative_pct_in_category, first.abc_class) == (D("80.0000"), "B")


def test_inventory_turns_cases(spark):
    skus = table(spark, SKU_MASTER, [sku("S1", cost="10"), sku("S2", cost="10"), sku("S3", cost="10"),
                                     sku("S4", cost="10")])
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "S1", "1", dt.date(2024, 1, 1), shipped=100),
        sale("T2", "S3", "1", dt.date(2024, 12, 30), shipped=10),
    ])
    inv = table(spark, INVENTORY_SNAPSHOT, [
        {"snapshot_id": "N1", "sku_id": "S1", "inventory_value": D("200"), "days_on_hand": D("10")},
        {"snapshot_id": "N2", "sku_id": "S1", "inventory_value": D("300"), "days_on_hand": D("11")},
        {"snapshot_id": "N3", "sku_id": "S2", "inventory_value": D("50")},
        {"snapshot_id": "N4", "sku_id": "S3", "inventory_value": D("0")},
    ])
    got = {r.sku_id: r for r in reports.inventory_turns(sales, skus, inv).collect()}
    s1 = got["S1"]
    assert (s1.annual_cogs, s1.inventory_turns, s1.days_on_hand_calc, s1.days_on_hand_reported) == \
        (D("1000.00"), D("4.00"), D("91.3"), D("10.5"))
    assert (got["S2"].inventory_turns, got["S2"].days_on_hand_calc) == (D("0.00"), None)
    assert (got["S3"].inventory_turns, got["S3"].days_on_hand_calc) == (None, D("0.0"))
    assert (got["S4"].inventory_turns, got["S4"].days_on_hand_calc, got["S4"].avg_inventory_value) == (None, None, None)


def test_fill_rates(spark):
    skus = table(spark, SKU_MASTER, [sku("S1", "A"), sku("S2", "A"), sku("S3", "B")])
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "S1", "1", ordered=100, shipped=97),
        sale("T2", "S2", "1", ordered=100000, shipped=96996),
        sale("T3", "S3", "1", ordered=0, shipped=0),
    ])
    got = {r.sku_id: (r.fill_rate_pct, r.guardrail_status) for r in reports.fill_rate_by_sku(sales, skus).collect()}
    assert got == {"S1": (D("97.00"), "OK"), "S2": (D("97.00"), "BELOW 97% guardrail"), "S3": (None, "OK")}

    skus = table(spark, SKU_MASTER, [sku("S1", "A"), sku("S2", "B"), sku("S3", None)])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S1", "1", ordered=2, shipped=1),
                                         sale("T2", "S2", "1", ordered=98, shipped=98)])
    rows = reports.fill_rate_by_category(sales, skus).collect()
    assert rows[-1].is_overall and rows[-1].fill_rate_pct == D("99.00")
    sales = sales.unionByName(table(spark, SALES_HISTORY, [sale("T3", "S3", "1", ordered=1, shipped=1)]))
    rows = reports.fill_rate_by_category(sales, skus).collect()
    labelled = [r for r in rows if r.category == "** OVERALL **"]
    assert len(labelled) == 2 and rows[-1].is_overall and not labelled[0].is_overall


def test_return_rate_and_reasons(spark):
    skus = table(spark, SKU_MASTER, [sku("S1", "A")])
    sales = table(spark, SALES_HISTORY, [sale(f"T{i}", "S1", "100", shipped=1) for i in range(3)])
    returns = table(spark, RETURN_LINES, [
        {"return_id": "R1", "transaction_id": "T0", "sku_id": "S1", "customer_id": "C1", "return_value": D("15"),
         "return_reason": "Defective", "units_returned": 1},
        {"return_id": "R2", "transaction_id": "T1", "sku_id": "S1", "customer_id": "C1", "return_value": D("15"),
         "return_reason": None, "units_returned": 1},
    ])
    row = [r for r in reports.return_rate_by_category(sales, returns, skus).collect() if not r.is_overall][0]
    assert (row.revenue, row.return_value, row.return_rate_value_pct) == (D("300.00"), D("30.00"), D("10.00"))
    returns = table(spark, RETURN_LINES, [
        {"return_id": "R1", "transaction_id": "T0", "sku_id": "S1", "customer_id": "C1", "return_value": D("75")},
        {"return_id": "R2", "transaction_id": "T0", "sku_id": "S1", "customer_id": "C1", "return_value": D("25"),
         "return_reason": "Wrong Part"},
    ])
    got = {r.return_reason: r.pct_of_return_value for r in reports.return_reasons(returns).collect()}
    assert got == {None: D("75.00"), "Wrong Part": D("25.00")}


# ----------------------------------------------------------------------------- load and integrity

def test_flag_text(spark):
    df = spark.createDataFrame([("1",), ("0",), ("True",), ("False",), ("x",), (None,), (" 1",), ("yes",)], "f string")
    got = [r[0] for r in integrity.normalize_flags(df, ["f"]).collect()]
    assert got == [True, False, True, False, None, None, True, None]


def test_constraints_and_foreign_keys_count_planted_violations(spark):
    skus = table(spark, SKU_MASTER, [sku("S1"), sku("S1"), sku(None)])
    customers = table(spark, CUSTOMER_MASTER, [{"customer_id": "C1"}])
    locations = table(spark, LOCATION_MASTER, [{"state_code": "TX"}])
    sales = table(spark, SALES_HISTORY, [sale("T1", "S1"), sale("T2", "NOPE", state="TXS")])
    empty = {s.name: table(spark, s, []) for s in (RETURN_LINES, INVENTORY_SNAPSHOT)}
    from stockroom.sources.schemas import SUPPLIER_MASTER
    tables = {"sku_master": skus, "customer_master": customers, "location_master": locations,
              "sales_history": sales, "supplier_master": table(spark, SUPPLIER_MASTER, []), **empty}
    checks = {(r.table_name, r.rule): r.violations for r in integrity.check_constraints(tables).collect()}
    assert checks[("sku_master", "primary_key")] == 3
    assert checks[("sku_master", "not_null:sku_id")] == 1
    assert checks[("sales_history", "length:state_code")] == 1
    fks = {r.constraint_name: r.orphan_rows for r in integrity.check_foreign_keys(tables).collect()}
    assert fks["fk_sales_sku"] == 1 and fks["fk_sales_state"] == 1 and fks["fk_sales_customer"] == 0


def test_region_remap(spark):
    locs = table(spark, LOCATION_MASTER, [{"state_code": "TX", "region": "West"},
                                          {"state_code": "PR", "region": "Other"}])
    got = {r.state_code: (r.region_after, r.changed) for r in integrity.region_changes(locs).collect()}
    assert got == {"TX": ("Southwest", True), "PR": ("Other", False)}
    twice = integrity.remap_regions(integrity.remap_regions(locs))
    assert {r.state_code: r.region for r in twice.collect()} == {"TX": "Southwest", "PR": "Other"}


# ----------------------------------------------------------------------------- derivations

def test_prices(spark):
    skus = table(spark, SKU_MASTER, [sku("S1", cost="30.17", margin="43.33"), sku("S2", cost="1", margin="100")])
    got = {r.sku_id: r.list_price_calc for r in derive.price_from_margin(skus).collect()}
    assert got == {"S1": D("53.24"), "S2": None}
    from stockroom.sources.schemas import OPEN_ORDER_LINES
    lines = table(spark, OPEN_ORDER_LINES, [{"transaction_id": "O1", "sku_id": "S1", "customer_id": "C1",
                                             "units_ordered": 3, "units_shipped": 2, "discount_pct": D("15")}])
    skus = table(spark, SKU_MASTER, [sku("S1", price="19.99")])
    customers = table(spark, CUSTOMER_MASTER, [{"customer_id": "C1", "primary_state": "OH"}])
    r = derive.price_order_lines(lines, skus, customers).first()
    assert (r.unit_price, r.revenue, r.state_code) == (D("16.99"), D("33.98"), "OH")


def test_week_ending(spark):
    df = spark.createDataFrame([(dt.date(2026, 5, 24),), (dt.date(2026, 5, 30),), (dt.date(2026, 5, 31),)], "d date")
    from stockroom.functions.dates import week_ending
    assert [r[0] for r in df.select(week_ending("d")).collect()] == \
        [dt.date(2026, 5, 30), dt.date(2026, 5, 30), dt.date(2026, 6, 6)]


def test_value_returns(spark):
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "S1", "20", shipped=2, price="10", ship=dt.date(2024, 1, 2)),
        sale("T2", "S1", "0", shipped=0, price="10", ship=dt.date(2024, 1, 2)),
        sale("T3", "S1", "10", shipped=1, price="10"), sale("T3", "S1", "20", shipped=2, price="10"),
    ])
    reqs = table(spark, RETURN_REQUESTS, [
        {"return_id": "R1", "transaction_id": "T1", "return_reason": "Wrong Part", "units_requested": 3,
         "lag_days": 5, "handling_rate": D("2.50"), "resellable": True},
        {"return_id": "R1", "transaction_id": "T1", "return_reason": "Wrong Part", "units_requested": 3,
         "lag_days": 5, "handling_rate": D("2.50"), "resellable": True},
        {"return_id": "R2", "transaction_id": "T2", "units_requested": 1},
        {"return_id": "R3", "transaction_id": "T3", "units_requested": 1},
        {"return_id": "R4", "transaction_id": "NOPE", "units_requested": 1},
    ])
    out = derive.value_returns(reqs, sales).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.units_returned, r.return_value, r.handling_cost, r.restockable, r.return_date) == \
        (2, D("20.00"), D("5.00"), True, dt.date(2024, 1, 7))


def test_demand_policy_and_position(spark):
    as_of = dt.date(2025, 12, 31)
    skus = table(spark, SKU_MASTER, [sku("S0", cost="2"), sku("S1", cost="2"), sku("S2", cost="2"), sku("S3", cost="2")])
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "S1", "1", as_of, shipped=1),
        sale("T2", "S2", "1", as_of - dt.timedelta(days=364), shipped=364),
        sale("T3", "S2", "1", as_of - dt.timedelta(days=365), shipped=500),
        sale("T4", "S3", "1", as_of, shipped=377),
    ])
    demand = {r.sku_id: r for r in derive.trailing_demand(sales, skus, as_of=as_of).collect()}
    assert demand["S0"].avg_daily_demand == 0.05
    assert demand["S1"].avg_daily_demand == 1 / 364
    assert demand["S2"].trailing_units == 364
    leads = spark.createDataFrame([("S0", 16), ("S2", 16), ("S3", 16)], "sku_id string, lead_days int")
    policy = derive.reorder_policy(derive.trailing_demand(sales, skus, as_of=as_of), leads)
    got = {r.sku_id: (r.reorder_point, r.reorder_qty) for r in policy.collect()}
    assert got["S2"] == (21, 28) and got["S3"][1] == 29 and got["S0"][1] == 2
    snaps = table(spark, INVENTORY_SNAPSHOT, [
        {"snapshot_id": f"N{q}", "sku_id": "S2", "units_on_hand": q} for q in (21, 22, 0)])
    pos = {r.units_on_hand: r for r in derive.inventory_position(snaps, policy, skus).collect()}
    assert [pos[q].units_on_order for q in (21, 22, 0)] == [28, 0, 28]
    assert [pos[q].stockout for q in (21, 22, 0)] == [False, False, True]
    assert pos[21].days_on_hand == D("21.0") and pos[21].inventory_value == D("42.00")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_running_total_matches_plain_window(spark, parts):
    """The range-partitioned running total equals a one-task window, hot groups and ties included."""
    import random
    from pyspark.sql import Window

    from stockroom.operators.ranking import ranked_running_total
    rnd = random.Random(parts)
    rows = [(f"K{i:05d}", rnd.choice(["hot"] * 6 + ["a", "b", None]), D(rnd.choice([0, 5, 5, 10, 17, 250]))) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, g string, v decimal(22,2)")
    fast = ranked_running_total(df, "v", "k", ["g"], parts=parts)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k"))
    plain = (df.withColumn("rank", F.row_number().over(w))
               .withColumn("running", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("total", F.sum("v").over(Window.partitionBy("g"))))
    cols = ["k", "g", "v", "rank", "running", "total"]
    assert sorted(fast.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_stockout_streaks_break_on_missing_weeks(spark):
    skus = table(spark, SKU_MASTER, [sku("S1"), sku("S2")])
    sat = dt.date(2025, 1, 4)
    counts = [0, 0, 5, 0, None, 0, 0, 0]           # week 4 has no count, so it ends a run
    rows = [{"snapshot_id": f"N{i}", "sku_id": "S1", "week_ending": sat + dt.timedelta(days=7 * i), "units_on_hand": c}
            for i, c in enumerate(counts)]
    rows += [{"snapshot_id": "R2", "sku_id": "S1", "week_ending": sat + dt.timedelta(days=14), "units_on_hand": 0},
             {"snapshot_id": "M1", "sku_id": "S2", "week_ending": sat, "units_on_hand": 4},
             {"snapshot_id": "X1", "sku_id": "GONE", "week_ending": sat, "units_on_hand": 0}]
    got = {r.sku_id: r for r in derive.stockout_streaks(table(spark, INVENTORY_SNAPSHOT, rows), skus).collect()}
    s1 = got["S1"]
    # The re-posted zero count puts week 2 out of stock too: runs are weeks 0-3 and 5-7.
    assert (s1.stockout_weeks, s1.streaks, s1.longest_streak) == (7, 2, 4)
    assert s1.last_streak_end == sat + dt.timedelta(days=49)
    assert (got["S2"].stockout_weeks, got["S2"].streaks, got["S2"].last_streak_end) == (0, 0, None)
    assert "GONE" not in got


def test_rounded_quotient_matches_exact_decimal_rounding(spark):
    """Brute force: random signed quotients against Python's exact decimal rounding."""
    import random
    from decimal import ROUND_HALF_UP, localcontext
    rnd = random.Random(11)
    pairs = []
    for _ in range(400):
        n = D(rnd.randint(-10**12, 10**12)) / 100
        d = D(rnd.choice([1, -1]) * rnd.randint(1, 10**9)) / 100
        pairs.append((n, d))
    pairs += [(D("0.05"), D("0.10")), (D("-0.05"), D("0.10")), (D("1.00"), D("3.00")), (D("0"), D("7"))]
    df = spark.createDataFrame(pairs, "n decimal(22,2), d decimal(22,2)")
    for scale in (0, 2, 4, 6):
        got = [r[0] for r in df.select(rounded_quotient("n", "d", scale)).collect()]
        with localcontext() as ctx:
            ctx.prec = 60
            want = [(n / d).quantize(D(1).scaleb(-scale), rounding=ROUND_HALF_UP) for n, d in pairs]
        assert got == want, scale


def test_dead_stock_lists_idle_stock_only(spark):
    as_of = dt.date(2025, 12, 31)
    skus = table(spark, SKU_MASTER, [sku("NEVER", cost="2"), sku("OLD", cost="3"), sku("EMPTY", cost="1"),
                                     sku("BUSY", cost="1")])
    sales = table(spark, SALES_HISTORY, [
        sale("T1", "OLD", "1", as_of - dt.timedelta(days=400), shipped=5),
        sale("T2", "EMPTY", "1", as_of - dt.timedelta(days=400), shipped=5),
        sale("T3", "BUSY", "1", as_of, shipped=1),
    ])
    week = dt.date(2025, 12, 27)
    snaps = table(spark, INVENTORY_SNAPSHOT, [
        {"snapshot_id": "A", "sku_id": "NEVER", "week_ending": week, "units_on_hand": 4},
        {"snapshot_id": "B", "sku_id": "OLD", "week_ending": week - dt.timedelta(days=7), "units_on_hand": 9},
        {"snapshot_id": "C", "sku_id": "OLD", "week_ending": week, "units_on_hand": 6},
        {"snapshot_id": "D", "sku_id": "EMPTY", "week_ending": week, "units_on_hand": 0},
        {"snapshot_id": "E", "sku_id": "BUSY", "week_ending": week, "units_on_hand": 8},
    ])
    got = {r.sku_id: r for r in derive.dead_stock(sales, skus, snaps, as_of=as_of).collect()}
    assert set(got) == {"NEVER", "OLD"}
    assert (got["OLD"].units_on_hand, got["OLD"].stock_value, got["OLD"].days_since_last_order) == (6, D("18.00"), 400)
    assert (got["NEVER"].last_order_date, got["NEVER"].days_since_last_order) == (None, None)
