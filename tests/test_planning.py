"""Forecasts, allocation, baskets and the published refresh, by hand-worked answers and plain recomputation."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from stockroom import jobs
from stockroom.plans import refresh
from stockroom.plans.baskets import parts_bought_together
from stockroom.plans.demand import demand_forecast, unconstrained_demand
from stockroom.plans.returning import return_curves
from stockroom.plans.stock import open_order_allocation, stock_roll_forward
from stockroom.sources.schemas import SPECS
from stockroom.sources.tables import read_table

from .conftest import data_dir

LAST = dt.date(2026, 6, 27)  # a Saturday


def table(spark, name, rows):
    """Rows of a table of which only some columns are given; the others are null."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def day(n):
    return LAST + dt.timedelta(days=n)


def sale(i, sku, n, units, ship=None, **more):
    return {"transaction_id": f"T{i}", "sku_id": sku, "customer_id": "C", "order_date": day(n), "units_shipped": units,
            "ship_date": None if ship is None else day(ship), **more}


def test_stock_goes_to_the_oldest_lines(spark):
    counts = table(spark, "inventory_snapshot", [
        {"snapshot_id": "1", "sku_id": "A", "week_ending": day(-7), "units_on_hand": 90},
        {"snapshot_id": "2", "sku_id": "A", "week_ending": day(0), "units_on_hand": 50},
        {"snapshot_id": "3", "sku_id": "A", "week_ending": day(0), "units_on_hand": 9}])
    sales = table(spark, "sales_history", [sale(1, "A", -1, 3, ship=1), sale(1, "A", -1, 3, ship=1), sale(2, "A", -1, 7, ship=0)])
    waiting = [("a", 2, 3), ("b", 3, 4), ("c", 3, 1), ("d", None, 2), ("e", 1, None), ("f", 1, -4)]
    lines = table(spark, "open_order_lines", [
        *[{"transaction_id": i, "sku_id": "A", "order_date": n and day(n), "units_ordered": u, "units_shipped": 99} for i, n, u in waiting],
        {"transaction_id": "g", "sku_id": "B", "order_date": day(1), "units_ordered": 2},
        {"transaction_id": "h", "sku_id": "A", "order_date": day(1), "units_ordered": 1, "units_shipped": 1, "ship_date": day(2)}])
    got = {r.transaction_id: (r.units_allocated, r.units_backordered) for r in open_order_allocation(lines, counts, sales).collect()}
    assert got == {"a": (3, 0), "b": (2, 2), "c": (0, 1), "d": (0, 2), "e": (0, 0), "f": (0, 0), "g": (0, 2)}


def test_stock_changes_without_a_record(spark):
    counts = table(spark, "inventory_snapshot", [
        {"snapshot_id": str(i), "sku_id": "A", "week_ending": day(n), "units_on_hand": u} for i, (n, u) in enumerate([(-21, 20), (-7, 12), (0, 12), (7, None)])])
    sales = table(spark, "sales_history", [sale(1, "A", -30, 4, ship=-21), sale(2, "A", -20, 6, ship=-20), sale(3, "A", -7, 2, ship=0)])
    returns = table(spark, "return_lines", [
        {"return_id": "1", "transaction_id": "T2", "sku_id": "A", "return_date": day(-7), "units_returned": 1, "restockable": " True"},
        {"return_id": "2", "transaction_id": "T2", "sku_id": "A", "return_date": day(-8), "units_returned": 5, "restockable": "0"}])
    got = [tuple(r)[1:] for r in stock_roll_forward(counts, sales, returns).orderBy("week_ending").collect()]
    assert got == [(day(-7), day(-21), 20, 6, 1, 12, -3), (day(0), day(-7), 12, 2, 0, 12, 2)]


def test_large_baskets_are_counted_without_a_row_for_each_pair(spark):
    rows = [sale(0, f"S{s:03}", -n, 1) for n in range(3) for s in range(300)]
    pairs = parts_bought_together(table(spark, "sales_history", rows), 3)
    assert {tuple(r)[2:] for r in pairs.collect()} == {(3, 3, 3, 1.0)} and pairs.count() == 300 * 299 // 2
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "sku_a" not in plan.split("FlatMapGroupsInArrow")[1]


@pytest.mark.parametrize("slice_size", [3, 1000])
def test_pairs_equal_a_plain_count(spark, slice_size):
    """One basket has hundreds of SKUs, and is dealt into many slices."""
    draw = random.Random(5)
    baskets = [{f"S{draw.randint(0, 30):03}" for _ in range(draw.randint(1, 6))} for _ in range(60)] + [{f"S{i:03}" for i in range(300)}]
    rows = [sale(0, sku, -n, 1) for n, basket in enumerate(baskets) for sku in sorted(basket)]
    got = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in parts_bought_together(table(spark, "sales_history", rows * 2), 2, slice_size).collect()}
    alone = Counter(s for b in baskets for s in b)
    pairs = {p: n for p, n in Counter(p for b in baskets for p in combinations(sorted(b), 2)).items() if n >= 2}
    assert {p: v[:3] for p, v in got.items()} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(v[3] == pytest.approx(v[0] * len(baskets) / (v[1] * v[2])) for v in got.values())


def test_forecasts_do_not_know_later_sales(spark):
    root = os.path.join(data_dir(), "sf0.01")
    sales, skus = read_table(spark, root, "sales_history"), read_table(spark, root, "sku_master")
    found = demand_forecast(sales, skus).toPandas()
    assert len(found) == 26 * skus.count() and (found.forecast_units >= 0).all() and found.forecast_units.notna().all()
    test = found[found.actual_units.notna()]
    assert len(test) * 2 == len(found)
    first = min(test.week_ending) - dt.timedelta(days=6)

    plain = sales.where(f"order_date < '{first}' and order_date >= '{first - dt.timedelta(days=364)}'").groupBy("sku_id").sum("units_shipped").toPandas()
    mean = test.sku_id.map(plain.set_index("sku_id").iloc[:, 0] / 52).fillna(0.0).astype(float)
    actual = test.actual_units.astype(float)
    assert (test.forecast_units - actual).abs().sum() <= 1.05 * (mean - actual).abs().sum()

    changed = sales.selectExpr(*[f"if(order_date >= '{first}', 1000, {c}) as {c}" if c == "units_shipped" else c for c in sales.columns])
    again = demand_forecast(changed, skus).toPandas()
    both = test.merge(again, on=["sku_id", "week_ending"])
    assert (both.forecast_units_x == both.forecast_units_y).all() and (both.actual_units_x != both.actual_units_y).any()


def test_no_sales_give_no_forecast(spark):
    skus = table(spark, "sku_master", [{"sku_id": "A"}])
    assert demand_forecast(table(spark, "sales_history", []), skus).count() == 0
    young = demand_forecast(table(spark, "sales_history", [sale(1, "A", 0, 52), sale(2, "B", -3, 5)]), skus).collect()
    assert len(young) == 26 and {r.forecast_units for r in young if r.week_ending <= LAST} == {0.0}


def test_demand_in_weeks_without_stock(spark):
    """A sold 4 a week, but 1 in four weeks without stock; B never ran out; C has no sales."""
    short = {3, 10, 20, 30}
    rows = [sale(i, "A", -7 * i, 1 if i in short else 4) for i in range(52)] + [sale(99, "B", 0, 52)]
    counts = [{"snapshot_id": f"{i}", "sku_id": "A", "week_ending": day(-7 * i), "units_on_hand": 0 if i in short else 5} for i in range(52)]
    skus = table(spark, "sku_master", [{"sku_id": s} for s in "ABC"])
    got = {r.sku_id: r for r in unconstrained_demand(table(spark, "sales_history", rows), table(spark, "inventory_snapshot", counts), skus).collect()}
    assert (got["A"].short_weeks, got["A"].recorded_units) == (4, pytest.approx(196 / 52)) and got["A"].demand_units == pytest.approx(4)
    assert (got["B"].short_weeks, got["B"].recorded_units, got["B"].demand_units) == (0, 1.0, 1.0)
    assert (got["C"].recorded_units, got["C"].demand_units, got["C"].trial_units) == (0.0, 0.0, 0.0)


def test_the_trial_comes_closer_than_what_was_left(spark):
    root = os.path.join(data_dir(), "sf0.01")
    sales, stock, skus = (read_table(spark, root, n) for n in ("sales_history", "inventory_snapshot", "sku_master"))
    found = unconstrained_demand(sales, stock, skus).toPandas()
    assert (found.demand_units >= found.recorded_units).all()
    latest = sales.agg({"order_date": "max"}).first()[0]
    end = latest + dt.timedelta(days=(5 - latest.weekday()) % 7)
    units = {s: [0] * 52 for s in found.sku_id}
    for r in sales.where("order_date is not null").select("sku_id", "order_date", "units_shipped").collect():
        week = 51 - (end - r.order_date).days // 7
        if week >= 0 and r.sku_id in units:
            units[r.sku_id][week] += r.units_shipped or 0
    cut = {s: sum(min(x, sum(u[::2]) // 26) if i % 2 else x for i, x in enumerate(u)) / 52 for s, u in units.items()}
    left = sum(abs(cut[r.sku_id] - r.recorded_units) for r in found.itertuples())
    assert (found.trial_units - found.recorded_units).abs().sum() <= 0.9 * left


def test_return_curve_of_a_few_lines(spark):
    """Four lines: back after 2 days, out for 3 and 10 days, back after 5; the last two rows disagree and don't count."""
    sales = table(spark, "sales_history", [sale(1, "A", -9, 1, ship=-8), sale(2, "A", -9, 1, ship=-3), sale(3, "A", -20, 1, ship=-10),
                                           sale(4, "A", -9, 1, ship=-6), sale(5, "A", 0, 1, ship=-6), sale(5, "A", 0, None, ship=-6, units_ordered=1)])
    returns = table(spark, "return_lines", [{"transaction_id": f"T{i}", "return_date": day(n)} for i, n in [(1, -6), (1, -2), (4, -1), (3, 4), (2, -5), (5, -4)]])
    got = [tuple(r) for r in return_curves(sales, returns, table(spark, "sku_master", [{"sku_id": "A", "category": "x"}])).orderBy("days_since_ship").collect()]
    assert [r[:4] for r in got] == [("x", 2, 4, 1), ("x", 5, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([25.0, 62.5])


def test_a_refresh_is_seen_whole_or_not_at_all(spark, scratch, monkeypatch):
    root = os.path.join(data_dir(), "sf0.001")
    assert refresh.published_root(spark, scratch) is None
    first = {(r.kind, r.name): (r.rows_written, r.revenue) for r in jobs.full_refresh(spark, root, scratch).collect()}
    assert len(first) == 18
    revenue = first["table", "sales_history"][1]
    assert all(first["report", n][1] == revenue for n in ("sku_pareto", "customer_concentration", "abc_classification", "abc_distribution"))
    skus = refresh.read_published(spark, scratch, "table", "sku_master")
    assert dict(skus.dtypes)["is_private_label"] == "boolean" and skus.where("xyz_class is not null").count() > 0
    published = refresh.published_root(spark, scratch)
    assert os.path.exists(os.path.join(published, "tables", "sales_history"))
    assert not os.path.exists(os.path.join(published, "loaded", "sales_history"))  # order lines are stored once

    def broken(*_):
        raise RuntimeError("the run ends here")

    monkeypatch.setattr(refresh, "run_reports", broken)
    with pytest.raises(RuntimeError, match="ends here"):
        jobs.full_refresh(spark, root, scratch)
    assert refresh.published_root(spark, scratch) == published
    assert refresh.read_published(spark, scratch, "report", "sku_pareto").count() == first["report", "sku_pareto"][0]
