"""Stream restarts, load behaviour, approximate counts and the open-ended segment jobs."""

import datetime as dt
import os
from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.plans import derive, loads
from stockroom.sources.csv import load_csv
from stockroom.sources.schemas import (CORE_TABLES, INVENTORY_SNAPSHOT,
                                       SALES_HISTORY, SKU_MASTER)
from stockroom.sources.tables import read_table, read_tables
from stockroom.streaming import jobs as streams
from stockroom.streaming.sources import read_table_stream

from .conftest import data_dir
from .test_edge_cases import sale, sku, table


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def _split_into_files(spark, df, folder, name, parts):
    """Write ``df`` as ``parts`` batches of files under ``folder/<name>.parquet/``, returning the batch paths."""
    split = df.withColumn("_b", F.abs(F.xxhash64("transaction_id")) % parts)
    paths = []
    for b in range(parts):
        path = os.path.join(folder, f"batch{b}")
        split.where(F.col("_b") == b).drop("_b").write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage(src, dst_folder, idx):
    """Move the files of one written batch into the watched folder (the stream sees them appear)."""
    os.makedirs(dst_folder, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(dst_folder, f"b{idx}-{f}"))


def test_sales_dedup_stream_survives_restart(spark, root, scratch):
    sales = read_table(spark, root, "sales_history")
    batches = _split_into_files(spark, sales, os.path.join(scratch, "batches"), "sales_history", 3)
    watched = os.path.join(scratch, "in", "sales_history.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, b in enumerate(batches):
        _stage(b, watched, i)
        q = streams.start_sales_dedup(read_table_stream(spark, os.path.join(scratch, "in"), "sales_history"), out, ckpt)
        q.awaitTermination()
    q = streams.start_sales_dedup(read_table_stream(spark, os.path.join(scratch, "in"), "sales_history"), out, ckpt)
    q.awaitTermination()
    result = spark.read.schema(SALES_HISTORY.schema).parquet(out)
    ids = sales.select("transaction_id").distinct().count()
    assert result.count() == ids
    assert result.select("transaction_id").distinct().count() == ids
    assert result.exceptAll(sales).count() == 0


def test_category_month_stream_restart_counts_once(spark, root, scratch):
    sales = read_table(spark, root, "sales_history")
    skus = read_table(spark, root, "sku_master")
    batches = _split_into_files(spark, sales, os.path.join(scratch, "batches"), "sales_history", 2)
    watched = os.path.join(scratch, "in", "sales_history.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, b in enumerate(batches):
        _stage(b, watched, i)
        streams.start_category_month_revenue(read_table_stream(spark, os.path.join(scratch, "in"), "sales_history"),
                                             skus, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).agg(F.sum("lines"), F.sum("revenue")).first()
    want = (sales.where(F.col("order_date").isNotNull()).join(skus.select("sku_id"), "sku_id")
                 .agg(F.count(F.lit(1)), F.sum(F.coalesce("revenue", F.lit(0))))).first()
    assert (got[0], got[1]) == (want[0], want[1])


def test_stockout_alerts_raise_once(spark, scratch):
    rows1 = [{"snapshot_id": "N1", "sku_id": "S1", "week_ending": dt.date(2025, 1, 4), "units_on_hand": 0},
             {"snapshot_id": "N2", "sku_id": "S2", "week_ending": dt.date(2025, 1, 4), "units_on_hand": 3},
             {"snapshot_id": "N3", "sku_id": "S3", "week_ending": dt.date(2025, 1, 4), "units_on_hand": None}]
    rows1.append({"snapshot_id": "N7", "sku_id": "S5", "week_ending": dt.date(2025, 1, 4), "units_on_hand": 0})
    rows2 = [{"snapshot_id": "N9", "sku_id": "S1", "week_ending": dt.date(2025, 1, 4), "units_on_hand": 0},
             {"snapshot_id": "N4", "sku_id": "S2", "week_ending": dt.date(2025, 1, 11), "units_on_hand": 0},
             {"snapshot_id": "N6", "sku_id": "S5", "week_ending": dt.date(2025, 1, 4), "units_on_hand": 0}]
    watched = os.path.join(scratch, "in", "inventory_snapshot.parquet")
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate((rows1, rows2)):
        table(spark, INVENTORY_SNAPSHOT, rows).write.mode("overwrite").parquet(os.path.join(scratch, f"b{i}"))
        _stage(os.path.join(scratch, f"b{i}"), watched, i)
        streams.start_stockout_alerts(read_table_stream(spark, os.path.join(scratch, "in"), "inventory_snapshot"),
                                      out, ckpt).awaitTermination()
    raised = sorted((r.sku_id, r.week_ending) for r in spark.read.parquet(out).collect())
    assert raised == [("S1", dt.date(2025, 1, 4)), ("S2", dt.date(2025, 1, 11)), ("S5", dt.date(2025, 1, 4))]
    got = sorted((r.sku_id, r.week_ending, r.first_snapshot_id) for r in streams.current_alerts(spark, out).collect())
    assert got == [("S1", dt.date(2025, 1, 4), "N1"), ("S2", dt.date(2025, 1, 11), "N4"),
                   ("S5", dt.date(2025, 1, 4), "N6")]


# ----------------------------------------------------------------------------- loads

def test_clean_load_writes_and_dirty_load_refuses(spark, scratch):
    from stockroom.sources.schemas import SPECS
    clean = {s.name: table(spark, s, []) for s in CORE_TABLES}
    clean["sku_master"] = table(spark, SKU_MASTER, [sku("S1", flag=" True")])
    clean["location_master"] = table(spark, SPECS["location_master"], [{"state_code": "TX", "region": "West"}])
    report = loads.load_tables(spark, clean, scratch, expected={"sku_master": 1})
    assert {r.table_name: r.violations for r in report.collect()}["sku_master"] == 0
    stored = spark.read.parquet(os.path.join(scratch, "sku_master")).first()
    assert stored.is_private_label is True
    assert spark.read.parquet(os.path.join(scratch, "location_master")).first().region == "Southwest"

    dirty = dict(clean)
    dirty["sku_master"] = table(spark, SKU_MASTER, [sku("S1"), sku("S1")])
    target = os.path.join(scratch, "dirty")
    with pytest.raises(loads.LoadRejected):
        loads.load_tables(spark, dirty, target)
    assert not os.path.exists(target)


def test_write_tables_round_trip_and_guard(spark, root, scratch):
    tables = read_tables(spark, root, ["sku_master", "customer_master", "return_requests"])
    for fmt in ("parquet", "csv"):
        target = os.path.join(scratch, fmt)
        counts = {r.table_name: r.rows_written for r in loads.write_tables(spark, tables, target, fmt).collect()}
        again = {r.table_name: r.rows_written for r in loads.write_tables(spark, tables, target, fmt).collect()}
        assert counts == again == {n: df.count() for n, df in tables.items()}
        from stockroom.sources.schemas import SPECS
        for name, df in tables.items():
            back = loads.read_written(spark, os.path.join(target, name), SPECS[name], fmt)
            assert back.schema == df.schema if fmt == "parquet" else True
            assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    written = spark.read.parquet(os.path.join(scratch, "parquet", "sku_master"))
    with pytest.raises(ValueError):
        loads.write_tables(spark, {"sku_master": written}, os.path.join(scratch, "parquet"))


def test_csv_load_handles_quotes_and_fails_on_bad_fields(spark, scratch):
    path = os.path.join(scratch, "skus.csv")
    # Made-up rows for the test: a quoted comma, a doubled quote, a CRLF line end and an empty field.
    with open(path, "w", newline="") as fh:
        fh.write("sku_id,category,unit_cost,list_price,gross_margin_pct,fitment_breadth,supplier_count,"
                 "is_private_label,abc_class,xyz_class,composite_score,tier_recommendation\r\n")
        fh.write('S1,"Brakes, Rotors",1.50,2.00,25.0000,3,1,0,,,,\r\n')
        fh.write('S2,"The ""Best"" Filters",,2.00,,,,1,,,,\r\n')
    got = {r.sku_id: r for r in load_csv(spark, path, "sku_master").collect()}
    assert got["S1"].category == "Brakes, Rotors" and got["S1"].unit_cost == D("1.50")
    assert got["S2"].category == 'The "Best" Filters' and got["S2"].unit_cost is None
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("sku_id,category,unit_cost\nS1,Brakes,not-a-number\n")
    with pytest.raises(Exception):
        load_csv(spark, bad, "sku_master").collect()


def test_incremental_merge_is_order_free_and_idempotent(spark, scratch):
    base = [sale("T1", "S1", "10"), sale("T2", "S1", "20"), sale("T3", "S1", "30")]
    e1 = table(spark, SALES_HISTORY, base[:2])
    e2 = table(spark, SALES_HISTORY, [base[2], sale("T1", "S1", "11")])   # T1 comes back corrected

    def final(order, name):
        target = loads.incremental_sales_load(spark, order, os.path.join(scratch, name))
        return sorted(r.transaction_id for r in target.collect())
    assert final([e1, e2], "a") == final([e2, e1], "b") == final([e1, e2, e1, e2], "c") == ["T2", "T3"]
    log = spark.read.parquet(os.path.join(scratch, "c", "log"))
    assert sorted(r.transaction_id for r in log.where("kind = 'conflict'").collect()) == ["T1", "T1"]
    assert log.where("merge_id >= 2").count() == 0
    conflicts = spark.read.parquet(os.path.join(scratch, "c", "conflicts"))
    assert sorted(r.transaction_id for r in conflicts.collect()) == ["T1", "T1"]


def test_returns_merge_rerun_adds_nothing(spark, root, scratch):
    returns = read_table(spark, root, "return_lines")
    requests = read_table(spark, root, "return_requests")
    sales = read_table(spark, root, "sales_history")
    once = loads.returns_merge(returns, requests, sales)
    once.write.parquet(os.path.join(scratch, "once"))
    stored = spark.read.parquet(os.path.join(scratch, "once"))
    twice = loads.returns_merge(stored, requests, sales)
    assert twice.count() == stored.count() == stored.select("return_id").distinct().count()
    assert stored.count() > returns.distinct().count()


def test_run_reports_counts_match_each_report(spark, root, scratch):
    counts = {r.report_name: r.rows_written for r in jobs.run_reports(spark, root, scratch).collect()}
    assert set(counts) == set(loads.REPORT_NAMES)
    for name in loads.REPORT_NAMES:
        direct = getattr(jobs, name)(spark, root)
        stored = spark.read.parquet(os.path.join(scratch, name))
        assert counts[name] == direct.count()
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0, name


# ----------------------------------------------------------------------------- approximate counts

def test_approx_active_customers_within_five_percent(spark, root):
    con = duckdb.connect()
    exact = {(r[0], r[1]): r[2] for r in con.execute(f"""
        SELECT CAST(date_trunc('month', s.order_date) AS DATE), l.region, count(DISTINCT s.customer_id)
        FROM read_parquet('{root}/sales_history.parquet') s
        LEFT JOIN read_parquet('{root}/location_master.parquet') l ON l.state_code = s.state_code
        WHERE s.order_date IS NOT NULL AND s.customer_id IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.month_start, r.region): r.active_customers for r in jobs.approx_active_customers(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_heavy_skus_bounds(spark, root):
    con = duckdb.connect()
    shares = dict(con.execute(f"""
        SELECT sku_id, count(*) * 100.0 / sum(count(*)) OVER () FROM read_parquet('{root}/sales_history.parquet')
        WHERE sku_id IS NOT NULL GROUP BY sku_id""").fetchall())
    got = {r.sku_id: r.line_share_est for r in jobs.approx_heavy_skus(spark, root).collect()}
    assert {k for k, v in shares.items() if v >= 1.0} <= set(got)
    assert all(shares[k] >= 0.5 and abs(v - shares[k]) <= 0.1 for k, v in got.items())


# ----------------------------------------------------------------------------- segments and scores


def test_rfm_scores_and_segments(spark, root):
    rows = jobs.rfm_segmentation(spark, root).collect()
    buyers = [r for r in rows if r.rfm_segment != "No purchases"]
    assert buyers and all(1 <= s <= 5 for r in buyers for s in (r.r_score, r.f_score, r.m_score))
    top = max(buyers, key=lambda r: r.monetary)
    assert top.m_score == 5


def test_expected_revenue_index_balances(spark, root):
    rows = jobs.expected_revenue_index(spark, root).collect()
    total_actual = sum(r.actual_revenue for r in rows)
    assert abs(sum(r.expected_revenue for r in rows) - total_actual) <= D("0.01") * len(rows)
    for r in rows:
        if r.expected_revenue:
            assert abs(r.penetration_index - r.actual_revenue * 100 / r.expected_revenue) < D("0.02")


def test_expand_copies_restores_every_copy(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 250_001)], "k string, n long")
    out = loads.expand_copies(df, "n", chunk=100_000)
    assert out.columns == ["k"]
    assert {r.k: r["count"] for r in out.groupBy("k").count().collect()} == {"a": 3, "c": 250_001}


def test_sketch_distinct_counts_stay_close(spark, root):
    sales = read_table(spark, root, "sales_history")
    locations = read_table(spark, root, "location_master")
    from stockroom.plans import scorecards
    exact = {(r.month_start, r.region): r.active_customers
             for r in scorecards.approx_active_customers(sales, locations).collect()}
    sketch = {(r.month_start, r.region): r.active_customers
              for r in scorecards.approx_active_customers(sales, locations, method="sketch").collect()}
    assert set(exact) == set(sketch)
    # HyperLogLog++ at rsd 0.01: within 3% plus one customer for every group.
    assert all(abs(sketch[k] - exact[k]) <= 0.03 * exact[k] + 1 for k in exact)


def test_command_line_runs_a_job(spark, root, scratch, capsys):
    from stockroom.__main__ import job_names, main
    assert "abc_classification" in job_names() and "stockout_streaks" in job_names()
    assert main(["list"]) == 0
    assert "revenue_trend" in capsys.readouterr().out
    out = os.path.join(scratch, "reasons")
    assert main(["return_reasons", root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.return_reasons(spark, root).count()


# ----------------------------------------------------------------------------- missing keys, addresses and reruns

def test_alerts_are_read_by_week(spark, scratch):
    """Only the folders of the asked weeks are scanned, a missing week among them."""
    path = os.path.join(scratch, "alerts")
    rows = [("a", dt.date(2026, 1, 3), "s1"), ("b", dt.date(2026, 1, 10), "s2"), ("c", None, "s3")]
    spark.createDataFrame(rows, streams.ALERT_SCHEMA).write.partitionBy("week_ending").parquet(path)
    stored = spark.read.schema(streams.ALERT_SCHEMA).parquet(path)
    asked = {("a",): [dt.date(2026, 1, 3)], ("b", "c"): [dt.date(2026, 1, 10), None], (): []}
    for found, weeks in asked.items():
        part = streams.alerts_of_weeks(stored, weeks)
        assert sorted(r.sku_id for r in part.collect()) == list(found)
        assert len({r.f for r in part.select(F.input_file_name().alias("f")).collect()}) == len(found)


def test_streams_read_folder_tables_by_uri(spark, root, scratch):
    """A table kept as a folder gives the same rows by path and by URI; a missing one raises."""
    for name in ("sales_history", "sku_master", "inventory_snapshot"):
        read_table(spark, root, name).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.stream_sales_dedup, jobs.stream_category_month_revenue, jobs.stream_stockout_alerts):
        counts = {job(spark, folder).count() for folder in (scratch, f"file://{scratch}")}
        assert len(counts) == 1 and counts.pop() > 0
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, f"file://{scratch}", "customer_master")


def test_stream_job_goes_on_in_its_target(spark, scratch):
    """A second run reads only the new files; a zero count without a week raises one alert in all."""
    watched, target = os.path.join(scratch, "in", "inventory_snapshot.parquet"), os.path.join(scratch, "alerts")
    week = dt.date(2025, 1, 4)
    for i, rows in enumerate(([("N2", None), ("N3", week)], [("N1", None), ("N4", week)])):
        counts = [{"snapshot_id": n, "sku_id": "S1", "week_ending": w, "units_on_hand": 0} for n, w in rows]
        table(spark, INVENTORY_SNAPSHOT, counts).write.parquet(os.path.join(scratch, f"b{i}"))
        _stage(os.path.join(scratch, f"b{i}"), watched, i)
        got = jobs.stream_stockout_alerts(spark, os.path.join(scratch, "in"), target=target)
    assert sorted((str(r.week_ending), r.first_snapshot_id) for r in got.collect()) == [("2025-01-04", "N3"), ("None", "N1")]


def test_counts_without_a_week_are_no_weeks(spark):
    rows = [{"snapshot_id": f"N{i}", "sku_id": "S1", "week_ending": w, "units_on_hand": 0}
            for i, w in enumerate((dt.date(2025, 1, 4), None))]
    stock, skus = table(spark, INVENTORY_SNAPSHOT, rows), table(spark, SKU_MASTER, [sku("S1")])
    assert derive.stockout_frequency(stock, skus).first().weeks_counted == 1
    streaks = derive.stockout_streaks(stock, skus).first()
    assert (streaks.streaks, streaks.stockout_weeks) == (1, 1)


def test_merging_missing_ids_again_changes_nothing(spark, scratch):
    extract = table(spark, SALES_HISTORY, [sale(None, "S1", "10"), sale("T1", "S1", "20")])
    once = loads.incremental_sales_load(spark, [extract], os.path.join(scratch, "a")).count()
    assert loads.incremental_sales_load(spark, [extract, extract], os.path.join(scratch, "b")).count() == once == 2


def test_month_extracts_reach_the_scan(spark, root):
    extract = loads.month_extracts(read_table(spark, root, "sales_history"))[0]
    plan = extract._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_demand_of_billions_of_units(spark):
    day = dt.date(2025, 6, 3)
    lines = [sale(f"T{i}", "S1", "1", day - dt.timedelta(days=7 * i), shipped=2_000_000_000) for i in range(2)]
    lines += [sale(f"U{i}", "S1", "1", day, shipped=2_000_000_000) for i in range(3)]
    got = derive.demand_variability(table(spark, SALES_HISTORY, lines), table(spark, SKU_MASTER, [sku("S1")])).first()
    assert got.mean_units == 1e10 / 52 and got.std_units > got.mean_units


def test_quarantine_keeps_accepted_and_rejected_rows_apart(spark, scratch):
    tables = {s.name: table(spark, s, []) for s in CORE_TABLES}
    tables["sku_master"] = table(spark, SKU_MASTER, [sku("S1"), sku("S1"), sku("S2"), sku(None)])
    for _ in range(2):  # a rerun gives identical tables
        counts = {(r.table_name, r.rule): r["rows"] for r in loads.quarantine_load(spark, tables, scratch).collect()}
        assert counts == {("sku_master", "accepted"): 2, ("sku_master", "duplicate"): 1, ("sku_master", "not_null"): 1}
        assert sorted(r.sku_id for r in spark.read.parquet(os.path.join(scratch, "sku_master")).collect()) == ["S1", "S2"]
        rejects = {r.rule: r.row for r in loads.rejected_rows(spark, scratch).collect()}
        assert set(rejects) == {"duplicate", "not_null"}
        assert rejects["duplicate"].startswith('{"sku_id":"S1","category":') and '"sku_id":null' in rejects["not_null"]


def test_computed_columns_are_stored(spark, root, scratch):
    for job, name, key, new in (
            (jobs.sku_master_writeback, "sku_master", "sku_id", ["abc_class", "xyz_class", "composite_score", "tier_recommendation"]),
            (jobs.customer_master_writeback, "customer_master", "customer_id", ["rfm_segment", "churn_probability"])):
        before, after = read_table(spark, root, name), job(spark, root, target=scratch)
        assert after.schema == before.schema
        assert after.drop(*new).exceptAll(before.drop(*new)).isEmpty() and after.count() == before.count()
        assert after.where(" OR ".join(f"{c} IS NULL" for c in new)).isEmpty()


def test_refused_load_exits_with_an_error(spark, root, scratch):
    from stockroom.__main__ import main
    assert main(["load_tables", os.path.join(os.path.dirname(root), "odd"), "--target", os.path.join(scratch, "t")]) == 1
    assert not os.path.exists(os.path.join(scratch, "t"))
