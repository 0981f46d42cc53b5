"""Loads compare only the rows that share a key, and shuffle no others."""

import datetime as dt
import os

import pytest
from stockroom.plans.integrity import dedup_sales_history
from stockroom.plans.loads import quarantine_load, shared_ids
from stockroom.sources.schemas import CORE_TABLES, SPECS


@pytest.fixture
def large_tables(spark):
    """No table counts as small enough to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def sales(spark, ids):
    schema = SPECS["sales_history"].schema
    return spark.createDataFrame([tuple(i if c == "transaction_id" else None for c in schema.names) for i in ids], schema)


def test_copies_are_counted_with_and_without_an_id(spark):
    found = {r.transaction_id: r.copies for r in dedup_sales_history(sales(spark, ["a", "b", "b", None, None])).collect()}
    assert found == {"a": 1, "b": 2, None: 2}


def test_only_ids_of_several_extracts_are_looked_up_in_the_log(spark):
    found = shared_ids(spark, [sales(spark, ids) for ids in (["a", "b", "b", None], ["c"], ["a", "d", "d", None])])
    assert {r.transaction_id for r in found.collect()} == {"a", None}


def test_load_of_large_tables_settles_every_rule(spark, scratch, large_tables):
    def table(name, *found):
        return spark.createDataFrame([tuple(r.get(c) for c in SPECS[name].names) for r in found], SPECS[name].schema)

    def line(i, sku="S", units=1):
        return {"transaction_id": i, "sku_id": sku, "customer_id": "C", "state_code": "TX", "units_ordered": units}

    tables = {s.name: table(s.name) for s in CORE_TABLES} | {
        "location_master": table("location_master", {"state_code": "TX"}),
        "customer_master": table("customer_master", {"customer_id": "C"}),
        "sku_master": table("sku_master", {"sku_id": "S"}),
        "sales_history": table("sales_history", line("a"), line("b"), line("b"), line("c"), line("c", units=2), line("d", "gone"),
                               line("e", "gone"), line("e", "gone"), line(None), line("f" * 21)),
        "return_lines": table("return_lines", *[{"return_id": f"R{t}", "transaction_id": t, "sku_id": "S", "customer_id": "C"} for t in "abcd"])}
    counts = {(r.table_name, r.rule): r["rows"] for r in quarantine_load(spark, tables, scratch).collect()}
    assert {rule: n for (name, rule), n in counts.items() if name == "sales_history"} == {
        "accepted": 2, "duplicate": 2, "primary_key": 2, "foreign_key": 2, "not_null": 1, "length": 1}
    assert counts["return_lines", "accepted"] == counts["return_lines", "foreign_key"] == 2
    assert sorted(r.transaction_id for r in spark.read.parquet(os.path.join(scratch, "sales_history")).collect()) == ["a", "b"]
