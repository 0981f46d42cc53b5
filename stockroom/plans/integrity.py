"""Integrity checks, audits and cleanups over the loaded tables.

Checks count violations instead of failing on the first one, so a load can
report every broken rule at once.  Fact-side checks reduce the fact to its
distinct keys (with their row counts) before comparing with a parent table:
the distinct keys of a fact are dimension-sized, and a hot key collapses in
the map-side combine instead of landing in one join task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flags import flag, strip_space
from ..functions.numeric import MONEY, money_sum, rounded_quotient
from ..functions.regions import mapped_region
from ..functions.rows import split_repeated
from ..sources.schemas import CORE_TABLES, SALES_HISTORY, SPECS, TableSpec
from .derive import net_price


def _long(value) -> F.Column:
    return F.lit(value).cast("long")


def _rules_to_rows(one_row: DataFrame, rules: Sequence[str], names: Sequence[str], label: str,
                   value: str) -> DataFrame:
    """Turn a one-row aggregate with one column per rule into one row per rule."""
    return one_row.select(F.inline(F.array(*[F.struct(F.lit(r).alias(label), F.col(f"`{n}`").cast("long").alias(value))
                                             for r, n in zip(rules, names)])))


# --------------------------------------------------------------------------- flags

FLAG_COLUMNS = (("sku_master", "is_private_label"), ("return_lines", "restockable"),
                ("inventory_snapshot", "stockout_flag"))


def normalize_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace flag text columns by booleans (``1``/``true`` and ``0``/``false``; else NULL)."""
    return df.select([flag(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def flag_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct raw flag text per table and column, its boolean and its row count."""
    parts = []
    for table, column in FLAG_COLUMNS:
        counts = tables[table].groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).cast("long").alias("rows"))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   "raw_value", flag("raw_value").alias("flag"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- constraints

def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row (every copy counts), as one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))),
                                  F.lit(0)).cast("long").alias("violations"))


def constraint_rules(spec: TableSpec) -> list[tuple[str, F.Column]]:
    """(rule name, per-row violation condition) for the not-NULL and length rules."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null]
    rules += [(f"length:{c.name}", F.length(c.name) > c.length) for c in spec.text_columns]
    return rules


def check_constraints(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
    """Primary-key, not-NULL and text-length violations per table and rule, zeros included.

    Each table is scanned once for all row rules (one aggregate of
    ``count_if``s) and once more for key uniqueness (an aggregate by key).
    """
    out = None
    for spec in specs:
        df = tables[spec.name]
        rules = constraint_rules(spec)
        counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
        counts = counts.withColumn("primary_key", key_violations(df, spec.key).scalar())
        names = ["primary_key"] + [name for name, _ in rules]
        rows = _rules_to_rows(counts, names, names, "rule", "violations")
        rows = rows.select(F.lit(spec.name).alias("table_name"), "rule", "violations")
        out = rows if out is None else out.unionByName(rows)
    return out


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys with no exactly equal parent key, with their row counts."""
    keys = (child.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return keys.join(parents, "_key", "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key, per declared key."""
    out = None
    for spec in specs:
        for fk in spec.foreign_keys:
            parent_spec = SPECS[fk.parent]
            orphans = orphan_keys(tables[spec.name], fk.column, tables[fk.parent], parent_spec.key)
            row = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
            row = row.select(F.lit(fk.name).alias("constraint_name"), "orphan_rows")
            out = row if out is None else out.unionByName(row)
    return out


def row_count_audit(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None,
                    names: Sequence[str] | None = None) -> DataFrame:
    """Loaded rows per table next to the expected count (NULL when none is given); never fails."""
    expected = dict(expected or {})
    names = list(names) if names is not None else [s.name for s in CORE_TABLES]
    out = None
    for name in names:
        row = tables[name].agg(F.count(F.lit(1)).cast("long").alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded",
            _long(expected.get(name)).alias("expected"))
        out = row if out is None else out.unionByName(row)
    return out


# --------------------------------------------------------------------------- regions

def remap_regions(df: DataFrame, mapping: Mapping[str, str] | None = None, key: str = "state_code",
                  target: str = "region") -> DataFrame:
    """Set ``target`` from the state-to-region map; keys not in the map keep their value.

    The map is a literal expression evaluated inside each task, so it needs
    no join and no broadcast.  Applying it twice gives the same result.
    """
    mapped = mapped_region(key, mapping)
    return df.withColumn(target, F.coalesce(mapped, F.col(target)))


def region_changes(locations: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Each location's region before and after the remap, and whether it changed."""
    before = F.col("region")
    after = F.coalesce(mapped_region("state_code", mapping), before)
    return locations.select("state_code", before.alias("region_before"), after.alias("region_after")) \
                    .withColumn("changed", ~F.col("region_before").eqNullSafe(F.col("region_after")))


def region_state_counts(locations: DataFrame, region_col: str = "region") -> DataFrame:
    """Number of locations per region (NULL is a group), ordered by region.

    Apply it to the remapped table (``remap_regions``) to count states per
    region after the fix.
    """
    return (locations.groupBy(F.col(region_col).alias("region"))
                     .agg(F.count(F.lit(1)).cast("long").alias("states"))
                     .orderBy(F.col("region").asc_nulls_first()))


def customer_region_audit(customers: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Customers whose stored region differs from the mapped region of their primary state."""
    mapped = mapped_region("primary_state", mapping)
    return (customers.select("customer_id", "primary_state", "region", mapped.alias("mapped_region"))
                     .where(~F.col("region").eqNullSafe(F.col("mapped_region"))))


def sales_state_mismatch(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines shipped to a state other than the customer's primary state.

    Sales collapse to (customer, state) first, so the largest account reaches
    the customer join as a handful of rows.
    """
    per_pair = sales.groupBy("customer_id", "state_code").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), money_sum("revenue").alias("revenue"))
    joined = per_pair.join(customers.select("customer_id", "primary_state"), "customer_id")
    return (joined.where(~F.col("state_code").eqNullSafe(F.col("primary_state")))
                  .select("customer_id", "state_code", "primary_state", "lines", "revenue"))


# --------------------------------------------------------------------------- fact audits

RETURN_RULES = ("orphan_sale", "sku_mismatch", "customer_mismatch", "units_exceed_shipped",
                "before_ship", "value_mismatch")


def return_integrity(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Return lines that contradict their original sale, per rule (zeros included).

    A rule counts a return only when it holds against every sale row with the
    return's transaction id; a comparison with a NULL operand does not hold.
    Identical return rows are compared once and weighted by their copies.
    """
    ret_cols = returns.columns
    grouped = returns.groupBy(*ret_cols).agg(F.count(F.lit(1)).alias("_copies"))
    sale = sales.select(F.col("transaction_id").alias("_s_txn"), F.col("sku_id").alias("_s_sku"),
                        F.col("customer_id").alias("_s_cust"), F.col("units_shipped").alias("_s_units"),
                        F.col("ship_date").alias("_s_ship"), F.col("unit_price").alias("_s_price")).distinct()
    joined = grouped.join(sale, grouped["transaction_id"] == sale["_s_txn"], "left")

    def every(cond):
        return F.min(F.coalesce(cond, F.lit(False)).cast("int"))

    per_return = joined.groupBy(*ret_cols, "_copies").agg(
        F.count("_s_txn").alias("_matches"),
        every(F.col("sku_id") != F.col("_s_sku")).alias("sku_mismatch"),
        every(F.col("customer_id") != F.col("_s_cust")).alias("customer_mismatch"),
        every(F.col("units_returned") > F.col("_s_units")).alias("units_exceed_shipped"),
        every(F.col("return_date") < F.col("_s_ship")).alias("before_ship"),
        every(F.col("return_value") != F.col("units_returned") * F.col("_s_price")).alias("value_mismatch"),
    )
    found = F.col("_matches") > 0
    sums = per_return.agg(
        F.sum(F.when(~found, F.col("_copies")).otherwise(0)).alias("orphan_sale"),
        *[F.sum(F.when(found & (F.col(r) == 1), F.col("_copies")).otherwise(0)).alias(r) for r in RETURN_RULES[1:]])
    sums = sums.select([F.coalesce(F.col(r), F.lit(0)).alias(r) for r in RETURN_RULES])
    return _rules_to_rows(sums, RETURN_RULES, RETURN_RULES, "rule", "returns")


def revenue_reconciliation(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Order lines whose price or revenue disagrees with list price, discount and units.

    For the price rule, lines collapse to (SKU, discount, price) with their
    line and unit counts before the product join: prices repeat, so the join
    sees a small fraction of the lines and no hot SKU.
    """
    priced = (sales.where(F.col("discount_pct").isNotNull() & F.col("unit_price").isNotNull())
                   .groupBy("sku_id", "discount_pct", "unit_price")
                   .agg(F.count(F.lit(1)).alias("_lines"),
                        F.coalesce(F.sum("units_shipped").cast("long"), F.lit(0)).alias("_units")))
    checked = (priced.join(skus.select("sku_id", "list_price").where(F.col("list_price").isNotNull()), "sku_id")
                     .withColumn("_expected", net_price("list_price", "discount_pct"))
                     .where(F.col("unit_price") != F.col("_expected")))
    price_row = checked.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum((F.col("unit_price") - F.col("_expected")) * F.col("_units")), F.lit(0))
         .cast(MONEY).alias("amount")).select(F.lit("price_mismatch").alias("rule"), "rows", "amount")
    billed = F.col("units_shipped") * F.col("unit_price")
    bad_rev = (sales.where(F.col("units_shipped").isNotNull() & F.col("unit_price").isNotNull()
                           & F.col("revenue").isNotNull() & (F.col("revenue") != billed)))
    rev_row = bad_rev.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("revenue") - billed), F.lit(0)).cast(MONEY).alias("amount")
    ).select(F.lit("revenue_mismatch").alias("rule"), "rows", "amount")
    return price_row.unionByName(rev_row)


DATE_RULES = ("null_order_date", "null_ship_date", "ship_before_order", "slow_ship")


def date_anomalies(sales: DataFrame, slow_days: int = 7) -> DataFrame:
    """Order lines with missing or contradictory dates, per rule, with their revenue."""
    o, s = F.col("order_date"), F.col("ship_date")
    both = o.isNotNull() & s.isNotNull()
    conds = {
        "null_order_date": o.isNull(),
        "null_ship_date": s.isNull(),
        "ship_before_order": both & (s < o),
        "slow_ship": both & (F.datediff(s, o) > slow_days),
    }
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    aggs = []
    for rule, cond in conds.items():
        aggs += [F.count_if(cond).cast("long").alias(f"{rule}__rows"),
                 F.coalesce(F.sum(F.when(cond, rev)), F.lit(0)).cast(MONEY).alias(f"{rule}__revenue")]
    one = sales.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}__rows").alias("rows"), F.col(f"{r}__revenue").alias("revenue"))
        for r in DATE_RULES])))


def dedup_sales_history(sales: DataFrame) -> DataFrame:
    """One row per distinct order line (NULL equals NULL) with its number of copies.

    Only lines whose transaction id repeats are compared.
    """
    once, others = split_repeated(sales.select(*SALES_HISTORY.names), "transaction_id")
    return (others.groupBy(*SALES_HISTORY.names).agg(F.count(F.lit(1)).cast("long").alias("copies"))
                  .union(once.withColumn("copies", F.lit(1).cast("long"))))


RECONCILED = ("units_on_order", "reorder_point", "reorder_qty", "inventory_value", "days_on_hand",
              "stockout_flag")


def inventory_reconciliation(snapshots: DataFrame, position: DataFrame) -> DataFrame:
    """Stored policy and position columns against their recomputation, per column.

    ``position`` must carry the stored snapshot columns under ``stored_*``
    names (see ``derive.inventory_position``'s ``carry``).
    """
    pairs = {
        "units_on_order": (F.col("stored_units_on_order").cast("long"), F.col("units_on_order")),
        "reorder_point": (F.col("stored_reorder_point").cast("long"), F.col("reorder_point")),
        "reorder_qty": (F.col("stored_reorder_qty").cast("long"), F.col("reorder_qty")),
        "inventory_value": (F.col("stored_inventory_value"), F.col("inventory_value")),
        "days_on_hand": (F.round(F.col("stored_days_on_hand"), 1), F.col("days_on_hand")),
        "stockout_flag": (flag("stored_stockout_flag"), F.col("stockout")),
    }
    aggs = []
    for name, (stored, calc) in pairs.items():
        both = stored.isNotNull() & calc.isNotNull()
        aggs += [F.count_if(both).cast("long").alias(f"{name}__cmp"),
                 F.count_if(both & (stored != calc)).cast("long").alias(f"{name}__diff")]
    one = position.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__cmp").alias("rows_compared"),
                 F.col(f"{n}__diff").alias("rows_differing")) for n in RECONCILED])))


def supplier_profile(suppliers: DataFrame) -> DataFrame:
    """Supplier base by country: count, mean lead time, quality, on-time rate and tariff.

    Tariff text counts when, trimmed, it spells a plain number; other non-NULL
    text is counted as unparsed.
    """
    text = strip_space("tariff_exposure")
    parses = text.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    tariff = F.when(parses, text.cast("decimal(20,6)"))
    grouped = suppliers.groupBy("country_of_origin").agg(
        F.count(F.lit(1)).cast("long").alias("suppliers"),
        F.sum("lead_time_days").alias("_lead_s"), F.count("lead_time_days").alias("_lead_n"),
        F.sum("quality_score").alias("_q_s"), F.count("quality_score").alias("_q_n"),
        F.sum("on_time_delivery_pct").alias("_o_s"), F.count("on_time_delivery_pct").alias("_o_n"),
        F.sum(tariff).alias("_t_s"), F.count(tariff).alias("_t_n"),
        F.count_if(F.col("tariff_exposure").isNotNull() & ~F.coalesce(parses, F.lit(False))).cast("long")
         .alias("unparsed_tariffs"))
    return grouped.select(
        "country_of_origin", "suppliers",
        rounded_quotient("_lead_s", "_lead_n", 2, 10).alias("avg_lead_days"),
        rounded_quotient("_q_s", "_q_n", 2, 10).alias("avg_quality"),
        rounded_quotient("_o_s", "_o_n", 2, 10).alias("avg_on_time_pct"),
        rounded_quotient("_t_s", "_t_n", 2, 10).alias("avg_tariff_pct"),
        "unparsed_tariffs",
    )
