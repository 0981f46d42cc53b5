"""Declared schemas of the distributor's tables.

Each column carries its Spark type and, for text, the declared maximum length
in characters.  Spark strings have no length limit, so the limits are checked
by ``stockroom.plans.integrity`` rather than enforced on write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DATE = T.DateType()
BOOL = T.BooleanType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def not_null(self) -> list[str]:
        """The primary key and every foreign-key column."""
        return [self.key] + [fk.column for fk in self.foreign_keys]

    @property
    def text_columns(self) -> list[Column]:
        return [c for c in self.columns if c.length is not None]


def _cols(*spec) -> tuple[Column, ...]:
    return tuple(Column(*s) for s in spec)


LOCATION_MASTER = TableSpec("location_master", _cols(
    ("state_code", STR, 2), ("state_name", STR, 40), ("region", STR, 30), ("market_tier", STR, 20),
    ("registered_vehicles", LONG), ("population", LONG), ("vehicles_per_capita", dec(10, 4)),
    ("actual_revenue_ly", dec(14, 2)), ("expected_revenue", dec(14, 2)), ("penetration_pct", dec(7, 4)),
))

SUPPLIER_MASTER = TableSpec("supplier_master", _cols(
    ("supplier_id", STR, 20), ("supplier_name", STR, 120), ("country_of_origin", STR, 50),
    ("lead_time_days", INT), ("quality_score", dec(7, 4)), ("tariff_exposure", STR, 20),
    ("min_order_qty", INT), ("on_time_delivery_pct", dec(7, 4)),
))

CUSTOMER_MASTER = TableSpec("customer_master", _cols(
    ("customer_id", STR, 20), ("customer_name", STR, 120), ("customer_type", STR, 40),
    ("primary_state", STR, 2), ("region", STR, 30), ("account_manager", STR, 80),
    ("credit_terms", STR, 30), ("customer_since", DATE), ("credit_limit", dec(12, 2)),
    ("rfm_segment", STR, 30), ("churn_probability", dec(7, 4)),
))

SKU_MASTER = TableSpec("sku_master", _cols(
    ("sku_id", STR, 20), ("category", STR, 50), ("unit_cost", dec(10, 2)), ("list_price", dec(10, 2)),
    ("gross_margin_pct", dec(7, 4)), ("fitment_breadth", INT), ("supplier_count", INT),
    ("is_private_label", STR, 5), ("abc_class", STR, 1), ("xyz_class", STR, 1),
    ("composite_score", dec(10, 4)), ("tier_recommendation", STR, 30),
))

SALES_HISTORY = TableSpec("sales_history", _cols(
    ("transaction_id", STR, 20), ("order_date", DATE), ("ship_date", DATE), ("sku_id", STR, 20),
    ("customer_id", STR, 20), ("state_code", STR, 2), ("units_ordered", INT), ("units_shipped", INT),
    ("unit_price", dec(10, 2)), ("discount_pct", dec(7, 4)), ("revenue", dec(12, 2)),
    ("order_channel", STR, 30),
), (
    ForeignKey("fk_sales_sku", "sku_id", "sku_master"),
    ForeignKey("fk_sales_customer", "customer_id", "customer_master"),
    ForeignKey("fk_sales_state", "state_code", "location_master"),
))

RETURN_LINES = TableSpec("return_lines", _cols(
    ("return_id", STR, 20), ("transaction_id", STR, 20), ("sku_id", STR, 20), ("customer_id", STR, 20),
    ("return_date", DATE), ("units_returned", INT), ("return_reason", STR, 30),
    ("return_value", dec(12, 2)), ("restockable", STR, 5), ("handling_cost", dec(10, 2)),
), (
    ForeignKey("fk_returns_txn", "transaction_id", "sales_history"),
    ForeignKey("fk_returns_sku", "sku_id", "sku_master"),
    ForeignKey("fk_returns_customer", "customer_id", "customer_master"),
))

INVENTORY_SNAPSHOT = TableSpec("inventory_snapshot", _cols(
    ("snapshot_id", STR, 20), ("week_ending", DATE), ("sku_id", STR, 20), ("units_on_hand", INT),
    ("units_on_order", INT), ("reorder_point", INT), ("reorder_qty", INT), ("days_on_hand", dec(10, 2)),
    ("inventory_value", dec(12, 2)), ("stockout_flag", STR, 5),
), (
    ForeignKey("fk_inv_sku", "sku_id", "sku_master"),
))

RETURN_REQUESTS = TableSpec("return_requests", _cols(
    ("return_id", STR, 20), ("transaction_id", STR, 20), ("return_reason", STR, 30),
    ("units_requested", INT), ("lag_days", INT), ("handling_rate", dec(6, 2)), ("resellable", BOOL),
))

OPEN_ORDER_LINES = TableSpec("open_order_lines", _cols(
    ("transaction_id", STR, 20), ("order_date", DATE), ("ship_date", DATE), ("sku_id", STR, 20),
    ("customer_id", STR, 20), ("units_ordered", INT), ("units_shipped", INT),
    ("discount_pct", dec(7, 4)), ("order_channel", STR, 30),
))

SKU_LEAD_TIMES = TableSpec("sku_lead_times", _cols(("sku_id", STR, 20), ("lead_days", INT)))

# The seven tables the load jobs validate, parents before children.
CORE_TABLES = (LOCATION_MASTER, SUPPLIER_MASTER, CUSTOMER_MASTER, SKU_MASTER,
               SALES_HISTORY, RETURN_LINES, INVENTORY_SNAPSHOT)

# Feeds of new requests and order lines, and the lead-time input of the reorder policy.
FEED_TABLES = (RETURN_REQUESTS, OPEN_ORDER_LINES, SKU_LEAD_TIMES)

ALL_TABLES = CORE_TABLES + FEED_TABLES

SPECS = {t.name: t for t in ALL_TABLES}
