"""Loading, validating, merging and writing tables.

Writers always overwrite whole table folders, so a rerun gives identical
contents, and refuse to write into a folder that one of their inputs reads.
Loads that validate rows settle parent tables first, write them, and read the
written copy back for the children's key checks: the children then join a
stored table instead of recomputing the parent's lineage, which also keeps a
lost executor from replaying the whole chain.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.flags import flag
from ..functions.regions import mapped_region
from ..functions.rows import mark_repeated, row_fingerprint, split_repeated
from ..session import work_folder
from ..sources.csv import read_csv, write_csv
from ..sources.schemas import CORE_TABLES, SALES_HISTORY, SPECS, TableSpec
from ..sources.tables import conform
from . import reports as R
from .derive import value_returns
from .integrity import constraint_rules


class LoadRejected(RuntimeError):
    """Raised when a load finds rule violations; ``report`` holds the counts per table."""

    def __init__(self, report: list):
        super().__init__(f"load rejected: {[(r['table_name'], r['violations']) for r in report if r['violations']]}")
        self.report = report


def _norm_path(path: str) -> str:
    """Comparable form of a path or URI: local ``file:`` URIs become plain absolute paths."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/") + "/"


def guard_not_reading(path: str, inputs: Sequence[DataFrame]) -> None:
    """Refuse to overwrite ``path`` while one of ``inputs`` reads files below it."""
    target = _norm_path(path)
    for df in inputs:
        for f in df.inputFiles():
            if _norm_path(f).startswith(target):
                raise ValueError(f"refusing to overwrite {path}: it is read by the input")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        write_csv(df, path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_written(spark: SparkSession, path: str, spec: TableSpec | None, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, spec)
    return spark.read.parquet(path)


def _count_rows(parts: list[tuple[str, DataFrame]], name_col: str, count_col: str) -> DataFrame:
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
        out = row if out is None else out.unionByName(row)
    return out


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Full refresh of every table under ``root/<name>``; returns rows written per table.

    The counts are read back from the written files.
    """
    for name, df in tables.items():
        path = os.path.join(root, name)
        guard_not_reading(path, list(tables.values()))
        write_table(df, path, fmt)
    parts = [(name, read_written(spark, os.path.join(root, name), SPECS.get(name), fmt)) for name in tables]
    return _count_rows(parts, "table_name", "rows_written")


def csv_round_trip(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table as CSV under ``root`` and load it back with the declared schema.

    Returns rows loaded, rows equal to a source row (each source row counts for one
    loaded row) and the rest, per table.  Rows are compared by their fingerprints.
    """
    out = None
    for name, df in tables.items():
        path = os.path.join(root, name)
        write_csv(df, path)
        loaded = read_csv(spark, path, SPECS[name])
        sides = [rows.select(row_fingerprint(df.columns).alias("_row"), F.lit(sign).alias("_sign")) for rows, sign in ((loaded, 1), (df, -1))]
        surplus = sides[0].union(sides[1]).groupBy("_row").agg(F.sum("_sign").alias("_n")).where(F.col("_n") > 0)
        row = (loaded.agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"))
                     .withColumn("rows_differing", surplus.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar().cast("long"))
                     .select(F.lit(name).alias("table_name"), "rows_loaded",
                             (F.col("rows_loaded") - F.col("rows_differing")).alias("rows_matching"),
                             "rows_differing"))
        out = row if out is None else out.unionByName(row)
    return out


# --------------------------------------------------------------------------- validated full load

FLAG_COLUMNS = {"sku_master": ("is_private_label",), "return_lines": ("restockable",),
                "inventory_snapshot": ("stockout_flag",)}


def _marked(df: DataFrame, keys: DataFrame, column: str, mark: str) -> DataFrame:
    """Left join a key set and add a boolean column ``mark`` for rows whose ``column`` is in it."""
    ks = keys.select(F.col(keys.columns[0]).alias("_mk")).distinct().withColumn(mark, F.lit(True))
    return (df.join(ks, df[column] == ks["_mk"], "left").drop("_mk")
              .withColumn(mark, F.coalesce(F.col(mark), F.lit(False))))


def violation_counts(tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = CORE_TABLES) -> DataFrame:
    """Rows breaking at least one rule per table, each row counted once.

    Rules: key NULL or shared, a foreign-key column NULL, text longer than
    declared, a foreign key without an exactly equal parent key.  Shared keys
    and orphan keys are first found as (small) key sets from aggregates; rows
    are then marked by joining those sets, which adaptive execution broadcasts
    when they are small.
    """
    out = None
    for spec in specs:
        df = tables[spec.name]
        row_bad = None
        for _, cond in constraint_rules(spec):
            row_bad = cond if row_bad is None else row_bad | cond
        dup_keys = (df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).count()
                      .where(F.col("count") > 1).select(spec.key))
        marked = _marked(df, dup_keys, spec.key, "_dup")
        flags = [F.col("_dup")]
        for i, fk in enumerate(spec.foreign_keys):
            parent = tables[fk.parent].select(F.col(SPECS[fk.parent].key).alias("_pk")).where(F.col("_pk").isNotNull())
            child_keys = df.select(F.col(fk.column).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
            orphans = child_keys.join(parent.distinct(), child_keys["_ck"] == parent["_pk"], "left_anti")
            marked = _marked(marked, orphans, fk.column, f"_orphan{i}")
            flags.append(F.col(f"_orphan{i}"))
        bad = row_bad
        for f in flags:
            bad = f if bad is None else bad | f
        row = marked.agg(F.count(F.lit(1)).cast("long").alias("rows_loaded"),
                         F.count_if(bad).cast("long").alias("violations"))
        row = row.select(F.lit(spec.name).alias("table_name"), "rows_loaded", "violations")
        out = row if out is None else out.unionByName(row)
    return out


def cleaned(name: str, df: DataFrame) -> DataFrame:
    """A core table as it is stored after a clean load: flags boolean, regions remapped."""
    if name in FLAG_COLUMNS:
        df = df.select([flag(c).alias(c) if c in FLAG_COLUMNS[name] else F.col(c) for c in df.columns])
    if name == "location_master":
        df = df.withColumn("region", F.coalesce(mapped_region("state_code"), F.col("region")))
    if name == "customer_master":
        df = df.withColumn("region", F.coalesce(mapped_region("primary_state"), F.col("region")))
    return df


def load_tables(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str,
                expected: Mapping[str, int] | None = None, raise_on_violation: bool = True) -> DataFrame:
    """Validated full refresh of the seven core tables.

    Reports rows loaded, expected rows and violating rows per table.  Only when
    no table has a violation are the tables written (flags as booleans,
    regions remapped); otherwise nothing is written and, by default,
    ``LoadRejected`` is raised carrying the report.
    """
    expected = dict(expected or {})
    tables = {s.name: conform(sources[s.name], s) for s in CORE_TABLES}
    counts = violation_counts(tables).collect()
    report = [{"table_name": r["table_name"], "rows_loaded": r["rows_loaded"],
               "expected": expected.get(r["table_name"]), "violations": r["violations"]} for r in counts]
    if all(r["violations"] == 0 for r in report):
        for s in CORE_TABLES:
            path = os.path.join(target_root, s.name)
            guard_not_reading(path, list(tables.values()))
            cleaned(s.name, tables[s.name]).write.mode("overwrite").parquet(path)
    elif raise_on_violation:
        raise LoadRejected(report)
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, expected bigint, violations bigint")


# --------------------------------------------------------------------------- quarantine load

REJECTS = "rejects"


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Turn each row with a count ``n`` back into ``n`` identical rows.

    Counts are split into chunks of at most ``chunk`` copies, and the chunks are
    spread over the tasks before they are expanded, so a row that occurs millions
    of times is written by many tasks.
    """
    n = F.col(count_col).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(chunk).cast("long")))
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.where(n > 0).select("*", starts.alias("_start")).repartition(spread)
              .select("*", F.explode(F.array_repeat(F.lit(1), F.least(F.lit(chunk), n - F.col("_start")).cast("int"))).alias("_one"))
              .drop("_one", "_start", count_col))


def _missing_parents(spark: SparkSession, children: DataFrame, column: str, parents: DataFrame, path: str) -> DataFrame:
    """Values of ``column`` that aren't among ``parents``, stored at ``path`` so that Spark knows whether they are few."""
    wanted = children.select(F.col(column).alias("_child")).where(F.col("_child").isNotNull()).distinct()
    wanted.join(parents, F.col("_child") == F.col(parents.columns[0]), "left_anti").write.parquet(path)
    return spark.read.parquet(path)


def quarantine_load(spark: SparkSession, sources: Mapping[str, DataFrame], target_root: str,
                    folders: Mapping[str, str] | None = None) -> DataFrame:
    """Load the core tables, keeping valid rows and quarantining each broken row with its rule.

    Each row gets the first rule it breaks: ``not_null``, ``length``,
    ``primary_key`` (its key has another, different surviving row),
    ``duplicate`` (an identical copy is kept instead) or ``foreign_key`` (no
    accepted parent).  Accepted rows are written to ``<target>/<table>``, or to the
    table's folder in ``folders``, and the others to ``<target>/rejects/<table>``,
    partitioned by ``rule``.  Parents are written first and read back for the
    children's key checks.  Returns rows per table and rule, counted in the
    written tables.
    """
    scratch = work_folder(spark, "settled_rows")
    kept = {spec.name: os.path.join(target_root, spec.name) for spec in CORE_TABLES} | dict(folders or {})
    out = None
    for spec in CORE_TABLES:
        df = conform(sources[spec.name], spec)
        cols = spec.names
        rejected = os.path.join(target_root, REJECTS, spec.name)
        for path in (kept[spec.name], rejected):
            guard_not_reading(path, [df])
        not_null = None
        for c in spec.not_null:
            cond = F.col(c).isNull()
            not_null = cond if not_null is None else not_null | cond
        too_long = None
        for c in spec.text_columns:
            cond = F.coalesce(F.length(c.name) > c.length, F.lit(False))
            too_long = cond if too_long is None else too_long | cond

        # Most rows share their key with no other and have all their parents.  They
        # go from the source to the target without a shuffle; only the rest is settled.
        one = F.lit(1).cast("long")
        ruled = df.withColumn("_rule", F.when(not_null, F.lit("not_null")).when(too_long, F.lit("length")))
        early = ruled.where(F.col("_rule").isNotNull()).select(*cols, F.col("_rule").alias("rule"), one.alias("_n"))
        valid = ruled.where(F.col("_rule").isNull()).select(*cols)
        marked = mark_repeated(valid, spec.key, "_repeated")
        orphan = F.lit(False)
        for i, fk in enumerate(spec.foreign_keys):
            parents = spark.read.schema(SPECS[fk.parent].schema).parquet(kept[fk.parent]).select(SPECS[fk.parent].key)
            missing = _missing_parents(spark, valid, fk.column, parents, os.path.join(scratch, "missing", fk.name))
            marked = _marked(marked, missing, fk.column, f"_orphan{i}")
            orphan = orphan | F.col(f"_orphan{i}")
        marked = marked.select(*cols, "_repeated", orphan.alias("_orphan"))
        plain = ~F.col("_repeated") & ~F.col("_orphan")

        # Copies are counted (they collapse in the map-side combine, so a row repeated
        # millions of times costs one row), then a window counts each key's versions.
        versions = (marked.where(~plain).groupBy(*cols, "_orphan").agg(F.count(F.lit(1)).alias("_copies"))
                          .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(spec.key))))
        # Rows per version and rule: every copy of a clashing key breaks the
        # key rule; otherwise all copies but one are duplicates and the one left
        # is accepted unless a parent is missing.
        outcomes = F.when(F.col("_versions") > 1, F.array(F.struct(F.lit("primary_key").alias("rule"), F.col("_copies").alias("n")))) \
            .otherwise(F.array(
                F.struct(F.lit("duplicate").alias("rule"), (F.col("_copies") - 1).alias("n")),
                F.struct(F.when(F.col("_orphan"), F.lit("foreign_key")).otherwise(F.lit("accepted")).alias("rule"),
                         F.lit(1).cast("long").alias("n"))))
        path = os.path.join(scratch, spec.name)
        (versions.select(*cols, F.explode(outcomes).alias("_o")).where(F.col("_o.n") > 0)
                 .select(*cols, F.col("_o.rule").alias("rule"), F.col("_o.n").alias("_n"))
                 .unionByName(early).write.parquet(path))
        settled = spark.read.parquet(path)
        accepted = F.col("rule") == "accepted"
        (marked.where(plain).select(*cols).union(settled.where(accepted).select(*cols))
               .write.mode("overwrite").parquet(kept[spec.name]))
        expand_copies(settled.where(~accepted), "_n").write.mode("overwrite").partitionBy("rule").parquet(rejected)
        stored = (spark.read.schema(spec.schema).parquet(kept[spec.name]).select(F.lit("accepted").alias("rule"))
                       .union(spark.read.schema(spec.schema.add("rule", T.StringType())).parquet(rejected).select("rule")))
        part = stored.groupBy("rule").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.name).alias("table_name"), "rule", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def rejected_rows(spark: SparkSession, target_root: str) -> DataFrame:
    """The rejects of a quarantine load below ``target_root``: table, rule, and the row as read, as one JSON object."""
    out = None
    for spec in CORE_TABLES:
        rows = spark.read.schema(spec.schema.add("rule", T.StringType())).parquet(os.path.join(target_root, REJECTS, spec.name))
        part = rows.select(F.lit(spec.name).alias("table_name"), "rule",
                           F.to_json(F.struct(*spec.names), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- incremental merge of sales extracts

MERGE_ID = "merge_id"
KIND = "kind"


def _with_keys(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Logged rows whose transaction id is among ``keys``; a missing id equals a missing id."""
    keys = keys.select(F.col("transaction_id").alias("_key"))
    return log.join(keys, log["transaction_id"].eqNullSafe(keys["_key"]), "left_semi")


def merge_sales_extract(extract: DataFrame, log: DataFrame | None) -> DataFrame:
    """Rows that merging one extract appends to the keyed sales log, with their ``kind``.

    ``log`` holds the rows of earlier merges: ``kind = 'accepted'`` rows form
    the target, ``kind = 'conflict'`` rows the conflict table.  A key is
    accepted once while every row seen for it is identical; a key that ever
    shows two different rows is written, with all its rows, as ``conflict``,
    and the target is the accepted rows minus conflicting keys.  Only logged
    rows of keys present in the extract are read back, and nothing logged is
    rewritten.  Merging the same extract again appends nothing.

    Plan: a semi join of the log's key column with the extract's keys tells
    whether any logged rows need comparing (usually none, as an extract
    mostly brings new ids); only then are those rows read in full.  A row whose
    key no other row has is accepted as it is.  The versions of the other rows are
    de-duplicated with a map-side combine (a re-sent row collapses before any
    shuffle), and a window over each key's versions decides each row's kind.
    """
    cols = SALES_HISTORY.names
    key = "transaction_id"
    union = extract.select(*cols, F.lit(1).alias("_new"), F.lit(0).alias("_logged_ok"), F.lit(0).alias("_logged_bad"))
    keys = extract.select(key).distinct()
    if log is not None and _with_keys(log.select(key), keys).isEmpty():
        # No logged row shares a key with the extract: only the key column was
        # read to find that out, and the full rows are not needed.
        log = None
    if log is not None:
        logged = _with_keys(log, keys).select(
            *cols, F.lit(0).alias("_new"),
            (F.col(KIND) == "accepted").cast("int").alias("_logged_ok"),
            (F.col(KIND) == "conflict").cast("int").alias("_logged_bad"))
        union = union.unionByName(logged)
    once, others = split_repeated(union, key)
    versions = (others.groupBy(*cols)
                     .agg(F.max("_new").alias("_new"), F.max("_logged_ok").alias("_ok"), F.max("_logged_bad").alias("_bad")))
    per_key = Window.partitionBy(key)
    decided = (versions.withColumn("_versions", F.count(F.lit(1)).over(per_key))
                       .withColumn("_conflicted", F.max("_bad").over(per_key) == 1))
    clash = (F.col("_versions") > 1) | F.col("_conflicted")
    kind = (F.when(clash & (F.col("_bad") == 0), F.lit("conflict"))
             .when(~clash & (F.col("_ok") == 0) & (F.col("_new") == 1), F.lit("accepted")))
    return (decided.withColumn(KIND, kind).where(F.col(KIND).isNotNull()).select(*cols, KIND)
                   .union(once.select(*cols, F.lit("accepted").alias(KIND))))


def shared_ids(spark: SparkSession, extracts: Sequence[DataFrame]) -> DataFrame:
    """Transaction ids that stand in several of ``extracts``, stored.

    Only their rows can meet an earlier one in the log, so a merge need not
    shuffle the log's other keys.
    """
    ids = reduce(DataFrame.union, [e.select("transaction_id", F.lit(i).alias("_extract")) for i, e in enumerate(extracts)])
    path = os.path.join(work_folder(spark, "shared_ids"), "ids")
    (ids.groupBy("transaction_id").agg(F.min("_extract").alias("_first"), F.max("_extract").alias("_last"))
        .where(F.col("_first") < F.col("_last")).select("transaction_id").write.parquet(path))
    return spark.read.parquet(path)


def month_extracts(sales: DataFrame) -> list[DataFrame]:
    """Stand-in extracts: one per calendar month of order date, NULL dates last.

    Only the list of months (bounded by the calendar) reaches the driver; each
    extract is a range of dates that reaches the scan, where Parquet's statistics
    skip the files and row groups of other months.
    """
    months = [r[0] for r in sales.select(F.trunc("order_date", "month").alias("m")).where(F.col("m").isNotNull())
              .distinct().orderBy("m").collect()]
    day = F.col("order_date")
    parts = [sales.where((day >= F.lit(m)) & (day < F.lit((m + timedelta(days=31)).replace(day=1)))) for m in months]
    parts.append(sales.where(F.col("order_date").isNull()))
    return parts


def _log_before(spark: SparkSession, path: str, before: int) -> DataFrame:
    schema = SALES_HISTORY.schema.add(MERGE_ID, T.IntegerType()).add(KIND, T.StringType())
    return spark.read.schema(schema).parquet(path).where(F.col(MERGE_ID) < before)


def current_target(spark: SparkSession, log_path: str) -> DataFrame:
    """The merged target: accepted rows whose key never conflicted, one per transaction id."""
    log = spark.read.parquet(log_path)
    accepted = log.where(F.col(KIND) == "accepted").select(*SALES_HISTORY.names)
    conflicting = log.where(F.col(KIND) == "conflict").select(F.col("transaction_id").alias("_key"))
    return accepted.join(conflicting, accepted["transaction_id"].eqNullSafe(conflicting["_key"]), "left_anti")


def incremental_sales_load(spark: SparkSession, extracts: Sequence[DataFrame], target_root: str) -> DataFrame:
    """Merge extracts in order into the append-only log ``<target_root>/log``; returns the target.

    The log is partitioned by ``merge_id`` and ``kind``: ``kind=accepted``
    rows (minus conflicting keys) make the target and ``kind=conflict`` rows
    the conflict table.  Merge ``i`` writes only its own ``merge_id=i`` folder
    and reads only earlier merges, so a retried merge never sees its own
    partial output and nothing stored is rewritten.  At the end the target and
    conflict tables are written out once (``compact``).
    """
    log_path = os.path.join(target_root, "log")
    shared = shared_ids(spark, extracts) if extracts else None
    for i, extract in enumerate(extracts):
        log = _with_keys(_log_before(spark, log_path, i), shared) if i else None
        (merge_sales_extract(extract, log).write.mode("overwrite").partitionBy(KIND)
            .parquet(os.path.join(log_path, f"{MERGE_ID}={i}")))
    if not extracts:
        return spark.createDataFrame([], SALES_HISTORY.schema)
    return compact(spark, log_path, target_root)


def compact(spark: SparkSession, log_path: str, target_root: str) -> DataFrame:
    """Write the merged state as plain tables: ``<target_root>/target`` and ``.../conflicts``.

    The target has one row per transaction id whose rows never disagreed; the
    conflict table holds every distinct row of the other ids.  Both are
    written once per run from the log and read back.
    """
    target_path = os.path.join(target_root, "target")
    conflict_path = os.path.join(target_root, "conflicts")
    current_target(spark, log_path).write.mode("overwrite").parquet(target_path)
    log = spark.read.parquet(log_path)
    log.where(F.col(KIND) == "conflict").select(*SALES_HISTORY.names).distinct() \
       .write.mode("overwrite").parquet(conflict_path)
    return spark.read.parquet(target_path)


# --------------------------------------------------------------------------- reports to tables, write-backs, merges

REPORT_NAMES = ("revenue_trend", "sku_pareto", "customer_concentration", "regional_penetration",
                "abc_classification", "abc_distribution", "inventory_turns", "fill_rate_by_sku",
                "fill_rate_by_category", "return_rate_by_category", "return_reasons")


def run_reports(spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str, unique_ids: bool = False) -> DataFrame:
    """Run the eleven reports and write each to ``<target_root>/<report>``.

    The order lines are scanned once for all SKU-grain reports: they are summed
    to (SKU, month) grain, stored under ``<target_root>/_shared``, and the
    revenue trend, Pareto, ABC, inventory, fill-rate and return-rate reports
    read that table.  The customer and state reports read only the two or
    three columns they need.  The ABC classification is written once and its
    stored copy feeds the distribution report.  ``unique_ids`` says that no
    transaction id repeats, as after a load.  Returns rows written per report.
    """
    sales, skus = tables["sales_history"], tables["sku_master"]
    shared = os.path.join(target_root, "_shared", "sku_month_sales")
    R.sku_month_sales(sales).write.mode("overwrite").parquet(shared)
    by_sku_month = spark.read.parquet(shared)
    span = R.sales_span_days(sales)
    abc_path = os.path.join(target_root, "abc_classification")
    builders = {
        "revenue_trend": lambda: R.revenue_trend(by_sku_month, skus),
        "sku_pareto": lambda: R.sku_pareto(by_sku_month, skus),
        "customer_concentration": lambda: R.customer_concentration(sales, tables["customer_master"], unique_ids=unique_ids),
        "regional_penetration": lambda: R.regional_penetration(sales, tables["location_master"]),
        "abc_classification": lambda: R.abc_classification(by_sku_month, skus),
        "abc_distribution": lambda: R.abc_distribution(spark.read.parquet(abc_path)),
        "inventory_turns": lambda: R.inventory_turns(by_sku_month, skus, tables["inventory_snapshot"], span_days=span),
        "fill_rate_by_sku": lambda: R.fill_rate_by_sku(by_sku_month, skus),
        "fill_rate_by_category": lambda: R.fill_rate_by_category(by_sku_month, skus),
        "return_rate_by_category": lambda: R.return_rate_by_category(by_sku_month, tables["return_lines"], skus),
        "return_reasons": lambda: R.return_reasons(tables["return_lines"]),
    }
    for name in REPORT_NAMES:
        path = os.path.join(target_root, name)
        df = builders[name]()
        guard_not_reading(path, [df])
        df.write.mode("overwrite").parquet(path)
    parts = [(name, spark.read.parquet(os.path.join(target_root, name))) for name in REPORT_NAMES]
    return _count_rows(parts, "report_name", "rows_written")


def sku_class_writeback(skus: DataFrame, abc: DataFrame) -> DataFrame:
    """The product table with ``abc_class`` replaced by the computed class; all else unchanged."""
    classes = abc.select("sku_id", F.col("abc_class").alias("_class"))
    merged = skus.join(classes, "sku_id", "left")
    return merged.select([F.col("_class").alias("abc_class") if c == "abc_class" else F.col(c)
                          for c in skus.columns])


def fill_columns(table: DataFrame, key: str, *computed: DataFrame) -> DataFrame:
    """``table`` with the columns that ``computed`` tables have for the same ``key``; all else unchanged.

    What the columns held before is replaced, by NULL where there is no new value.
    """
    new, out = {}, table
    for i, df in enumerate(computed):
        names = [c for c in df.columns if c != key]
        new |= {c: F.col(f"_new_{c}").cast(table.schema[c].dataType).alias(c) for c in names}
        out = out.join(df.select(F.col(key).alias(f"_key{i}"), *[F.col(c).alias(f"_new_{c}") for c in names]),
                       F.col(key) == F.col(f"_key{i}"), "left")
    return out.select([new.get(c, F.col(c)) for c in table.columns])


def returns_merge(returns: DataFrame, requests: DataFrame, sales: DataFrame) -> DataFrame:
    """The returns fact with newly valued requests merged in by ``return_id``.

    Stored rows stay as they are (identical repeats collapsed); a valued
    request is added only if its ``return_id`` is new, with ``restockable``
    written as ``1`` or ``0``.  Merging the same requests again adds nothing.
    """
    stored = returns.distinct()
    valued = value_returns(requests, sales)
    fresh = (valued.join(stored.select("return_id"), "return_id", "left_anti")
                   .withColumn("restockable", F.when(F.col("restockable"), F.lit("1")).otherwise(F.lit("0"))))
    return stored.unionByName(fresh.select(*returns.columns))
