"""CSV files of the tables: header line, commas, RFC 4180 quoting, empty field for NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SPECS, TableSpec

# CSV dialect shared by writer and reader: RFC 4180 quoting, nothing trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; fields holding a comma, quote or line break are quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Typed CSV load: header skipped, fields bound by position, quotes honoured, empty → NULL.

    ``FAILFAST`` makes a field that does not parse as its declared type fail
    the load; ``multiLine`` lets quoted fields hold line breaks.
    """
    return (spark.read.schema(spec.schema).options(**CSV_OPTIONS)
                 .option("enforceSchema", "true").option("multiLine", "true").option("mode", "FAILFAST")
                 .csv(path))


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load the CSV file(s) at ``path`` as table ``table`` with its declared schema."""
    return read_csv(spark, path, SPECS[table])
