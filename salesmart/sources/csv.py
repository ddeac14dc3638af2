"""Comma-separated exports: typed scans, untyped scans and lossless CSV writes.

Typed scans bind columns by position to the declared schema and ignore the header names, as the
marketplace's files sometimes carry other header spellings. Fields that cannot be parsed become
NULL. Quoted fields may hold line breaks, commas and quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import schema_of

# Timestamps are written and read with microseconds and no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Options shared by reads and writes: RFC 4180 quoting, text kept exactly as it is.
_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field is NULL and a quoted empty field ("") is the empty string. The reader
# turns a field equal to its null marker into NULL, so the marker for unquoted empty fields must
# differ from the empty string; it is a control character that text fields do not hold.
_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    **_COMMON,
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
}

CSV_WRITE_OPTIONS = {
    **_COMMON,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "lineSep": "\n",
}


# Tables whose text fields hold line breaks. Spark cannot split their files between tasks.
MULTI_LINE_TABLES = frozenset({"reviews"})


def read_csv_table(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """A raw table read from headered CSV with its declared schema.

    Large files are read by several tasks, except those of tables with line breaks inside fields;
    ``multiLine="true"`` treats another table the same way.
    """
    multi_line = str(table in MULTI_LINE_TABLES).lower()
    return (
        spark.read.options(**{**CSV_READ_OPTIONS, "multiLine": multi_line, **options})
        .schema(schema_of(table))
        .csv(path)
    )


def scan_table_csv(spark: SparkSession, location: str, table: str,
                   file_names: dict[str, str] | None = None) -> DataFrame:
    """A raw table read from ``<location>/<file name>``; file names default to ``<table>.csv``."""
    name = (file_names or {}).get(table, f"{table}.csv")
    return read_csv_table(spark, f"{location.rstrip('/')}/{name}", table)


def scan_customers(spark: SparkSession, location: str,
                   file_names: dict[str, str] | None = None) -> DataFrame:
    """Buyer accounts: id, person, zip prefix (text, leading zeros kept), city, state."""
    return scan_table_csv(spark, location, "customers", file_names)


def scan_orders(spark: SparkSession, location: str,
                file_names: dict[str, str] | None = None) -> DataFrame:
    """Orders: ids, status and the five lifecycle timestamps."""
    return scan_table_csv(spark, location, "purchase_orders", file_names)


def scan_order_items(spark: SparkSession, location: str,
                     file_names: dict[str, str] | None = None) -> DataFrame:
    """Order lines, one per unit sold, with price and freight."""
    return scan_table_csv(spark, location, "order_items", file_names)


def scan_products(spark: SparkSession, location: str,
                  file_names: dict[str, str] | None = None) -> DataFrame:
    """Products with their local category and seven measures."""
    return scan_table_csv(spark, location, "products", file_names)


def scan_translations(spark: SparkSession, location: str,
                      file_names: dict[str, str] | None = None) -> DataFrame:
    """The lookup from local to English category names."""
    return scan_table_csv(spark, location, "category_translations", file_names)


def scan_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Payments with the amount kept as the text the source delivers."""
    return read_csv_table(spark, path, "payments")


def scan_untyped_csv(spark: SparkSession, path: str, infer: bool, multi_line: bool = False) -> DataFrame:
    """A CSV export read by its header names: all text, or with types inferred by Spark.

    ``multi_line`` is needed where fields hold line breaks, as in reviews; such files are not split
    between tasks.

    Inference costs one extra pass over the data and turns zip prefixes into numbers, which drops
    their leading zeros; read such files as text.
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("inferSchema", "true" if infer else "false")
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV files, replacing what is at ``path``.

    NULL is written as an empty field and the empty string as ``""``, so the two stay apart when
    read back; timestamps keep their microseconds and text keeps its spaces.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def column_report(name: str, df: DataFrame) -> DataFrame:
    """Per column of a scanned table: its type as read and how many rows hold a value."""
    from pyspark.sql import functions as F

    counts = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]
    )
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    values = counts.unpivot("rows", df.columns, "column_name", "values")
    type_of = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return values.select(
        F.lit(name).alias("table_name"),
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        "rows",
        F.col("values").cast("bigint").alias("values"),
    )
