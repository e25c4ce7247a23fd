"""Scans of the raw marketplace tables, each checked against its declared schema.

Every raw table is one Parquet dataset named ``<table>.parquet`` under a caller
supplied folder. Reading checks the stored column names and types before any
analysis runs, so a changed upstream export fails fast with the table's name
instead of producing silently wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared schemas of the raw inputs (nullability is not enforced here).
_TEXT, _INT, _LONG = StringType(), IntegerType(), LongType()
_TS, _DATE, _MONEY = TimestampNTZType(), DateType(), DecimalType(18, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "web_events": _schema(
        ("event_id", _LONG), ("session_id", _TEXT), ("channel_id", _INT), ("stage", _TEXT),
        ("stage_order", _INT), ("stage_timestamp", _TS), ("ingested_at", _TS), ("page_url", _TEXT),
    ),
    "shop_orders": _schema(
        ("order_id", _TEXT), ("customer_id", _TEXT), ("order_status", _TEXT),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS), ("channel_id", _INT), ("updated_at", _TS),
    ),
    "shop_customers": _schema(
        ("customer_id", _TEXT), ("customer_unique_id", _TEXT), ("customer_zip_code_prefix", _TEXT),
        ("customer_city", _TEXT), ("customer_state", _TEXT),
    ),
    "order_lines": _schema(
        ("order_id", _TEXT), ("order_item_id", _INT), ("product_id", _TEXT), ("seller_id", _TEXT),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _TEXT), ("payment_sequential", _INT), ("payment_type", _TEXT),
        ("payment_installments", _INT), ("payment_value", _MONEY),
    ),
    "catalog_products": _schema(
        ("product_id", _TEXT), ("product_category_name", _TEXT), ("product_name_length", _INT),
        ("product_description_length", _INT), ("product_photos_qty", _INT), ("product_weight_g", _INT),
        ("product_length_cm", _INT), ("product_height_cm", _INT), ("product_width_cm", _INT),
    ),
    "category_names": _schema(("category_name", _TEXT), ("category_name_english", _TEXT)),
    "channels": _schema(
        ("channel_id", _INT), ("channel_name", _TEXT), ("channel_type", _TEXT),
        ("avg_cost_per_session", _MONEY), ("acquisition_weight", DecimalType(5, 2)),
    ),
    "ad_spend": _schema(
        ("spend_date", _DATE), ("channel_id", _INT), ("campaign_id", _TEXT), ("spend_amount", _MONEY),
        ("reported_at", _TS),
    ),
}

# Columns whose values must be present in every row.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "web_events": ("event_id", "session_id", "stage", "stage_order", "stage_timestamp", "ingested_at"),
    "shop_orders": ("order_id", "customer_id", "order_purchase_timestamp", "updated_at"),
    "shop_customers": ("customer_id", "customer_unique_id"),
    "order_lines": ("order_id", "order_item_id", "product_id", "price"),
    "order_payments": ("order_id", "payment_sequential", "payment_type"),
    "catalog_products": ("product_id",),
    "category_names": ("category_name", "category_name_english"),
    "channels": ("channel_id", "channel_name", "channel_type"),
    "ad_spend": ("spend_date", "channel_id", "campaign_id", "reported_at"),
}


class SchemaMismatch(ValueError):
    """A stored table does not have the columns or types the analyses expect."""


def check_schema(df: DataFrame, expected: StructType, table: str) -> DataFrame:
    """Return ``df`` with the expected columns in order, or raise naming the table."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


# (location, modification time) of stored tables whose schema has been checked.
_CHECKED: set[tuple[str, int | None]] = set()


def _modified(spark: SparkSession, location: str) -> int | None:
    """Modification time of a stored table, or None where the store keeps none (object-store prefixes)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    try:
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    except Exception:
        return None
    modified = status.getModificationTime()
    return modified if modified > 0 else None


def read_table(spark: SparkSession, location: str, schema: StructType, table: str) -> DataFrame:
    """Scan one Parquet table and check it against ``schema``.

    The stored schema is read from the file footers once per location and
    modification time; later scans of the unchanged table use the declared
    schema directly and skip footer inference.
    """
    modified = _modified(spark, location)
    key = (location, modified)
    if modified is None or key not in _CHECKED:
        check_schema(spark.read.parquet(location), schema, table)
        if modified is not None:
            _CHECKED.add(key)
    return spark.read.schema(schema).parquet(location)


class RawTables:
    """Lazy, schema-checked access to the raw tables stored under one folder.

    ``RawTables(spark, folder).shop_orders`` scans ``folder/shop_orders.parquet``.
    Each table is read once per instance; nothing is computed until an action.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name}")
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, f"{self.folder}/{name}.parquet", RAW_SCHEMAS[name], name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def check_all(self) -> None:
        """Check every raw table's schema (reads only file footers)."""
        for name in RAW_SCHEMAS:
            self.table(name)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table exported as CSV with a header, against its declared schema.

    Malformed values fail the read (``FAILFAST``); text is kept exactly,
    surrounding spaces included; timestamps are read as timestamps without time
    zone, and a leading byte-order mark is ignored.
    """
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def land_raw_csvs(spark: SparkSession, csv_paths: dict[str, str], tables_dir: str) -> dict[str, int]:
    """Land raw CSV exports as the Parquet tables the analyses read.

    Each ``csv_paths[table]`` is read with the table's declared schema and
    written to ``tables_dir/<table>.parquet``; an existing table there is an
    error, never overwritten. Returns the rows landed per table.
    """
    landed = {}
    for table, path in csv_paths.items():
        df = read_raw_csv(spark, path, table)
        df.write.mode("errorifexists").parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
        landed[table] = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").count()
    return landed
