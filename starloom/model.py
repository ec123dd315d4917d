"""The sales star, described as data.

A star is a wide event record plus, for each target table, its columns, its key
and the widths of its string columns.  Every operator in the package reads this
description instead of hard-coding column lists, so the same code serves any
wide event table that feeds a star of latest-row dimensions and an append-only
fact table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 fields of one sale event, in the order a published message lists them.
FIELD_ORDER = [
    "id", "customer_first_name", "customer_last_name", "customer_age",
    "customer_email", "customer_country", "customer_postal_code",
    "customer_pet_type", "customer_pet_name", "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name",
    "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state",
    "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating",
    "product_reviews", "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

# The eight integer fields of a sale event.
INT_FIELDS = [
    "id", "customer_age", "product_quantity", "sale_customer_id",
    "sale_seller_id", "sale_product_id", "sale_quantity", "product_reviews",
]

# The four decimal fields of a sale event, with (precision, scale).
DECIMAL_FIELDS = {
    "product_price": (10, 2),
    "sale_total_price": (12, 2),
    "product_weight": (10, 2),
    "product_rating": (3, 1),
}

STRING_FIELDS = [f for f in FIELD_ORDER if f not in INT_FIELDS and f not in DECIMAL_FIELDS]


def field_type(name: str) -> T.DataType:
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[name]
        return T.DecimalType(p, s)
    return T.StringType()


EVENT_SCHEMA = T.StructType([T.StructField(f, field_type(f)) for f in FIELD_ORDER])

# Columns every message of the log carries besides its payload, as Spark's Kafka
# source names them.
LOG_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])


@dataclass(frozen=True)
class Column:
    """One column of a star table: its name, the event field it copies and its width."""

    name: str
    source: str
    width: int | None = None

    @property
    def dtype(self) -> T.DataType:
        return field_type(self.source)


@dataclass(frozen=True)
class Dimension:
    """A latest-row-per-key table: the first column is the key."""

    name: str
    columns: tuple[Column, ...]

    @property
    def key(self) -> Column:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[Column, ...]:
        return self.columns[1:]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.dtype, nullable=(i != 0)) for i, c in enumerate(self.columns)
        ])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name: str, source: str | None = None, width: int | None = None) -> Column:
    return Column(name, source or name, width)


# Target tables of the sales star: column order, the event field each column
# copies, and the VARCHAR width of each string column.
DIM_CUSTOMER = Dimension("dim_customer", (
    _c("customer_id", "sale_customer_id"),
    _c("customer_first_name", width=100),
    _c("customer_last_name", width=100),
    _c("customer_email", width=150),
    _c("customer_age"),
    _c("customer_country", width=100),
    _c("customer_postal_code", width=20),
    _c("customer_pet_type", width=50),
    _c("customer_pet_name", width=100),
    _c("customer_pet_breed", width=100),
))

DIM_SELLER = Dimension("dim_seller", (
    _c("seller_id", "sale_seller_id"),
    _c("seller_first_name", width=100),
    _c("seller_last_name", width=100),
    _c("seller_email", width=150),
    _c("seller_country", width=100),
    _c("seller_postal_code", width=20),
))

DIM_PRODUCT = Dimension("dim_product", (
    _c("product_id", "sale_product_id"),
    _c("product_name", width=200),
    _c("product_category", width=100),
    _c("product_brand", width=100),
    _c("product_price"),
    _c("product_weight"),
    _c("product_color", width=50),
    _c("product_size", width=20),
    _c("product_material", width=100),
    _c("product_rating"),
    _c("product_reviews"),
    _c("pet_category", width=50),
))

DIM_STORE = Dimension("dim_store", (
    _c("store_name", width=200),
    _c("store_location", width=200),
    _c("store_city", width=100),
    _c("store_state", width=100),
    _c("store_country", width=100),
    _c("store_phone", width=50),
    _c("store_email", width=150),
))

DIM_SUPPLIER = Dimension("dim_supplier", (
    _c("supplier_name", width=200),
    _c("supplier_contact", width=200),
    _c("supplier_email", width=150),
    _c("supplier_phone", width=50),
    _c("supplier_address", width=200),
    _c("supplier_city", width=100),
    _c("supplier_country", width=100),
))

DIMENSIONS: tuple[Dimension, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_SALES_SCHEMA = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("seller_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_price", T.DecimalType(12, 2)),
])

# The six star tables in the order a load report lists them.
STAR_TABLES = ["fact_sales", "dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier"]

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])
