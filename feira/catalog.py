"""Table specifications of the marketplace warehouse.

One specification per typed table: its extract name, its Spark schema in
file order, its primary key and the foreign keys a load enforces.  Loading,
reduction and checks are written against these specifications, so the
domain knowledge about tables lives here and nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
STR = T.StringType()
INT = T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """A typed warehouse table.

    ``extract`` is the name of the source file the table is loaded from;
    ``references`` maps a column to the parent table whose key it must
    match (enforced on load, NULL passes); ``fixed_width`` lists columns
    stored as two-character text, whose extra trailing spaces are dropped
    and whose longer values reject the load.
    """

    name: str
    extract: str
    schema: T.StructType
    key: tuple[str, ...]
    references: dict[str, str] = field(default_factory=dict)
    fixed_width: dict[str, int] = field(default_factory=dict)
    multiline: bool = False

    @property
    def csv_file(self) -> str:
        """File name of the table's CSV extract: the extract name with ``.csv``."""
        return f"{self.extract}.csv"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]

    def with_columns(self, names: Iterable[str]) -> TableSpec:
        """The same table as an extract with fewer columns has it; the key must be among them."""
        names = set(names)
        if not names.issuperset(self.key) or not names.issubset(self.columns):
            raise ValueError(f"{self.name}: needs its key and no unknown columns, got {sorted(names)}")
        return replace(
            self,
            schema=T.StructType([f for f in self.schema if f.name in names]),
            references={c: parent for c, parent in self.references.items() if c in names},
            fixed_width={c: width for c, width in self.fixed_width.items() if c in names},
        )


CUSTOMERS = TableSpec(
    name="customers",
    extract="customers",
    schema=_schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    key=("customer_id",),
    fixed_width={"customer_state": 2},
)

SELLERS = TableSpec(
    name="sellers",
    extract="sellers",
    schema=_schema(
        ("seller_id", STR),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    key=("seller_id",),
    fixed_width={"seller_state": 2},
)

PRODUCTS = TableSpec(
    name="products",
    extract="products",
    schema=_schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", MONEY),
        ("product_length_cm", MONEY),
        ("product_height_cm", MONEY),
        ("product_width_cm", MONEY),
    ),
    key=("product_id",),
)

PRODUCTS_CATEGORY = TableSpec(
    name="products_category",
    extract="products_category",
    schema=_schema(
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ),
    key=("product_category_name",),
)

ORDERS = TableSpec(
    name="orders",
    extract="purchase_orders",
    schema=_schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    references={"customer_id": "customers"},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    extract="order_items",
    schema=_schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    references={"order_id": "orders"},
)

PAYMENTS = TableSpec(
    name="payments",
    extract="payments",
    schema=_schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    references={"order_id": "orders"},
)

REVIEWS = TableSpec(
    name="reviews",
    extract="reviews",
    schema=_schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    key=("review_id",),
    references={"order_id": "orders"},
    multiline=True,
)

# Parents before children: a table is loaded only after every table it references.
LOAD_ORDER: tuple[TableSpec, ...] = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    PRODUCTS_CATEGORY,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
)

TABLES: dict[str, TableSpec] = {t.name: t for t in LOAD_ORDER}

# The later text extract of orders: same columns as the orders extract, all text.
ORDER_UPDATES_EXTRACT = "order_updates"
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Every extract of the source folder, typed tables first.
EXTRACT_NAMES: tuple[str, ...] = tuple(t.extract for t in LOAD_ORDER) + (ORDER_UPDATES_EXTRACT,)


def spec(name: str) -> TableSpec:
    """Specification of a typed table by warehouse or extract name."""
    if name in TABLES:
        return TABLES[name]
    for t in LOAD_ORDER:
        if t.extract == name:
            return t
    raise KeyError(f"unknown table {name!r}")


def dependants(name: str) -> set[str]:
    """Tables that reference ``name``, directly or through other tables."""
    out: set[str] = set()
    frontier = {name}
    while frontier:
        nxt = {t.name for t in LOAD_ORDER if set(t.references.values()) & frontier} - out
        out |= nxt
        frontier = nxt
    return out
