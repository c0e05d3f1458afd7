"""Declared schemas of the raw exports, the warehouse and the reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


ORDERS = struct(("order_id", L, False), ("user_id", L, False), ("eval_set", S, False),
                ("order_number", L, False), ("order_dow", L, False),
                ("order_hour_of_day", L, False), ("days_since_prior_order", D, True))
ORDER_LINES = struct(("order_id", L, False), ("product_id", L, False),
                     ("add_to_cart_order", L, False), ("reordered", L, False))
PRODUCTS = struct(("product_id", L, True), ("product_name", S, True),
                  ("aisle_id", L, True), ("department_id", L, True))
AISLES = struct(("aisle_id", L, True), ("aisle", S, True))
DEPARTMENTS = struct(("department_id", L, True), ("department", S, True))

# Raw export stem -> (lake table name, declared schema).  The stems are the
# file names of the six CSV exports in the source archive.
EXPORTS = {
    "orders": ("basket_orders", ORDERS),
    "order_products__prior": ("order_products_prior", ORDER_LINES),
    "order_products__train": ("order_products_train", ORDER_LINES),
    "products": ("products", PRODUCTS),
    "aisles": ("aisles", AISLES),
    "departments": ("departments", DEPARTMENTS),
}

RPT_ORDER_PRODUCT = struct(("product_id", L, True), ("product_name", S, True), ("aisle", S, True),
                           ("aisle_id", L, True), ("department", S, True),
                           ("department_id", L, True), ("user_id", L, True),
                           ("num_order", L, False))
RPT_REORDERED_PERCENTAGE = struct(("product_id", L, True), ("reordered_percentage", D, True),
                                  ("product_name", S, True), ("num_of_order", L, True))


@dataclass(frozen=True)
class RangeSpec:
    """Integer-range partitioning: buckets of ``interval`` keys in [start, end).

    Keys outside the range, and null keys, go to the overflow bucket -1.
    """

    field: str
    start: int = 0
    end: int = 40_000_000
    interval: int = 100_000

    @property
    def buckets(self) -> int:
        return -(-(self.end - self.start) // self.interval)

    def bucket_of(self, key: int) -> int:
        if key is None or key < self.start or key >= self.end:
            return -1
        return (key - self.start) // self.interval


FACT_ORDER_RANGE = RangeSpec("user_id")
FACT_ORDER_PRODUCT_RANGE = RangeSpec("order_id")
