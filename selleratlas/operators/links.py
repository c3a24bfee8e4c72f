"""References between the raw tables that lead nowhere."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Link(NamedTuple):
    table: str
    column: str
    target: str
    target_column: str


LINKS = (
    Link("order_lines", "order_id", "shop_orders", "order_id"),
    Link("order_reviews", "order_id", "shop_orders", "order_id"),
    Link("order_payments", "order_id", "shop_orders", "order_id"),
    Link("order_lines", "product_id", "products", "product_id"),
    Link("order_lines", "seller_id", "sellers", "seller_id"),
    Link("shop_orders", "customer_id", "buyers", "customer_id"),
    Link("products", "product_category_name", "category_names", "product_category_name"),
    Link("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Link("buyers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def broken_rows(tables, link: Link) -> DataFrame:
    """The rows of the link's table, unchanged, whose value no row of the target has. Nulls refer to nothing."""
    rows = tables[link.table].where(F.col(link.column).isNotNull())
    targets = tables[link.target].select(F.col(link.target_column).alias(link.column)).distinct()
    return rows.join(targets, link.column, "left_anti").select(*tables[link.table].columns)


def count_broken(rows: DataFrame, link: Link) -> DataFrame:
    """``n_rows`` for each missing value."""
    named = [F.lit(text).alias(name) for name, text in (("from_table", link.table), ("from_column", link.column), ("to_table", link.target))]
    return rows.groupBy(F.col(link.column).cast("string").alias("value")).agg(F.count("*").alias("n_rows")).select(*named, "value", "n_rows")


# Reference SQL (DuckDB), over views named like the tables.
BROKEN_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{k.table}' AS from_table, '{k.column}' AS from_column, '{k.target}' AS to_table, {k.column}::VARCHAR AS value, count(*) AS n_rows FROM {k.table} "
    f"WHERE {k.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {k.target} t WHERE t.{k.target_column} = {k.table}.{k.column}) GROUP BY {k.column}"
    for k in LINKS
)
