"""Declared schemas of the nine marketplace tables and their typed loaders.

Columns are matched by name: extra columns are tolerated and a missing
optional column becomes null. Timestamps are naive (``timestamp_ntz``) and
keep their stored value; NaN in floating columns becomes null. No row is
dropped, deduplicated or repaired here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from selleratlas.sources.artifacts import ArtifactStore

S, I, TS, D, M = T.StringType(), T.IntegerType(), T.TimestampNTZType(), T.DoubleType(), T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
        ("order_approved_at", TS), ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", M), ("freight_value", M),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S), ("payment_installments", I),
        ("payment_value", M),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
#: Tables of ids and numbers, whose CSV fields hold no line breaks: their files can be split between tasks.
ONE_LINE_TABLES = frozenset(("shop_orders", "order_lines", "order_payments"))
#: Stands for a quoted empty text while CSV is read, so that it differs from a missing one.
EMPTY_TEXT = "\x00empty"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting and nulling NaN."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            col = F.lit(None).cast(field.dataType)
        else:
            col = F.col(f"`{src}`").cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                col = F.when(F.isnan(col), F.lit(None).cast(field.dataType)).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one marketplace table from ``base_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    path = f"{base_dir.rstrip('/')}/{name}.{fmt}" if fmt != "csv" else f"{base_dir.rstrip('/')}/{name}.csv"
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = spark.read.csv(path, header=True, escape='"', emptyValue=EMPTY_TEXT, multiLine=name not in ONE_LINE_TABLES, inferSchema=False)
        raw = raw.select(*[F.when(F.col(f"`{c}`") != EMPTY_TEXT, F.col(f"`{c}`")).when(F.col(f"`{c}`") == EMPTY_TEXT, F.lit("")).alias(c) for c in raw.columns])
    elif fmt == "json":
        raw = spark.read.schema(schema).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema)


class Tables:
    """Lazily loaded marketplace tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark, self.base_dir, self.fmt = spark, base_dir, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def lines(self) -> DataFrame:
        return self["order_lines"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def geolocation(self) -> DataFrame:
        return self["geolocation"]


class PublishedTables(Tables):
    """The typed tables that an ingest published in an artifact store."""

    def __init__(self, store: ArtifactStore):
        super().__init__(store.spark, store.root)
        self.store, self.run = store, store.latest_run(with_artifact="raw_shop_orders")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.store.read(f"raw_{name}", SCHEMAS[name], self.run)
        return self._cache[name]


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Tables:
    """The tables in a folder of raw files, or those that an ingest published there."""
    store = ArtifactStore(spark, base_dir)
    return PublishedTables(store) if store.is_published() else Tables(spark, base_dir, fmt)
