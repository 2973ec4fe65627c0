"""Definitions and dependencies of the thirteen core models, with lazy access by name."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models import star
from tillworks.models.staging import STAGING_VIEWS
from tillworks.models.summary import SUMMARY_TABLE, stamped_monthly_sales
from tillworks.session import map_concurrently, enable_skew_join_optimization
from tillworks.sources.locations import open_raw
from tillworks.sources.namespace import ParquetFolder, SearchPath, AliasedSource, Source
from tillworks.sources.partitioning import partition_by_month
from tillworks.sources.store import Store

FACT_TABLE = "fct_order_items"
# The materialized fact table is partitioned by month. This column exposes the first day of the month to SQL users.
FACT_PARTITION_COLUMN = "date_key_month"
PARTITIONINGS = {FACT_TABLE: partition_by_month("date_key")}


@dataclass(frozen=True)
class Model:
    """A model definition: a materialized table if ``stored`` is set, otherwise a view.

    ``build`` is called with the DataFrames named in ``inputs``, or with the SparkSession if there are none.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    stored: bool = False


# Listed in topological order: every model comes after its inputs.
MODELS = {
    **{view.name: Model(view, (view.source.name,)) for view in STAGING_VIEWS},
    "int_order_items_with_refunds": Model(
        star.lines_with_refunds, ("stg_order_items", "stg_order_item_refunds")
    ),
    "dim_product": Model(star.product_dimension, ("stg_products",), stored=True),
    "dim_date": Model(star.date_dimension, (), stored=True),
    SUMMARY_TABLE: Model(
        stamped_monthly_sales, ("stg_order_items", "stg_products"), stored=True
    ),
    FACT_TABLE: Model(
        star.sales_fact, ("int_order_items_with_refunds", "stg_orders"), stored=True
    ),
}


def upstream_of(name: str) -> set[str]:
    """Return the names of all models and raw tables that a model depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream_of, inputs))


def resolve_build_order(names: Iterable[str] | None) -> list[str]:
    """Return the named models (all if ``names`` is None) and their upstream models, in build order."""
    selected = set(MODELS if names is None else names)
    if unknown := selected - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    required = selected.union(*map(upstream_of, selected))
    return [name for name in MODELS if name in required]


def _model_property(name: str) -> property:
    return property(lambda shop: shop[name], doc=f"The model ``{name}``.")


class Shop:
    """Lazy access to source tables and the models derived from them, e.g. ``shop["raw_orders"]`` or ``shop.fact``.

    Models are lazy query plans, so Spark prunes anything a query does not use, including entire joins.
    Assigning a DataFrame to a name overrides that table for any model derived afterwards.
    """

    lines = _model_property("stg_order_items")
    orders = _model_property("stg_orders")
    refunds = _model_property("stg_order_item_refunds")
    users = _model_property("stg_users")
    sessions = _model_property("stg_website_sessions")
    pageviews = _model_property("stg_website_pageviews")
    refunded_lines = _model_property("int_order_items_with_refunds")
    products = _model_property("dim_product")
    calendar = _model_property("dim_date")
    summary = _model_property(SUMMARY_TABLE)
    fact = _model_property(FACT_TABLE)

    def __init__(self, source: Source):
        enable_skew_join_optimization(source.spark)
        self.spark = source.spark
        self.assigned: set[str] = set()
        self._source = AliasedSource(source)
        self._fact_by_month: DataFrame | None = None
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = (
                self._derive(MODELS[name])
                if name in MODELS
                else self._source.read(name)
            )
        return self._tables[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        if name == FACT_TABLE:
            self._fact_by_month = df if FACT_PARTITION_COLUMN in df.columns else None
        self._tables[name] = df.drop(FACT_PARTITION_COLUMN)
        self.assigned.add(name)

    def fact_since(self, start_date: date) -> DataFrame:
        """Return sales on or after ``start_date``, pruning earlier partitions if the fact table is materialized."""
        fact = self.fact
        if self._fact_by_month is not None:
            fact = self._fact_by_month.filter(
                F.col(FACT_PARTITION_COLUMN) >= start_date.replace(day=1)
            ).drop(FACT_PARTITION_COLUMN)
        return fact.filter(F.col("date_key") >= start_date)

    def spread_fact(self) -> DataFrame:
        """Return the fact table for a full scan. Unless materialized, its join is repartitioned to keep tasks small."""
        if FACT_TABLE in self.assigned:
            return self.fact
        return star.sales_fact(self.refunded_lines, self.orders, spread=True)

    def open_tables(self, names: Iterable[str]) -> None:
        """Prefetch the schemas of several source tables concurrently instead of one at a time on first use."""
        map_concurrently(self.spark, self.__getitem__, names)

    def register_views(self, names: Iterable[str] = MODELS) -> None:
        """Register models as temp views so this session can query them in SQL. No data is materialized."""
        for name in names:
            is_partitioned = name == FACT_TABLE and self._fact_by_month is not None
            (
                self._fact_by_month if is_partitioned else self[name]
            ).createOrReplaceTempView(name)

    def _derive(self, model: Model) -> DataFrame:
        return (
            model.build(*(self[name] for name in model.inputs))
            if model.inputs
            else model.build(self.spark)
        )


def open_shop_from_raw(
    spark: SparkSession, location: str, names: Mapping[str, str] | None = None
) -> Shop:
    """Open a location for a build. Every model is derived from the raw tables, ignoring materialized models."""
    return Shop(open_raw(spark, location, names))


def open_shop(
    spark: SparkSession, location: str, names: Mapping[str, str] | None = None
) -> Shop:
    """Open a location for analysis. Models already materialized there are read instead of recomputed."""
    raw_tables = open_raw(spark, location, names)
    shop, source = Shop(raw_tables), raw_tables.source
    if not isinstance(source, ParquetFolder):
        for name in MODELS.keys() & source.table_names():
            model_source = (
                source.holder_of(name) if isinstance(source, SearchPath) else source
            )
            shop[name] = (
                model_source.read(name, with_month=True)
                if isinstance(model_source, Store)
                else model_source.read(name)
            )
    return shop
