"""Build the models from the raw tables as named views and materialized tables, with optional quality gates."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.models.shop import (
    FACT_TABLE,
    MODELS,
    PARTITIONINGS,
    Shop,
    open_shop_from_raw,
    upstream_of,
    resolve_build_order,
)
from tillworks.models.staging import STAGING_VIEWS
from tillworks.models.star import lines_with_refunds
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.quality.checks import describe_failures
from tillworks.quality.profile import control_totals, profile_columns
from tillworks.quality.suite import MODEL_CHECKS, REFUNDED_LINES_MODEL, SOURCE_CHECKS
from tillworks.session import map_concurrently
from tillworks.sources.locations import open_source
from tillworks.sources.namespace import Source
from tillworks.sources.store import StagedVersion, Store

log = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"


class ModelBuildResult(NamedTuple):
    """The status of one model after a quality-gated build, and its currently published row count."""

    model_name: str
    status: str
    failed_checks: int | None
    readable_rows: int | None


def build_models(
    source: Source, target: Store, select: Iterable[str] | None = None
) -> Shop:
    """Build all models, or those in ``select`` and their upstream dependencies, without running checks.

    The tables are fully refreshed and published together. Every model is then queryable by name.
    """
    model_names = resolve_build_order(select)
    shop = _open_for_build(source, model_names)
    target.create()
    target.publish(*_draft_tables(shop, target, model_names))
    shop.register_views(model_names)
    return shop


def build_with_quality_gates(
    source: Source, target: Store, select: Iterable[str] | None = None
) -> list[ModelBuildResult]:
    """Build and check the models, and publish only the tables that pass (write-audit-publish).

    Sources are checked first, then views, then staged tables. Models downstream of a failure are skipped,
    while unrelated models still build. A failed or skipped table keeps its previously published data.
    """
    model_names = resolve_build_order(select)
    shop = _open_for_build(source, model_names)
    target.create()
    failures: dict[str, list[str]] = {}

    def check_tables(tables: Iterable[str]) -> None:
        suite = {
            table: {**SOURCE_CHECKS, **MODEL_CHECKS}.get(table, []) for table in tables
        }
        for table, messages in describe_failures(source.spark, suite, shop).items():
            log.error("%s fails %s", table, ", ".join(messages))
            failures[table] = messages

    def get_status(name: str) -> str:
        return (
            SKIPPED
            if upstream_of(name) & failures.keys()
            else FAILED if name in failures else OK
        )

    def get_passing_models() -> list[str]:
        return [name for name in model_names if get_status(name) == OK]

    check_tables(_get_source_tables(model_names))
    check_tables(name for name in get_passing_models() if not MODELS[name].stored)
    staged_versions = _draft_tables(shop, target, get_passing_models())
    check_tables(staged.name for staged in staged_versions)

    target.publish(
        *(staged for staged in staged_versions if get_status(staged.name) == OK)
    )
    for staged in staged_versions:
        if get_status(staged.name) != OK:
            target.discard(staged)
    shop.register_views(get_passing_models())

    published_tables = set(model_names).intersection(target.table_names())
    row_counts = dict(
        map_concurrently(
            source.spark,
            lambda name: (name, target.read(name).count()),
            published_tables,
        )
    )
    return [
        ModelBuildResult(
            name,
            get_status(name),
            None if get_status(name) == SKIPPED else len(failures.get(name, [])),
            row_counts.get(name),
        )
        for name in model_names
    ]


def _open_for_build(source: Source, model_names: list[str]) -> Shop:
    """Open the models' source tables. A build needs every line's refund, so unrefunded lines bypass the refund join."""
    shop = Shop(source)
    shop.open_tables(_get_source_tables(model_names))
    if REFUNDED_LINES_MODEL in model_names:
        shop[REFUNDED_LINES_MODEL] = lines_with_refunds(
            shop.lines, shop.refunds, sparse=True
        )
    return shop


def _get_source_tables(model_names: list[str]) -> list[str]:
    return sorted(set().union(*map(upstream_of, model_names)) - MODELS.keys())


def _draft_tables(
    shop: Shop, target: Store, model_names: list[str]
) -> list[StagedVersion]:
    """Stage the materialized models concurrently and point ``shop`` at the staged versions."""
    staged_versions = target.draft_all(
        {name: shop[name] for name in model_names if MODELS[name].stored}, PARTITIONINGS
    )
    for staged in staged_versions:
        shop[staged.name] = target.read_draft(staged)
    return staged_versions


def staging_views_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight staging views and profile their columns, querying each view by name."""
    shop = open_shop_from_raw(spark, data_dir)
    shop.open_tables(view.source.name for view in STAGING_VIEWS)
    view_names = [view.name for view in STAGING_VIEWS]
    shop.register_views(view_names)
    profiles = (
        prepend_literal_columns(
            profile_columns(spark.table(name), control_totals), view_name=name
        )
        for name in view_names
    )
    return union_by_name(profiles).drop("ordinal")


def star_schema_build(
    spark: SparkSession, data_dir: str, target: Store | None = None
) -> DataFrame:
    """Build every model and return the materialized fact table."""
    return build_models(
        open_source(spark, data_dir), target or Store.scratch(spark, "marts")
    )[FACT_TABLE]
