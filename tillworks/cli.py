"""Command-line interface. Every command exits with 0 on success and 1 on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import available_queries, parse_settings
from tillworks.errors import DataQualityError, JobError
from tillworks.learning import conversion, refund_risk
from tillworks.models.shop import MODELS, open_shop_from_raw, open_shop
from tillworks.plans import (
    fact_upkeep,
    line_changes,
    product_changes,
    replication,
    star_build,
)
from tillworks.plans.corrections import run_corrections
from tillworks.plans.full_refresh import refresh_all_layers
from tillworks.plans.monthly_load import LOADED, refill_database, run_monthly_load
from tillworks.plans.quarantine import build_with_quarantine
from tillworks.plans.sample import write_sample
from tillworks.quality.suite import (
    BUSINESS_RULES,
    DECLARED_CHECKS,
    run_suite,
    select_checks,
)
from tillworks.scratch import scratch_scope
from tillworks.session import build_session
from tillworks.sources import schemas
from tillworks.sources.locations import (
    JDBC_PREFIX,
    open_raw,
    open_source,
    open_write_target,
)
from tillworks.sources.namespace import AliasedSource
from tillworks.sources.store import Store
from tillworks.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)

Options = argparse.Namespace
MAX_DISPLAY_ROWS = 60

# A second word in a key distinguishes two definitions of the same flag.
ARGUMENTS = {
    "--source": {
        "required": True,
        "help": "a folder of Parquet tables, a store, catalog:DATABASE or a JDBC URL",
    },
    "--target": {
        "required": True,
        "help": "the folder of the store to write; for loads, also a JDBC URL",
    },
    "--database": {
        "help": "also expose the stored tables as views of this catalog database"
    },
    "--tables": {"default": "*", "help": "a glob pattern for the tables to copy"},
    "--select": {
        "nargs": "+",
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "only these and their inputs",
    },
    "--select checks": {
        "nargs": "+",
        "choices": [*{**DECLARED_CHECKS, **MODELS}, BUSINESS_RULES],
        "metavar": "TABLE",
        "help": f"only the checks of these tables; {BUSINESS_RULES} stands for the fact's four rules",
    },
    "--upstream": {
        "action": "store_true",
        "help": "also the checks of everything that those tables read",
    },
    "--names": {
        "nargs": "+",
        "default": [],
        "type": lambda text: text.split("=", 1),
        "metavar": "TABLE=NAME",
        "help": "what the raw tables are called, as in raw_orders=sales; orders and the like are found anyway",
    },
    "--number": {
        "type": int,
        "required": True,
        "help": "the load's number, counted from 1",
    },
    "--rate": {"type": float, "default": 0.05, "help": "the share of orders to draw"},
    "--seed": {"type": int, "default": 0},
    "--feeds": {
        "required": True,
        "help": "a folder with one subfolder of arriving files per table",
    },
    "--every": {
        "help": "keep running, looking for files at this interval, such as '1 minute'"
    },
    "--model-path": {"required": True, "help": "the folder of the fitted model"},
    "--save": {
        "metavar": "STORE",
        "help": "store the result there instead of showing its first rows",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "the query's thresholds and dates",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "model": {"choices": ["refund_risk", "conversion"]},
    "name": {"help": "one of the names that the list command shows"},
    "statement": {"help": "Spark SQL over the staging views and marts"},
}
COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {}


def command(name: str, *argument_keys: str):
    """Register a function as a subcommand with the given `ARGUMENTS` keys, using its docstring as the help text."""

    def register(func):
        COMMANDS[name] = (func, argument_keys)
        return func

    return register


@command("monthly-load", "--source", "--target", "--database", "--names")
def monthly_load(spark: SparkSession, options: Options) -> None:
    """Reload the typed tables in the target's raw namespace and rebuild the summary in its analytics namespace."""
    source = _source(spark, options)
    if not options.target.startswith(JDBC_PREFIX):
        run_monthly_load(
            source,
            Store(spark, f"{options.target}/raw"),
            _store(spark, options, "analytics"),
        )
        return
    statuses = refill_database(
        source,
        *(
            open_write_target(spark, options.target, name)
            for name in ("raw", "analytics")
        ),
    )
    if unloaded_tables := [
        table for table, status in statuses.items() if status != LOADED
    ]:
        raise DataQualityError(f"Not loaded: {', '.join(unloaded_tables)}")


@command("replicate", "--source", "--target", "--tables")
def replicate(spark: SparkSession, options: Options) -> None:
    """Copy every table of the source unchanged."""
    replication.replicate(
        open_source(spark, options.source),
        open_write_target(spark, options.target),
        options.tables,
    )


@command("load-warehouse", "--source", "--target", "--tables")
def load_warehouse(spark: SparkSession, options: Options) -> None:
    """Copy every table of the source with upper-case names."""
    target = open_write_target(spark, options.target)
    replication.load_warehouse(
        open_source(spark, options.source), target, options.tables
    )


@command("build", "--source", "--target", "--database", "--select", "--names")
def build(spark: SparkSession, options: Options) -> None:
    """Build the star schema and the summary, without checks."""
    star_build.build_models(
        _source(spark, options), _store(spark, options), options.select
    )


@command("build-gated", "--source", "--target", "--database", "--select", "--names")
def build_gated(spark: SparkSession, options: Options) -> None:
    """Build and check the models, publish those that pass, and fail unless all do."""
    results = star_build.build_with_quality_gates(
        _source(spark, options), _store(spark, options), options.select
    )
    _print_rows(results)
    if unbuilt_models := [
        result.model_name for result in results if result.status != star_build.OK
    ]:
        raise DataQualityError(f"Not built: {', '.join(unbuilt_models)}")


@command("build-quarantined", "--source", "--target", "--database", "--names")
def build_quarantined(spark: SparkSession, options: Options) -> None:
    """Publish the fact table without invalid orders, and write their lines to a quarantine table."""
    build_with_quarantine(_source(spark, options), _store(spark, options))


@command("check", "--source", "--names", "--select checks", "--upstream")
def check(spark: SparkSession, options: Options) -> None:
    """Run all or selected data quality checks, and fail if any check fails."""
    suite = select_checks(options.select or DECLARED_CHECKS, options.upstream)
    results = run_suite(open_shop(spark, options.source, dict(options.names)), suite)
    _print_rows((*result, result.status) for result in results)
    if failed_count := sum(result.failures > 0 for result in results):
        raise DataQualityError(f"{failed_count} of {len(results)} checks fail")


@command("refresh", "--source", "--target", "--database", "--tables", "--names")
def refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild TARGET/replica, TARGET/warehouse and TARGET/marts in order, and fail on a row count mismatch."""
    layer_stores = (
        Store(spark, f"{options.target}/{layer}") for layer in ("replica", "warehouse")
    )
    source = open_source(spark, options.source)
    marts = _store(spark, options, "marts")
    row_counts = sorted(
        refresh_all_layers(
            source, *layer_stores, marts, options.tables, dict(options.names)
        ).collect()
    )
    _print_rows(row_counts)
    if mismatched_tables := [
        row["table_name"] for row in row_counts if not row["layers_match"]
    ]:
        raise DataQualityError(
            f"Row counts differ between the layers of {', '.join(mismatched_tables)}"
        )


@command("merge-lines", "--source", "--target", "--database", "--names")
def merge_lines(spark: SparkSession, options: Options) -> None:
    """Merge the source's order line changes into the stored lines and restate the affected months."""
    source = _source(spark, options)
    store = _store(spark, options)
    snapshot = source.read(schemas.ORDER_ITEMS.name)
    table = AliasedSource(store, source.names).stored_name(schemas.ORDER_ITEMS.name)
    changes = source.read(schemas.ORDER_ITEM_CHANGES.name)
    products = source.read(schemas.PRODUCTS.name)
    line_changes.seed_lines(store, snapshot, table)
    line_changes.merge_line_changes(store, changes, products, table)


@command("merge-products", "--source", "--target", "--database", "--names")
def merge_products(spark: SparkSession, options: Options) -> None:
    """Merge the source's product changes into the stored product dimension."""
    source = _source(spark, options)
    changes = source.read(schemas.PRODUCT_CHANGES.name)
    products = source.read(schemas.PRODUCTS.name)
    product_changes.merge_product_changes(_store(spark, options), changes, products)


@command("correct", "--source", "--target", "--database", "--names")
def correct(spark: SparkSession, options: Options) -> None:
    """Apply both change feeds to the stored raw tables, update the marts, and report their check results."""
    results = run_corrections(
        _source(spark, options), _store(spark, options), dict(options.names)
    )
    _print_rows((*result, result.status) for result in results)


@command("load-fact", "--source", "--target", "--database", "--number", "--names")
def load_fact(spark: SparkSession, options: Options) -> None:
    """Apply one incremental load to the fact table; the source holds the new lines and refunds, and all orders."""
    shop = open_shop_from_raw(spark, options.source, dict(options.names))
    fact_upkeep.apply_load(
        _store(spark, options), options.number, shop.lines, shop.refunds, shop.orders
    )


@command("sample", "--source", "--target", "--rate", "--seed", "--names")
def sample(spark: SparkSession, options: Options) -> None:
    """Write a deterministic sample of complete orders with their lines, refunds and products."""
    write_sample(
        _source(spark, options),
        Store(spark, options.target),
        options.rate,
        options.seed,
    )


@command(
    "stream",
    "job",
    "--feeds",
    "--source",
    "--target",
    "--database",
    "--every",
    "--names",
)
def stream(spark: SparkSession, options: Options) -> None:
    """Stream incoming files into stored tables, resuming from the job's last checkpoint."""
    job = STREAM_JOBS[options.job]
    source = _source(spark, options)
    job.follow(
        _store(spark, options), options.feeds, source, options.every
    ).awaitTermination()


@command("train", "model", "--source", "--model-path", "--names")
def train(spark: SparkSession, options: Options) -> None:
    """Train a model on all source data and save it to a new directory."""
    shop = open_shop(spark, options.source, dict(options.names))
    if options.model == "refund_risk":
        model = refund_risk.train_refund_risk_model(shop.refunded_lines)
    else:
        model = conversion.train_conversion_model(
            conversion.label_conversions(shop.sessions, shop.orders)
        )
    model.save(options.model_path)


@command("score", "model", "--source", "--model-path", "--save", "--names")
def score(spark: SparkSession, options: Options) -> None:
    """Score the source's lines or sessions with a saved model."""
    shop = open_shop(spark, options.source, dict(options.names))
    model = PipelineModel.load(options.model_path)
    if options.model == "refund_risk":
        scored = refund_risk.score_refund_risk(shop.lines, model)
    else:
        scored = conversion.score_conversion(shop.sessions, model)
    _save_or_show(scored, f"{options.model}_scores", options)


@command("query", "name", "--source", "--set", "--save")
def query(spark: SparkSession, options: Options) -> None:
    """Run one of the built-in queries."""
    queries = available_queries()
    if options.name not in queries:
        raise JobError(f"There is no query named {options.name}")
    query_func = queries[options.name]
    _save_or_show(
        query_func(spark, options.source, **parse_settings(query_func, options.set)),
        options.name,
        options,
    )


@command("sql", "statement", "--source", "--save", "--names")
def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL query against any of the models."""
    open_shop(spark, options.source, dict(options.names)).register_views()
    _save_or_show(spark.sql(options.statement), "result", options)


@command("compact", "--target", "--database")
def compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files of a store's tables, and print the directories that are no longer in use."""
    store = _store(spark, options)
    for name in store.table_names():
        store.compact(name)
    _print_rows([folder] for folder in store.superseded_folders())


def _source(spark: SparkSession, options: Options) -> AliasedSource:
    return open_raw(spark, options.source, dict(options.names))


def _store(spark: SparkSession, options: Options, subfolder: str = "") -> Store:
    return Store(spark, f"{options.target}/{subfolder}", options.database)


def _save_or_show(df: DataFrame, table_name: str, options: Options) -> None:
    if options.save:
        Store(df.sparkSession, options.save).materialize(table_name, df)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_rows(rows) -> None:
    for row in rows:
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Load, model, check and analyse a shop's data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, (func, argument_keys) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for key in argument_keys:
            subparser.add_argument(key.split()[0], **ARGUMENTS[key])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_rows(
            (name, func.__doc__.splitlines()[0])
            for name, func in available_queries().items()
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session(f"tillworks {options.command}")
        with scratch_scope(spark):
            options.run(spark, options)
    except Exception as error:
        # A plain JobError needs only its message; log a traceback for chained or unexpected exceptions.
        log.error(
            "%s failed: %s",
            options.command,
            error,
            exc_info=error.__cause__ or not isinstance(error, JobError),
        )
        return 1
    return 0
