"""Column and table statistics for verifying loaded data. Each profile scans its table once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillworks.functions.columns import literal, quoted
from tillworks.functions.ids import count_distinct_in_block, id_block
from tillworks.functions.money import MONEY_TOTAL_TYPE
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.sources.locations import open_raw
from tillworks.sources.schemas import CREDENTIAL_COLUMNS, RAW_TABLES

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

# Takes a quoted column name and its data type, and returns SQL aggregate expressions keyed by metric name.
ColumnMetricsFn = Callable[[str, DataType], dict[str, str]]


def profile_columns(df: DataFrame, metrics_fn: ColumnMetricsFn) -> DataFrame:
    """Return one row per column with its name, ordinal, row and null counts, and the metrics from ``metrics_fn``."""
    struct_exprs = []
    for ordinal, field in enumerate(df.schema, start=1):
        metric_exprs = {
            "column_name": literal(field.name),
            "ordinal": ordinal,
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(field.name)})",
            **metrics_fn(quoted(field.name), field.dataType),
        }
        struct_exprs.append(
            "struct("
            + ", ".join(f"{expr} AS {name}" for name, expr in metric_exprs.items())
            + ")"
        )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def time_span(column: str, kind: DataType) -> dict[str, str]:
    """Return aggregates for the minimum and maximum of a timestamp column."""
    is_timestamp = isinstance(kind, TimestampNTZType | TimestampType)
    return {
        "min_time": _aggregate_or_null(is_timestamp, f"min({column})", "timestamp_ntz"),
        "max_time": _aggregate_or_null(is_timestamp, f"max({column})", "timestamp_ntz"),
    }


def control_totals(column: str, kind: DataType) -> dict[str, str]:
    """Return aggregates for the sum of a decimal column and the count of true values in a boolean column."""
    return {
        "amount_total": _aggregate_or_null(
            isinstance(kind, DecimalType), f"sum({column})", MONEY_TOTAL_TYPE
        ),
        "true_count": _aggregate_or_null(
            isinstance(kind, BooleanType), f"count_if({column})", "bigint"
        ),
    }


def variety(column: str, kind: DataType) -> dict[str, str]:
    """Return aggregates for a string column's blank count and maximum length, and any column's approximate cardinality."""
    is_string = isinstance(kind, StringType)
    # Hash first so the HLL sketch accepts every data type and counts empty strings, which it would otherwise skip.
    hash_expr = f"nvl2({column}, xxhash64({column}), NULL)"
    return {
        "blank_count": _aggregate_or_null(
            is_string, f"count_if(trim({column}) = '')", "bigint"
        ),
        "max_length": _aggregate_or_null(is_string, f"max(length({column}))", "int"),
        "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_PRECISION}))",
    }


def _aggregate_or_null(is_applicable: bool, agg_expr: str, kind: str) -> str:
    return f"try_cast({agg_expr if is_applicable else 'NULL'} AS {kind})"


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's column count, row count, distinct count of its first column, and null count."""
    null_count_expr = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    key_column = quoted(df.columns[0])
    if isinstance(df.schema[0].dataType, IntegralType):
        group_key = id_block(key_column)
        distinct_count = count_distinct_in_block(key_column)
    else:
        group_key = F.col(key_column)
        distinct_count = F.least(F.count(key_column), F.lit(1))
    return (
        df.groupBy(group_key.alias("_group"))
        .agg(
            F.count("*").alias("rows"),
            distinct_count.alias("keys"),
            F.expr(f"sum({null_count_expr}) AS nulls"),
        )
        .selectExpr(
            f"{len(df.columns)} AS column_count",
            "coalesce(sum(rows), 0) AS row_count",
            "coalesce(sum(keys), 0) AS distinct_keys",
            "coalesce(sum(nulls), 0) AS null_cells",
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, string lengths and approximate cardinality of every raw column except credentials."""
    source = open_raw(spark, data_dir)
    return union_by_name(
        prepend_literal_columns(
            profile_columns(source.read(table.name).drop(*CREDENTIAL_COLUMNS), variety),
            table_name=table.name,
        )
        for table in RAW_TABLES
    ).drop("ordinal")
