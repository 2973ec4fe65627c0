"""Data quality check types. Each check returns its violations, so an empty result means it passes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillworks.functions.columns import literal
from tillworks.operators.frames import union_by_name
from tillworks.operators.repeats import repeated_keys
from tillworks.session import map_concurrently


class TableProvider(Protocol):
    """Any object that looks up DataFrames by table name, such as a dict or a `Shop`."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Check(ABC):
    """A data quality rule for one table. Reports identify it by ``name`` and ``column``; ``column`` may be empty."""

    name: str
    column: str

    @abstractmethod
    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        """Return one row per violation. Cross-table checks look up the other table in ``tables``."""


class RowCheck(Check):
    """A rule evaluated independently for each row. All row-level checks on a table can share a single scan."""

    @property
    @abstractmethod
    def fails(self) -> str:
        """The SQL predicate that is true for violating rows. A null result counts as a pass."""

    def prepare(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        """Add any helper columns that `fails` needs, without adding or removing rows."""
        return df

    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        return self.prepare(df, tables).filter(self.fails).select(df.columns)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column is not null. NaN and empty strings pass."""

    column: str
    name = "not_null"

    @property
    def fails(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or exactly matches one of ``values``."""

    column: str
    values: tuple
    name = "accepted_values"

    @property
    def fails(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(literal, self.values))})"


@dataclass(frozen=True)
class MaxLength(RowCheck):
    """Check that the string has at most ``length`` code points."""

    column: str
    length: int
    name = "max_length"

    @property
    def fails(self) -> str:
        return f"length({self.column}) > {self.length}"


@dataclass(frozen=True)
class FitsType(RowCheck):
    """Check that non-null values can be cast to the data type ``kind``."""

    column: str
    kind: DataType
    name: str = "fits_type"

    @property
    def fails(self) -> str:
        return f"{self.column} IS NOT NULL AND try_cast({self.column} AS {self.kind.simpleString()}) IS NULL"


@dataclass(frozen=True)
class ForbiddenCondition(RowCheck):
    """Check that no row matches the SQL predicate ``condition``."""

    name: str
    condition: str
    column = ""

    @property
    def fails(self) -> str:
        return self.condition


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null keys are unique. Each violation is a duplicate key with its ``count``."""

    key: tuple[str, ...]
    name: str = "unique"

    @property
    def column(self) -> str:
        return ",".join(self.key)

    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        return repeated_keys(df, self.key)


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Check referential integrity: the column is null or exists in ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    name = "relationships"

    def prepare(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .selectExpr(f"{self.parent_column} AS _found_{self.column}")
            .distinct()
        )
        return df.join(
            parent_keys, F.expr(f"{self.column} = _found_{self.column}"), "left"
        )

    @property
    def fails(self) -> str:
        return f"{self.column} IS NOT NULL AND _found_{self.column} IS NULL"


@dataclass(frozen=True)
class ExactlyOne(Check):
    """Check that each group has exactly one row with ``flag`` set. Each violation is a group with its ``flagged`` count."""

    name: str
    group: str
    flag: str
    column = ""

    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        return (
            df.groupBy(self.group)
            .agg(F.count_if(self.flag).alias("flagged"))
            .filter("flagged != 1")
        )


@dataclass(frozen=True)
class SameRowCount(Check):
    """Check that the row count matches table ``other``. A mismatch returns one row with ``rows`` and ``other_rows``."""

    other: str
    name = "rowcount_matches"
    column = ""

    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        combined_df = df.selectExpr("true AS own").union(
            tables[self.other].selectExpr("false")
        )
        row_counts = combined_df.selectExpr(
            "count_if(own) AS rows", "count_if(NOT own) AS other_rows"
        )
        return row_counts.filter("rows != other_rows")


CheckSuite = Mapping[str, Sequence[Check]]


class CheckResult(NamedTuple):
    """The failure count for one check."""

    table_name: str
    check_name: str
    column_name: str
    failures: int

    @property
    def status(self) -> str:
        return "fail" if self.failures else "pass"


def run_checks(
    spark: SparkSession, suite: CheckSuite, tables: TableProvider
) -> list[CheckResult]:
    """Count the failures of every check, running one query per table concurrently. A failing check never masks another."""

    def run_table_checks(table: str) -> list[CheckResult]:
        failure_counts = dict(
            _find_indexed_failures(tables[table], suite[table], tables)
            .groupBy("number")
            .count()
            .collect()
        )
        return [
            CheckResult(table, check.name, check.column, failure_counts.get(index, 0))
            for index, check in enumerate(suite[table])
        ]

    tables_to_check = [table for table in suite if suite[table]]
    return list(
        chain.from_iterable(map_concurrently(spark, run_table_checks, tables_to_check))
    )


def describe_failures(
    spark: SparkSession, suite: CheckSuite, tables: TableProvider
) -> dict[str, list[str]]:
    """Run the checks and return failure messages keyed by table. Tables that pass are omitted."""
    messages_by_table: dict[str, list[str]] = {}
    for table, check_name, column, failure_count in sorted(
        run_checks(spark, suite, tables)
    ):
        if failure_count:
            messages_by_table.setdefault(table, []).append(
                f"{check_name}({column}): {failure_count}"
            )
    return messages_by_table


def find_row_failures(
    df: DataFrame,
    struct_exprs: Mapping[RowCheck, str],
    tables: TableProvider | None = None,
) -> DataFrame:
    """Return one row per violation in a single scan. ``struct_exprs`` maps each check to a SQL struct of output columns."""
    for check in struct_exprs:
        df = check.prepare(df, tables)
    case_exprs = ", ".join(
        f"CASE WHEN {check.fails} THEN {struct_expr} END"
        for check, struct_expr in struct_exprs.items()
    )
    invalid_df = df.filter(" OR ".join(f"({check.fails})" for check in struct_exprs))
    return invalid_df.selectExpr(f"inline(array_compact(array({case_exprs})))")


def first_failed_check(checks: Sequence[RowCheck]) -> Column:
    """Return the name of the first check a row fails, such as ``not_null(price_usd)``, or null if all pass."""
    return F.coalesce(
        *(
            F.when(F.expr(check.fails), f"{check.name}({check.column})")
            for check in checks
        )
    )


def _find_indexed_failures(
    df: DataFrame, checks: Sequence[Check], tables: TableProvider
) -> DataFrame:
    """Return one row per violation, with the check's index in ``checks`` as the ``number`` column."""
    row_check_exprs, failure_dfs = {}, []
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_check_exprs[check] = f"struct({index} AS number)"
        else:
            failure_dfs.append(
                check.violations(df, tables).selectExpr(f"{index} AS number")
            )
    if row_check_exprs:
        failure_dfs.append(find_row_failures(df, row_check_exprs, tables))
    return union_by_name(failure_dfs)
