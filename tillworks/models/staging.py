"""Staging views over the raw tables, with decimal amounts, boolean flags, corrected names and no credentials.

Staging keeps every row, including duplicates. Views expose only the columns declared in the schema, so a potentially
sensitive column added to the source later is not silently exposed to analysts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.functions.money import MONEY_TYPE
from tillworks.sources import schemas
from tillworks.sources.schemas import Table

FLAG_COLUMNS = ("is_primary_item", "is_repeat_session")
RENAMED_COLUMNS = {
    "description": "product_description",
    "shipping_street_ddress": "shipping_street_address",
}


@dataclass(frozen=True)
class StagingView:
    """Casts and renames the columns of one raw table. ``columns`` lists the source columns to expose, in order."""

    source: Table
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return "stg_" + self.source.name.removeprefix("raw_")

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        # Resolve column names case-insensitively, because the warehouse stores them in uppercase.
        source_names = {name.lower(): name for name in raw_df.columns}
        return raw_df.selectExpr(
            *(
                f"{self._cleaned(name, source_names.get(name, name))} AS {RENAMED_COLUMNS.get(name, name)}"
                for name in self.columns
            )
        )

    def _cleaned(self, name: str, source_name: str) -> str:
        declared_type = self.source.columns[name]
        if declared_type == schemas.AMOUNT_TYPE:
            return f"try_cast({source_name} AS {MONEY_TYPE})"
        return f"CAST({source_name} AS {'boolean' if name in FLAG_COLUMNS else declared_type.simpleString()})"


def _make_staging_view(source: Table, *leading_cols: str) -> StagingView:
    """Build a view of the declared non-credential columns: the key and ``leading_cols`` first, ``created_at`` last."""
    ordered_cols = dict.fromkeys((*source.key, *leading_cols, *source.columns))
    exposed_cols = [
        name for name in ordered_cols if name not in schemas.CREDENTIAL_COLUMNS
    ]
    return StagingView(
        source, tuple(sorted(exposed_cols, key=lambda name: name == "created_at"))
    )


stage_orders = _make_staging_view(schemas.ORDERS, "user_id")
stage_lines = _make_staging_view(schemas.ORDER_ITEMS)
stage_refunds = _make_staging_view(schemas.REFUNDS)
stage_products = _make_staging_view(schemas.PRODUCTS)
stage_users = _make_staging_view(schemas.USERS)
stage_employees = _make_staging_view(schemas.EMPLOYEES)
stage_sessions = _make_staging_view(schemas.SESSIONS)
stage_pageviews = _make_staging_view(schemas.PAGEVIEWS)

STAGING_VIEWS = (
    stage_orders,
    stage_lines,
    stage_refunds,
    stage_products,
    stage_users,
    stage_employees,
    stage_sessions,
    stage_pageviews,
)
