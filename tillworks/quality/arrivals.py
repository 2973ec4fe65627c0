"""Source freshness and volume monitoring. Row-level checks cannot detect a stalled or partial extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import first_matching_label, or_zero, safe_divide
from tillworks.functions.dates import truncate_to_date
from tillworks.models.star import CALENDAR_START, date_dimension
from tillworks.operators.frames import prepend_literal_columns, union_by_name
from tillworks.periods import AS_OF_DATE
from tillworks.sources.locations import open_raw
from tillworks.sources.namespace import Source
from tillworks.sources.schemas import ORDER_ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SESSIONS

# Tables expected to receive new rows every day.
DAILY_TABLES = tuple(
    table.name for table in (ORDERS, ORDER_ITEMS, REFUNDS, SESSIONS, PAGEVIEWS)
)
BASELINE_WEEKS = 4
# Seasonality is estimated from the last few days. The factor is clamped so it cannot mask a long outage.
SEASONALITY_DAYS = 5
MAX_SEASONALITY_FACTOR = 2.0


def measure_freshness(df: DataFrame, as_of: date, allowed_days: int) -> DataFrame:
    """Return one row with the latest timestamp up to ``as_of`` and its lag. Future-dated rows cannot mask stale data."""
    is_future = truncate_to_date("created_at") > as_of
    days_behind = F.datediff(F.lit(as_of), "newest_at")
    return df.agg(
        F.max(F.when(~is_future, F.col("created_at"))).alias("newest_at"),
        F.count_if(is_future).alias("future_rows"),
    ).withColumns(
        {
            "days_behind": days_behind,
            "is_fresh": F.coalesce(days_behind <= allowed_days, F.lit(False)),
        }
    )


def count_daily_rows(source: Source, start_date: date, end_date: date) -> DataFrame:
    """Count rows per day for each of the `DAILY_TABLES` over an inclusive date range, including days with no rows."""
    date_spine = date_dimension(
        source.spark, start_date, (end_date - start_date).days + 1
    ).select(F.explode(F.lit(list(DAILY_TABLES))).alias("table_name"), "date_key")
    row_dates = union_by_name(
        prepend_literal_columns(
            source.read(name).select(truncate_to_date("created_at").alias("date_key")),
            table_name=name,
        )
        for name in DAILY_TABLES
    )
    daily_counts = (
        row_dates.filter(F.col("date_key").between(start_date, end_date))
        .groupBy(date_spine.columns)
        .count()
    )
    return date_spine.join(daily_counts, date_spine.columns, "left").select(
        *date_spine.columns, or_zero("count").alias("row_count")
    )


def detect_volume_anomalies(
    daily_counts: DataFrame, drop_factor: float, surge_factor: float
) -> DataFrame:
    """Return the days whose row count is at least ``drop_factor`` times below or ``surge_factor`` times above baseline.

    The baseline is the median for the same weekday in previous weeks, scaled by how recent days compared with their
    own weekday medians. A table's history starts at its first seven consecutive days with data, which excludes the
    years before the shop opened and isolated early rows. The deviation must also exceed four standard deviations of
    Poisson noise, to avoid false positives on low-volume tables.
    """
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    daily_window = Window.partitionBy("table_name").orderBy("date_key")
    weekday_window = Window.partitionBy("table_name", F.weekday("date_key")).orderBy(
        "date_key"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    has_history = F.count("*").over(baseline_window) == BASELINE_WEEKS
    seasonality = F.percentile(safe_divide(row_count, "weekday_rows"), 0.5).over(
        daily_window.rowsBetween(-SEASONALITY_DAYS, -1)
    )
    seasonality = F.least(
        F.greatest(
            F.coalesce(seasonality, F.lit(1)), F.lit(1 / MAX_SEASONALITY_FACTOR)
        ),
        F.lit(MAX_SEASONALITY_FACTOR),
    )
    return (
        daily_counts.withColumn(
            "starts_whole_week",
            F.count_if(row_count > 0).over(daily_window.rowsBetween(0, 6)) == 7,
        )
        .withColumn("is_regular", F.max("starts_whole_week").over(daily_window))
        .filter("is_regular")
        .withColumn(
            "weekday_rows",
            F.when(has_history, F.percentile(row_count, 0.5).over(baseline_window)),
        )
        .select(
            *daily_counts.columns,
            (F.col("weekday_rows") * seasonality).alias("usual_rows")
        )
        .withColumn(
            "anomaly",
            first_matching_label(
                {
                    "drop": row_count * drop_factor <= baseline,
                    "surge": row_count >= baseline * surge_factor,
                }
            ),
        )
        .filter(
            F.col("anomaly").isNotNull()
            & (baseline > 0)
            & (F.abs(row_count - baseline) > 4 * F.sqrt(row_count + baseline))
        )
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE, allowed_days: int = 1
) -> DataFrame:
    """Return how far each daily source lags behind the reporting date."""
    source = open_raw(spark, data_dir)
    return union_by_name(
        prepend_literal_columns(
            measure_freshness(source.read(name), as_of, allowed_days), table_name=name
        )
        for name in DAILY_TABLES
    )


def source_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF_DATE,
    drop_factor: float = 1.75,
    surge_factor: float = 1.75,
) -> DataFrame:
    """Return the days on which a source's volume was abnormally low or high, suggesting a missing or duplicated extract."""
    return detect_volume_anomalies(
        count_daily_rows(open_raw(spark, data_dir), CALENDAR_START, as_of),
        drop_factor,
        surge_factor,
    )
