"""Daily time series operators. A series has one row per day, so its date range bounds its size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range; empty if ``first`` is after ``last``."""

    first: date
    last: date

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def days(self) -> Column:
        """Return an array column of all dates in the range, in ascending order."""
        if not self:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.first), F.lit(self.last))


def expand_to_daily_rows(df: DataFrame, date_col: str, period: DateRange) -> DataFrame:
    """Explode each row into one row per day of the period.

    Repartitions first, because Spark would otherwise explode the small input in a single task.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions).withColumn(date_col, F.explode(period.days()))


def find_pending_date_ranges(
    attempts_df: DataFrame,
    group_cols: Sequence[str],
    day: Column,
    is_done: Column,
    period: DateRange,
) -> DataFrame:
    """Find each series' maximal date ranges within ``period`` that have no completed attempt.

    Each range has ``first_date``, ``last_date``, ``pending_days`` (its length) and ``failed_days``
    (the number of days attempted). Ranges are derived from the gaps between completed days, so days
    that were never attempted are not materialized.
    """
    # Add a completed sentinel day just after the period to close each series' last range.
    sentinel = F.struct(
        F.date_add(F.lit(period.last), 1).alias("day"), F.lit(True).alias("done")
    )
    attempt = F.when(period.contains(F.col("day")), F.struct("day", "done")).otherwise(
        sentinel
    )
    daily_status_df = (
        attempts_df.select(*group_cols, day.alias("day"), is_done.alias("done"))
        .select(*group_cols, F.inline(F.array(attempt, sentinel)))
        .groupBy(*group_cols, "day")
        .agg(F.bool_or("done").alias("done"))
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_done_date = F.max(F.when(F.col("done"), F.col("day"))).over(preceding_window)
    num_days = F.datediff("last_date", "first_date").cast("bigint") + 1
    return (
        daily_status_df.withColumn(
            "first_date", F.coalesce(F.date_add(prev_done_date, 1), F.lit(period.first))
        )
        .groupBy(*group_cols, "first_date")
        .agg(
            F.date_sub(F.max("day"), 1).alias("last_date"),
            F.count_if(~F.col("done")).alias("failed_days"),
        )
        .select(
            *group_cols,
            "first_date",
            "last_date",
            num_days.alias("pending_days"),
            "failed_days"
        )
        .filter(F.col("pending_days") > 0)
    )


def join_as_of_day(
    facts_df: DataFrame, fact_date_col: str, daily_df: DataFrame, date_col: str
) -> DataFrame:
    """Left-join each fact to the latest row of ``daily_df`` on or before the fact's date.

    Each daily row is forward-filled until the next one. This turns the as-of join into an
    equi-join, so the facts need neither a sort nor a shuffle.
    """
    year_bounds_df = daily_df.groupBy(F.year(date_col)).agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    )
    year_starts, max_date = year_bounds_df.agg(
        F.collect_list("first"), F.max("last")
    ).first()
    later_starts = F.filter(
        F.lit(year_starts).cast("array<date>"), lambda d: d > F.col(date_col)
    )
    next_in_year = F.lead(date_col).over(
        Window.partitionBy(F.year(date_col)).orderBy(date_col)
    )
    valid_until = F.date_sub(F.coalesce("_next", F.array_min(later_starts)), 1)
    filled_df = (
        daily_df.withColumn("_next", next_in_year)
        .withColumn(
            "_day", F.explode(F.sequence(date_col, F.coalesce(valid_until, date_col)))
        )
        .drop("_next")
    )
    fact_date = F.col(fact_date_col)
    max_date = F.lit(max_date).cast("date")
    return (
        facts_df.withColumn(
            "_day", F.when(fact_date > max_date, max_date).otherwise(fact_date)
        )
        .join(broadcast_if_small(filled_df), "_day", "left")
        .drop("_day")
    )
