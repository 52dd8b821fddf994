"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    df: DataFrame,
    date_column: str,
    count_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a row for each missing day between a key's first and last date.

    `df` has one row per key and day, so its size is bounded by the date range. In the added rows,
    `count_columns` are 0 and all other measures are null.
    """
    next_date = lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    spans = df.withColumn("_span", coalesce(datediff(next_date, date_column), lit(1)))
    exploded = spans.withColumn("_offset", explode(sequence(lit(0), col("_span") - 1)))
    measures = [name for name in df.columns if name != date_column and name not in keys]
    filled = {
        name: when(col("_offset") == 0, col(name)).otherwise(
            0 if name in count_columns else None
        )
        for name in measures
    }
    return exploded.withColumns(
        {date_column: date_add(date_column, col("_offset")), **filled}
    ).select(df.columns)
