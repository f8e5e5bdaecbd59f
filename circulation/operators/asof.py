"""A forward as-of join that avoids a per-key Cartesian product of rows and events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, isnotnull, lit, struct

from circulation.operators.rows import union_all
from circulation.operators.running import last_value, with_running_aggregates


def next_event_join(
    df: DataFrame, events: DataFrame, on: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Add an `event` struct with the first event for each row's key at or after its `time_col`.

    Ties are broken by the lowest value of the integer column `tiebreak_col`. Rows and events are
    unioned and scanned in descending time order, filling each row with the last event seen.
    """
    timeline = union_all(
        [
            events.select(on, time_col, struct("*").alias("candidate")),
            df.select(on, time_col, struct("*").alias("row")),
        ]
    )
    epoch = lit("1970-01-01").cast(df.schema[time_col].dataType)
    sort_keys = {
        "before_epoch": epoch - col(time_col),
        "is_row": isnotnull("row"),
        "tie_reversed": bitwise_not(f"candidate.{tiebreak_col}"),
    }
    filled = with_running_aggregates(
        timeline.withColumns(sort_keys),
        [on],
        list(sort_keys),
        event=last_value("candidate"),
    )
    return filled.filter("is_row").select("row.*", "event")
