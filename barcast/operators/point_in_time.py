"""Point-in-time features for each instrument as of the end of every feed day.

Replaying the full history for every day would multiply the row count. Two properties avoid this.
Updates never delete a session, so only the last few bars of the last few sessions can enter the
latest window. Also, an instrument's features change only on days when it receives an update.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    when,
)

from barcast.operators.features import filter_dated_bars, feature_windows
from barcast.operators.incremental import get_lookback_rows
from barcast.operators.rolling import rolling_bounded
from barcast.operators.rows import top_n_per_key
from barcast.schemas import (
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    WINDOW_SIZE,
    get_sequence_column,
)
from barcast.sources.scratch import materialize

_INPUT_COLUMNS = (*SESSION_KEY, "adj_close", "volume")


def compute_point_in_time_features(
    bars: DataFrame, updates: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return each instrument's latest ``trade_date`` and features as of each feed day (``known_on``).

    Each day's snapshot is all ``bars`` merged with the dated ``updates`` received by end of day.
    """
    received_date = col("received_at").cast("date")
    # Safe to collect: at most one value per calendar day.
    days: list[date] = updates.agg(sort_array(collect_set(received_date))).first()[0]
    calendar = lit(days).cast("array<date>")
    day_no = (array_position(calendar, received_date) - 1).cast("int")

    latest_first = [desc("received_at"), desc("update_id")]
    latest_updates = top_n_per_key(
        filter_dated_bars(updates).withColumn("day_no", day_no),
        [*SESSION_KEY, "day_no"],
        latest_first,
    ).select(*_INPUT_COLUMNS, col("update_id").alias("row_id"), "day_no")
    row_id = col(get_sequence_column(bars)).alias("row_id")
    lookback_bars = get_lookback_rows(bars.select(*_INPUT_COLUMNS, row_id), window)
    versions = materialize(
        latest_updates.unionByName(lookback_bars.withColumn("day_no", lit(-1)))
    )

    changes = _compute_features_on_change(versions, len(days), window)
    day_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("day_no")
    valid_from = greatest("day_no", lit(0))
    valid_to = lead("day_no", 1, len(days)).over(day_window)
    intervals = changes.withColumn(
        "days", F.slice(calendar, valid_from + 1, valid_to - valid_from)
    )
    return intervals.select(
        explode("days").alias("known_on"), *SESSION_KEY, *FEATURE_COLUMNS
    )


def _compute_features_on_change(
    versions: DataFrame, n_days: int, window: int
) -> DataFrame:
    """Compute each instrument's latest features for every ``day_no`` on which it received a row."""
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY)
    later_versions = (
        Window.partitionBy(*SESSION_KEY).orderBy("day_no").rangeBetween(1, n_days + 1)
    )
    # A session is evicted from the latest window once the next ``window`` sessions have all arrived.
    next_sessions = instrument_window.orderBy("trade_date").rowsBetween(1, window)
    eviction_day = when(
        count("*").over(next_sessions) == window, F.max("since").over(next_sessions)
    )
    sessions = versions.groupBy(*SESSION_KEY).agg(F.min("day_no").alias("since"))
    change_days = versions.groupBy(*INSTRUMENT_KEY).agg(
        collect_set("day_no").alias("change_days")
    )

    intervals = (
        versions.withColumn("replaced", F.min("day_no").over(later_versions))
        .join(
            sessions.select(*SESSION_KEY, eviction_day.alias("displaced")),
            list(SESSION_KEY),
        )
        .join(change_days, list(INSTRUMENT_KEY))
    )
    valid_to = least("replaced", "displaced", lit(n_days))
    valid_days = F.filter(
        "change_days", lambda day: (day >= col("day_no")) & (day < valid_to)
    )
    snapshots = intervals.select(
        *_INPUT_COLUMNS, "row_id", explode(valid_days).alias("day_no")
    )

    snapshot_key = [*INSTRUMENT_KEY, "day_no"]
    order_by = ["trade_date", "row_id"]
    latest_bars = top_n_per_key(
        snapshots, snapshot_key, [desc(name) for name in order_by], window, "age"
    )
    return rolling_bounded(
        latest_bars, feature_windows(window), snapshot_key, order_by
    ).filter(col("age") == 1)
