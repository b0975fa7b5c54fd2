"""Incremental feature computation that reads only the history each window requires."""

from __future__ import annotations

import math
import operator
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
)

from barcast.operators.features import bar_order, filter_dated_bars, with_features
from barcast.operators.joins import join_lookup
from barcast.operators.rows import top_n_per_key
from barcast.schemas import (
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    WINDOW_SIZE,
    YEAR_COLUMN,
    get_sequence_column,
)
from barcast.sources.scratch import materialize
from barcast.sources.tables import build_pruning_filter

IS_NEW = "is_new"

# Initial lookback in calendar days per bar of the window; enough for regularly traded instruments.
DAYS_PER_BAR = 2

_MONTH_KEY = [*INSTRUMENT_KEY, "month"]


def filter_date_range(bars: DataFrame, start: date | None, end: date) -> DataFrame:
    """Filter bars from ``start``, if given, to ``end`` inclusive, pruning other year partitions."""
    year = col(YEAR_COLUMN) if YEAR_COLUMN in bars.columns else F.year("trade_date")
    filtered = bars.filter((year <= end.year) & (col("trade_date") <= end))
    return (
        filtered.filter((year >= start.year) & (col("trade_date") >= start))
        if start
        else filtered
    )


def compute_features_between(
    bars: DataFrame, start: date, end: date, window: int = WINDOW_SIZE
) -> DataFrame:
    """Compute features for the bars from ``start`` to ``end``, matching a full build.

    The weeks before the range are read for all instruments. Older bars are sorted and shuffled only
    for instruments that still lack a full window, and only the latest ``window - 1`` of them.
    """
    trade_date = col("trade_date")
    lookback_start = start - timedelta(days=DAYS_PER_BAR * window)
    recent_bars = filter_date_range(bars, lookback_start, end)
    incomplete_instruments = materialize(
        recent_bars.groupBy(*INSTRUMENT_KEY)
        .agg(
            count_if(trade_date < start).alias("n_before"),
            F.max(trade_date).alias("latest"),
        )
        .filter((col("n_before") < window - 1) & (col("latest") >= start))
    )
    older_bars = filter_date_range(bars, None, lookback_start - timedelta(days=1))
    candidates = _filter_by_instruments(older_bars, incomplete_instruments)
    latest_first = [desc(name) for name in bar_order(bars)]
    lookback_bars = materialize(
        top_n_per_key(candidates, INSTRUMENT_KEY, latest_first, window - 1)
    )
    return with_features(recent_bars.unionByName(lookback_bars), window).filter(
        trade_date >= start
    )


def load_context_rows(
    existing: DataFrame, new_bars: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Materialize the rows of a partitioned features table needed to process ``new_bars``.

    Includes the months whose windows may contain the new bars, flagged ``is_affected``, and the
    lookback months those windows need. Only the relevant years and instruments are read.
    """
    months = materialize(
        _find_context_months(
            _count_surrounding_months(existing, new_bars, window), window - 1
        )
    )
    candidates = _with_month(
        existing.filter(build_pruning_filter(months, [YEAR_COLUMN, *INSTRUMENT_KEY]))
    )
    context_rows = join_lookup(candidates, months.drop(YEAR_COLUMN), _MONTH_KEY)
    return materialize(context_rows.select(*existing.columns, "is_affected"))


def recompute_affected_features(
    context_rows: DataFrame, new_bars: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Recompute features and return the new bars, flagged ``IS_NEW``, and changed context rows.

    ``context_rows`` is the output of ``load_context_rows``.
    """
    new_rows = new_bars.withColumn(IS_NEW, lit(True))
    combined = context_rows.withColumn(IS_NEW, lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )
    has_changed = col("is_affected") & (col("stored") != struct(*FEATURE_COLUMNS))
    return (
        with_features(combined.withColumn("stored", struct(*FEATURE_COLUMNS)), window)
        .filter(col(IS_NEW) | has_changed)
        .drop("is_affected", "stored")
    )


def get_lookback_rows(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Return all rows an instrument's latest features can depend on, at most ``window`` squared.

    An update may shrink a session to one row but never removes it, so the last ``window`` rows
    are always among the last ``window`` rows of each of the last ``window`` sessions.
    """
    session_tails = top_n_per_key(
        filter_dated_bars(bars), SESSION_KEY, [desc(get_sequence_column(bars))], window
    )
    session_rank = dense_rank().over(
        Window.partitionBy(*INSTRUMENT_KEY).orderBy(desc("trade_date"))
    )
    return (
        session_tails.withColumn("age", session_rank)
        .filter(col("age") <= window)
        .drop("age")
    )


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", trunc("trade_date", "month"))


def _filter_by_instruments(bars: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the bars whose instrument appears in the materialized table ``lookup``."""
    instruments = lookup.select(*INSTRUMENT_KEY).distinct()
    candidates = bars.filter(build_pruning_filter(lookup, INSTRUMENT_KEY))
    return join_lookup(candidates, instruments, INSTRUMENT_KEY, "left_semi")


def _count_by_month(bars: DataFrame, is_touched: bool) -> DataFrame:
    counts = (
        _with_month(filter_dated_bars(bars))
        .groupBy(*_MONTH_KEY)
        .agg(count("*").alias("n_bars"))
    )
    return counts.withColumn("is_touched", lit(is_touched))


def _count_surrounding_months(
    existing: DataFrame, new_bars: DataFrame, window: int
) -> DataFrame:
    """Count bars per instrument and month, covering a full window on both sides of the new bars.

    Year partitions within a few months of the new bars are counted first. Earlier or later years
    are scanned only for instruments that lack a full window on that side.
    """
    margin = math.ceil(DAYS_PER_BAR * window / 30)
    year_range = sequence(
        *(F.year(add_months("trade_date", offset)) for offset in (-margin, margin))
    )
    nearby_years = (
        filter_dated_bars(new_bars)
        .select(explode(year_range))
        .agg(collect_set("col"))
        .first()[0]
    )
    is_nearby = col(YEAR_COLUMN).isin(nearby_years)
    nearby_counts = _count_by_month(
        _filter_by_instruments(existing.filter(is_nearby), new_bars), False
    )
    counts = materialize(nearby_counts.union(_count_by_month(new_bars, True)))

    month_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy(
        12 * F.year("month") + month("month")
    )
    n_before = coalesce(
        F.sum("n_bars").over(month_window.rangeBetween(-margin, -1)), lit(0)
    )
    n_after = coalesce(
        F.sum("n_bars").over(month_window.rangeBetween(1, margin)), lit(0)
    )
    is_incomplete = {"back": n_before < window - 1, "ahead": n_after < window - 1}
    updated_months = counts.withColumns(is_incomplete).filter("is_touched")
    lookback_year, lookahead_year = (
        when(col(side), F.year("month")) for side in is_incomplete
    )
    year_bounds = updated_months.agg(
        F.max(lookback_year), F.min(lookahead_year)
    ).first()
    for side, compare, year in zip(
        is_incomplete, (operator.lt, operator.gt), year_bounds
    ):
        if year is not None:
            extra_bars = existing.filter(~is_nearby & compare(col(YEAR_COLUMN), year))
            counts = counts.union(
                _count_by_month(
                    _filter_by_instruments(extra_bars, updated_months.filter(side)),
                    False,
                )
            )
    return counts


def _find_context_months(counts: DataFrame, lookback: int) -> DataFrame:
    # A month may have been counted twice. The exact count does not matter for months with new bars.
    months = counts.groupBy(*_MONTH_KEY).agg(
        F.max("n_bars").alias("n_bars"), bool_or("is_touched").alias("is_touched")
    )
    asc_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("month")
    desc_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy(desc("month"))
    end_offset = col("end")
    start_offset = end_offset - col("n_bars")
    last_updated_end = F.max(when(col("is_touched"), end_offset)).over(asc_window)
    next_affected_start = F.min(when(col("is_affected"), start_offset)).over(
        desc_window
    )
    return (
        months.withColumn("end", F.sum("n_bars").over(asc_window))
        .withColumn(
            "is_affected",
            coalesce(start_offset - last_updated_end < lookback, lit(False)),
        )
        .withColumn("is_needed", next_affected_start - end_offset < lookback)
        .filter(col("is_needed"))
        .select(*_MONTH_KEY, F.year("month").alias(YEAR_COLUMN), "is_affected")
    )
