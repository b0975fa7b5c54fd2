"""Reports on raw deliveries: per-file audits and diffs between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnull,
    lit,
    max_by,
    when,
)

from barcast.operators import ingest
from barcast.operators.blocks import with_previous
from barcast.operators.joins import join_lookup
from barcast.schemas import FILE_KEY, NUMERIC_COLUMNS, SESSION_KEY
from barcast.sources.scratch import materialize


def audit_files(lines: DataFrame) -> DataFrame:
    """Build a load manifest with each file's status, line counts, date range and ordering issues.

    Duplicate and out-of-order dates are counted because windows over raw files follow line
    order.
    """
    files = ingest.describe_files(lines)
    accepted_lines = ingest.classify_lines(lines, files).filter(col("reason").isNull())
    date = col("trade_date")
    dates = materialize(
        accepted_lines.select(
            *FILE_KEY, "line_id", date, date.isNull().alias("is_undated")
        )
    )
    lagged = with_previous(
        dates, [*FILE_KEY, "is_undated"], ["line_id"], "trade_date", "previous"
    )
    date_counts = lagged.groupBy(*FILE_KEY, date).agg(
        count("*").alias("n"), count_if(date < col("previous")).alias("n_out_of_order")
    )
    file_stats = date_counts.groupBy(*FILE_KEY).agg(
        F.sum("n").alias("n_accepted"),
        F.sum(when(date.isNull(), col("n"))).alias("n_undated"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.sum(when(date.isNotNull(), col("n") - 1)).alias("n_repeated_dates"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
    )
    status = (
        when(~ingest.is_price_file(), "ignored")
        .when(~col("has_header"), "bad_header")
        .when(col("n_data_lines") == 0, "empty")
        .otherwise("loaded")
    )
    n_read = when(ingest.is_price_file(), col("n_data_lines")).otherwise(0)
    return (
        files.join(file_stats, list(FILE_KEY), "left")
        .fillna(0, ["n_accepted", "n_undated", "n_repeated_dates", "n_out_of_order"])
        .select(
            *FILE_KEY,
            status.alias("status"),
            "n_lines",
            "n_accepted",
            (n_read - col("n_accepted")).alias("n_rejected"),
            "n_undated",
            "first_date",
            "last_date",
            "n_repeated_dates",
            "n_out_of_order",
        )
    )


def diff_deliveries(loaded_lines: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """Return the sessions added, removed or changed by the loadable files of a later delivery.

    Each side is deduplicated to its last accepted line per session, and numbers are compared by
    value. Only the lines of resent instruments are parsed.
    """
    resent_files = ingest.describe_files(resent_lines)
    resent_keys = ingest.filter_loadable_files(resent_files).select(
        "security_name", "file_name"
    )
    replaced_lines = join_lookup(
        loaded_lines, resent_keys, resent_keys.columns, "left_semi"
    )
    old_sessions = _last_line_per_session(ingest.classify_lines(replaced_lines), "old")
    new_sessions = _last_line_per_session(
        ingest.classify_lines(resent_lines, resent_files), "new"
    )

    changed_cols = concat_ws(
        ",",
        *(
            when(~equal_null(f"old_{name}", f"new_{name}"), name)
            for name in NUMERIC_COLUMNS
        ),
    )
    change_type = (
        when(isnull("in_old"), "added")
        .when(isnull("in_new"), "removed")
        .when(changed_cols != "", "changed")
    )
    return (
        old_sessions.join(new_sessions, list(SESSION_KEY), "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .select(
            *SESSION_KEY,
            "change_type",
            when(col("change_type") == "changed", changed_cols).alias(
                "changed_columns"
            ),
            "old_adj_close",
            "new_adj_close",
            "old_volume",
            "new_volume",
        )
    )


def _last_line_per_session(classified_lines: DataFrame, side: str) -> DataFrame:
    return (
        ingest.get_accepted_bars(classified_lines)
        .filter(col("trade_date").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                max_by(name, "line_id").alias(f"{side}_{name}")
                for name in NUMERIC_COLUMNS
            )
        )
        .withColumn(f"in_{side}", lit(True))
    )
