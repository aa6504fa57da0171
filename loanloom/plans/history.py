"""Backfill point-in-time labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    to_date,
    trunc,
    when,
)

from loanloom.operators.joins import skew_join
from loanloom.operators.labelling import minmax_rescale, threshold_label
from loanloom.operators.linking import keep_first, drop_unlinked
from loanloom.schemas import ACCOUNTS, LABEL, RELATIONS
from loanloom.sources.storage import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_table,
)
from loanloom.sources.tables import load_extract


def backfill_label_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each loan record's month-end holder and label to ``history`` as SCD Type 2 intervals.

    Later records change both the link table and the delay bounds, so labels computed from current
    data can differ from those a past run produced. Only months with records are included, and
    records with no timestamp are assigned to the last month. ``valid_to`` is exclusive, and null
    for a current interval. All months are computed together rather than in one run per month.
    """
    output = resolve_output_folder(spark, output)
    relations, accounts = (
        load_extract(spark, data_dir, extract, "recorded_at")
        for extract in (RELATIONS, ACCOUNTS)
    )
    month_start = trunc(to_date("recorded_at"), "month")
    distinct_months = (
        relations.select(month_start)
        .union(accounts.select(month_start))
        .dropna()
        .distinct()
    )
    calendar = lit(sorted(day for (day,) in distinct_months.collect())).cast(
        "array<date>"
    )
    month_index = (
        coalesce(array_position(calendar, month_start), size(calendar)).cast("int") - 1
    )
    with scratch_scope(spark):
        links = _get_linked_months(
            relations.withColumn("month", month_index).where("month >= 0"), calendar
        )
        records = skew_join(
            accounts.withColumn("month", month_index), links, ["account_key"]
        ).select(
            col("row_ord").alias("account_row"),
            "account_key",
            "person_key",
            "delay_days",
            F.filter("months", lambda linked_month: linked_month >= col("month")).alias(
                "months"
            ),
        )
        return write_table(
            _build_label_intervals(materialize(records, "records"), calendar),
            output,
            "history",
        )


def _get_linked_months(relations: DataFrame, calendar: Column) -> DataFrame:
    """Return the ``months`` in which each account-person pair is linked.

    Rows are deduplicated first, so each window partition has at most one row per month.
    """
    account_window = Window.partitionBy("account_key").orderBy("month")
    superseded_month = coalesce(lead("month").over(account_window), size(calendar))
    first_holders = (
        keep_first(relations.drop("recorded_at"), ["account_key", "month"])
        .withColumn("lowest", F.min("row_ord").over(account_window))
        .where("row_ord = lowest")
        .withColumn("last_month", superseded_month - 1)
        .withColumn("month", explode(sequence("month", "last_month")))
    )
    monthly_links = keep_first(
        drop_unlinked(first_holders, "person_key"), ["person_key", "month"]
    )
    months = sort_array(collect_list("month")).alias("months")
    return materialize(
        monthly_links.groupBy("account_key", "person_key").agg(months), "links"
    )


def _build_label_intervals(records: DataFrame, calendar: Column) -> DataFrame:
    """Label each record per month and merge consecutive same-label ``months`` into intervals."""
    by_month = records.select("delay_days", explode("months").alias("month")).groupBy(
        "month"
    )
    bounds_rows = by_month.agg(F.min("delay_days"), F.max("delay_days")).collect()
    bounds_by_month = {month: min_max for month, *min_max in bounds_rows}
    padded_bounds = [
        bounds_by_month.get(month, (None, None))
        for month in range(max(bounds_by_month, default=0) + 1)
    ]
    min_delays, max_delays = (
        lit(list(values)).cast("array<double>") for values in zip(*padded_bounds)
    )

    def label_for_month(month: Column) -> Column:
        return threshold_label(
            minmax_rescale(col("delay_days"), min_delays[month], max_delays[month])
        )

    def find_boundaries(offset: int) -> Column:
        """Return the months that start (``offset=-1``) or end (``offset=1``) an interval."""

        def is_boundary(month: Column, index: Column) -> Column:
            is_adjacent = get("months", index + offset) == month + offset
            return when(
                is_adjacent, label_for_month(month) != label_for_month(month + offset)
            ).otherwise(True)

        return F.filter("months", is_boundary)

    intervals = arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    return records.select("*", inline(intervals).alias("first", "last")).select(
        "account_row",
        get(calendar, "first").alias("valid_from"),
        get(calendar, col("last") + 1).alias("valid_to"),
        "account_key",
        "person_key",
        label_for_month(col("first")).alias(LABEL),
    )
