"""Data quality checks to review before relying on a model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnotnull, lit, posexplode

from loanloom.operators.ordering import contains_position, with_ranks
from loanloom.operators.splitting import stratified_split
from loanloom.operators.weighting import with_summaries
from loanloom.operators.widening import (
    SIDE_COLUMNS,
    SIDES,
    fanout_sql,
    fan_out,
    join_wide,
)
from loanloom.plans.features import load_linked_book
from loanloom.schemas import (
    ACCOUNT_MEASURES,
    ACCOUNTS,
    DEPOSITS,
    LABEL,
    PAYMENTS,
    PERSONS,
    ROW_IDS,
    Extract,
)
from loanloom.sources.storage import materialize
from loanloom.sources.tables import load_extract, create_small_df


def join_fanout_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's feature row count and share, i.e. its effective weight in the model."""
    counts = materialize(fan_out(load_linked_book(spark, data_dir)), "fan-out")
    total = counts.agg(F.sum("wide_rows")).scalar()
    return counts.withColumn("wide_share", col("wide_rows") / total)


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per label, the test rows whose account also appears in the training set.

    The random forest can memorize those accounts, so this leakage inflates its test accuracy.
    """
    rows = join_wide(load_linked_book(spark, data_dir)).select(
        *ROW_IDS, "account_key", LABEL
    )
    is_test = "split_name = 'test'"
    test_counts = ", ".join(
        f"count_if({is_test} AND {LABEL} = {label})" for label in (0, 1)
    )
    return (
        stratified_split(materialize(rows, "row-ids"))
        .groupBy("account_key")
        .agg(
            expr(f"any(NOT {is_test}) AS is_seen"),
            expr(f"array({test_counts}) AS by_label"),
        )
        .select("is_seen", posexplode("by_label").alias(LABEL, "tested"))
        .where("tested > 0")
        .groupBy(LABEL)
        .agg(
            expr("sum(tested) AS test_rows"),
            expr("sum(IF(is_seen, tested, 0)) AS seen_rows"),
            expr("count(*) AS test_accounts"),
            expr("count_if(is_seen) AS seen_accounts"),
        )
        .withColumn("seen_share", col("seen_rows") / col("test_rows"))
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of imputed values in each model column.

    A value is imputed when there is no matching source row or when the source value is null.
    """
    account_columns = (*ACCOUNT_MEASURES, "scaled_delay")
    columns_by_side = {**SIDE_COLUMNS, "account": account_columns}
    non_null_counts = {
        side: [f"count({name}) AS {name}" for name in columns_by_side[side]]
        for side in SIDES[1:]
    }
    accounts = with_summaries(
        load_linked_book(spark, data_dir), non_null_counts
    ).withColumns(
        {
            "account_rows": lit(1),
            **{name: expr(f"int({name} IS NOT NULL)") for name in account_columns},
        }
    )

    def weighted_count_sql(side: str, count_expr: str) -> str:
        return f"coalesce(sum(({count_expr}) * {fanout_sql(side)}), 0)"

    column_stats = [
        f"""struct('{name}' AS column_name,
                   {weighted_count_sql(side, f"int({side}_rows = 0)")} AS absent_rows,
                   {weighted_count_sql(side, f"{side}_rows - {name}")} AS missing_rows,
                   {weighted_count_sql(side, name)} AS present_rows)"""
        for side, side_columns in columns_by_side.items()
        for name in side_columns
    ]
    imputed_count = "absent_rows + missing_rows"
    return (
        accounts.selectExpr(f"array({', '.join(column_stats)}) AS columns")
        .select(inline("columns"))
        .withColumn(
            "filled_share",
            expr(f"try_divide({imputed_count}, {imputed_count} + present_rows)"),
        )
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric input column, including null and zero counts, range and exact median.

    Each table is scanned once to build a frequency table, from which all statistics are derived.
    """
    extracts = (ACCOUNTS, DEPOSITS, PAYMENTS)
    group_keys = ["table_name", "column_name"]
    values = reduce(
        DataFrame.unionByName,
        (
            load_extract(spark, data_dir, extract)
            .unpivot([], list(extract.numbers), "column_name", "value")
            .withColumn("table_name", lit(extract.table))
            for extract in extracts
        ),
    )
    value_counts = values.groupBy(*group_keys, "value").agg(
        count("*").alias("all_rows"), count("value").alias("known_rows")
    )
    median_low, median_high = (
        f"max(IF({contains_position(f'(group_rows + {offset}) DIV 2')}, value, NULL))"
        for offset in (1, 2)
    )
    profile = (
        with_ranks(value_counts, group_keys, "known_rows")
        .groupBy(*group_keys)
        .agg(
            expr("sum(all_rows) AS total_rows"),
            expr("sum(all_rows - known_rows) AS missing_rows"),
            expr("sum(IF(value = 0, known_rows, 0)) AS zero_rows"),
            expr("sum(IF(value < 0, known_rows, 0)) AS negative_rows"),
            expr("count(value) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("try_divide(sum(value * known_rows), sum(known_rows)) AS mean_value"),
            expr(f"{median_low} / 2 + {median_high} / 2 AS median_value"),
        )
    )
    table_columns = [
        (extract.table, name) for extract in extracts for name in extract.numbers
    ]
    expected = create_small_df(
        spark, table_columns, "table_name string, column_name string"
    )
    count_columns = [
        "total_rows",
        "missing_rows",
        "zero_rows",
        "negative_rows",
        "distinct_values",
    ]
    return expected.join(profile, group_keys, "left").fillna(0, count_columns)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate account and person keys, which cause fan-out, and the differing columns."""
    return _find_key_conflicts(spark, data_dir, ACCOUNTS).union(
        _find_key_conflicts(spark, data_dir, PERSONS)
    )


def _find_key_conflicts(
    spark: SparkSession, data_dir: str, extract: Extract
) -> DataFrame:
    (key,) = extract.keys
    value_columns = sorted(extract.numbers + extract.texts)
    variants = (
        load_extract(spark, data_dir, extract)
        .where(isnotnull(key))
        .groupBy(key, *value_columns)
        .agg(
            count("*").alias("records"),
            F.min("row_ord").alias("first_row"),
            F.max("row_ord").alias("last_row"),
        )
    )
    conflict_exprs = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in value_columns
    )
    key_stats = variants.groupBy(col(key).alias("key_value")).agg(
        F.sum("records").alias("record_count"),
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        count("*").alias("variant_count"),
        expr(f"array_compact(array({conflict_exprs})) AS differing_columns"),
    )
    return key_stats.where("record_count > 1").select(
        lit(extract.table).alias("table_name"), "*"
    )
