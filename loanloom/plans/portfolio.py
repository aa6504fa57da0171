"""Delinquency and exposure reports for loan portfolio managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit

from loanloom.operators.columns import fill_categories, fill_numeric
from loanloom.operators.graph import build_person_account_edges
from loanloom.operators.joins import skew_join
from loanloom.operators.linking import build_link, keep_first
from loanloom.operators.weighting import RowWeights
from loanloom.plans.features import load_labelled_accounts, load_linked_book
from loanloom.schemas import ACCOUNTS, CATEGORIES, DEPOSITS, LABEL, RELATIONS
from loanloom.sources.storage import materialize
from loanloom.sources.tables import load_extract

# Upper bounds of the ageing buckets, applied to the rescaled delay (0..210) or to raw days.
AGEING_BUCKET_EDGES = (30, 60, 90, 120, 150, 180)


def delinquency_by_repay_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delinquency rate per repayment frequency.

    Counts are reported over both feature rows (the model's input) and account records.
    """
    accounts = fill_numeric(
        RowWeights(load_linked_book(spark, data_dir)).rows("account")
    )
    return (
        accounts.withColumn("account_rows", lit(1))
        .groupBy("repay_frequency")
        .agg(*_delinquency_rate_aggs())
    )


def delinquency_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency rates by gender and marital status; null marks a subtotal.

    An account whose person has conflicting records counts in each matching group but only once in
    a total, so the cube is computed per account first.
    """
    weights = RowWeights(load_linked_book(spark, data_dir), [LABEL])
    persons = fill_categories(weights.rows("person", "account_rows"))
    account_cols = ("account_key", LABEL)
    category_sets = [CATEGORIES, *((name,) for name in CATEGORIES), ()]
    per_account = persons.groupingSets(
        [(*account_cols, *category_set) for category_set in category_sets],
        *account_cols,
        *CATEGORIES,
    ).agg(
        F.sum("wide_rows").alias("wide_rows"),
        F.max("account_rows").alias("account_rows"),
    )
    return per_account.groupBy(*CATEGORIES).agg(*_delinquency_rate_aggs())


def delay_band_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances, charges and collateral per ageing bucket of the rescaled delay.

    ``band`` is 6 for delinquent loans and -1 for loans whose rescaled delay is null.
    """
    amount_cols = ("total_balance", "overdue_expenses", "collateral_amount")
    accounts = fill_numeric(load_labelled_accounts(spark, data_dir, *amount_cols))
    bucket_expr = " + ".join(
        f"int(scaled_delay > {upper_bound})" for upper_bound in AGEING_BUCKET_EDGES
    )
    uncovered_expr = (
        "IF(total_balance > collateral_amount, total_balance - collateral_amount, 0)"
    )
    return accounts.groupBy(expr(f"coalesce({bucket_expr}, -1)").alias("band")).agg(
        count("*").alias("account_rows"),
        F.min("delay_days").alias("min_delay"),
        F.max("delay_days").alias("max_delay"),
        *(F.sum(name).alias(name) for name in amount_cols),
        F.sum(expr(uncovered_expr)).alias("uncovered_balance"),
    )


def label_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance for alternative thresholds on the rescaled delay and raw days.

    All twelve scenarios are aggregated in a single pass over the account records.
    """
    scenario_exprs = []
    for basis, delay_col in (("rescaled", "scaled_delay"), ("raw", "delay_days")):
        for threshold in AGEING_BUCKET_EDGES:
            is_positive = f"coalesce({delay_col}, 0) > {threshold}"
            positive_rows = f"coalesce(sum(IF({is_positive}, wide_rows, 0)), 0)"
            changed_rows = (
                f"coalesce(sum(IF(int({is_positive}) != {LABEL}, wide_rows, 0)), 0)"
            )
            scenario_exprs.append(
                f"""struct('{basis}' AS basis, {threshold} AS threshold, {positive_rows} AS positive_rows,
                           count_if({is_positive}) AS positive_account_rows,
                           {positive_rows} / sum(wide_rows) AS positive_rate, {changed_rows} AS changed_rows)"""
            )
    accounts = RowWeights(load_linked_book(spark, data_dir)).rows("account")
    aggregated = accounts.selectExpr(
        f"array({', '.join(scenario_exprs)}) AS alternatives"
    )
    return aggregated.select(inline("alternatives"))


def person_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's loan balance over all relations, linked loan balance and deposits.

    A shared loan counts in full for each of its holders.
    """
    relations = load_extract(spark, data_dir, RELATIONS)
    edges = build_person_account_edges(relations)
    account_records = load_extract(spark, data_dir, ACCOUNTS)
    balances = keep_first(account_records, ["account_key"]).select(
        "account_key", "total_balance"
    )
    accounts = (
        edges.groupBy("account_key")
        .agg(count("*").alias("holders"))
        .join(balances, "account_key", "left")
        .join(
            build_link(relations).selectExpr(
                "account_key", "person_key AS linked_person"
            ),
            "account_key",
            "left",
        )
    )
    loan_totals = (
        skew_join(
            edges,
            materialize(accounts, "accounts"),
            ["account_key"],
            spread_by="person_key",
        )
        .groupBy("person_key")
        .agg(
            count("*").alias("held_accounts"),
            expr("count_if(holders > 1) AS shared_accounts"),
            F.sum("total_balance").alias("held_balance"),
            expr(
                "sum(IF(person_key = linked_person, total_balance, 0)) AS linked_balance"
            ),
        )
    )
    deposit_totals = (
        load_extract(spark, data_dir, DEPOSITS)
        .groupBy("person_key")
        .agg(F.sum("accounting_balance").alias("deposit_balance"))
    )
    exposure = loan_totals.join(deposit_totals, "person_key", "left")
    return fill_numeric(exposure, ["held_balance", "linked_balance", "deposit_balance"])


def _delinquency_rate_aggs() -> list[Column]:
    positive_rows = f"sum(wide_rows * {LABEL})"
    return [
        expr("sum(wide_rows) AS wide_rows"),
        expr(f"{positive_rows} AS positive_rows"),
        expr(f"{positive_rows} / sum(wide_rows) AS positive_rate"),
        expr("sum(account_rows) AS account_rows"),
        expr(f"sum(account_rows * {LABEL}) AS positive_account_rows"),
    ]
