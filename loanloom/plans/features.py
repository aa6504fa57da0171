"""Jobs that build the label, the feature table and the preprocessed model inputs."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.functions.periods import DEFAULT_CUTOVER, is_before_cutover
from loanloom.models.preprocessing import IS_TRAIN, Preprocessing
from loanloom.operators import splitting
from loanloom.operators.columns import fill_missing, fill_numeric
from loanloom.operators.encoding import (
    Levels,
    assemble_features,
    fit_levels,
    has_unseen_level,
    one_hot_encode,
)
from loanloom.operators.joins import null_safe_join
from loanloom.operators.labelling import (
    DELAY_SCALE,
    DELAY_THRESHOLD,
    compute_column_bounds,
    label_delays,
)
from loanloom.operators.ordering import number_rows
from loanloom.operators.scaling import fit_scaler, raise_if_infinite
from loanloom.operators.weighting import (
    RowWeights,
    compute_pooled_moments,
    with_summaries,
)
from loanloom.operators.widening import (
    SIDE_COLUMNS,
    LinkedBook,
    build_feature_table,
    join_wide,
    build_linked_book,
)
from loanloom.plans.links import linked_accounts
from loanloom.schemas import (
    ACCOUNT_MEASURES,
    CATEGORIES,
    DEPOSITS,
    FEATURE_COLUMNS,
    LABEL,
    MEASURES,
    PAYMENTS,
    PERSONS,
    ROW_IDS,
)
from loanloom.sources.storage import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_table,
)
from loanloom.sources.tables import load_book


def load_linked_book(spark: SparkSession, data_dir: str, *extra: str) -> LinkedBook:
    """Load, link and label the loan book, keeping ``extra`` columns on the account records."""
    return build_linked_book(load_book(spark, data_dir, *extra))


def build_split_features(book: LinkedBook) -> DataFrame:
    """Materialize the feature table for reuse in later passes and add ``split_name``."""
    return splitting.stratified_split(
        materialize(build_feature_table(book), "features")
    )


def delay_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked accounts' delay range and the raw delay above which the label is 1."""
    cutoff_offset = (
        f"(max(delay_days) - min(delay_days)) * {DELAY_THRESHOLD} / {DELAY_SCALE}"
    )
    return linked_accounts(spark, data_dir).selectExpr(
        "count(*) AS account_rows",
        "count_if(delay_days IS NULL) AS missing_delays",
        "min(delay_days) AS min_delay",
        "max(delay_days) AS max_delay",
        f"min(delay_days) + {cutoff_offset} AS cutoff_days",
    )


def load_labelled_accounts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the given columns of the linked account records, along with their delay and label."""
    accounts = linked_accounts(spark, data_dir).select(*columns, "delay_days")
    accounts = materialize(accounts, "accounts")
    return label_delays(accounts, compute_column_bounds(accounts))


def rescaled_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each linked account record's delay to 0..210 and label it 1 if above 180."""
    return load_labelled_accounts(spark, data_dir, "row_ord", "account_key")


def wide_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join linked account records to their deposit, payment and person rows, without imputation."""
    wide = join_wide(load_linked_book(spark, data_dir))
    return wide.select(
        *ROW_IDS, "account_key", "scaled_delay", *MEASURES, *PERSONS.texts
    )


def labelled_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the imputed, labelled feature table and overwrite the ``features`` table with it."""
    output = resolve_output_folder(spark, output)
    with scratch_scope(spark):
        features = build_feature_table(load_linked_book(spark, data_dir)).select(
            *FEATURE_COLUMNS
        )
        return write_table(features, output, "features")


def account_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per linked account record, summing deposits and payments to avoid fan-out.

    Categorical columns come from the account's first person record.
    """
    book = load_linked_book(spark, data_dir)
    aggregates = {
        side: [f"sum({name}) AS {name}" for name in SIDE_COLUMNS[side]]
        for side in ("deposit", "payment")
    }
    aggregates["person"] = [
        f"min_by({name}, person_row) AS {name}" for name in PERSONS.texts
    ]
    return fill_missing(with_summaries(book, aggregates)).select(
        "account_row",
        "account_key",
        *ACCOUNT_MEASURES,
        "deposit_rows",
        *DEPOSITS.numbers,
        "payment_rows",
        *PAYMENTS.numbers,
        *PERSONS.texts,
        LABEL,
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's levels with their feature row counts and one-hot indicators.

    Levels are numbered in code point order. Level 0 is the reference level and has no indicator.
    """
    level_counts = RowWeights(load_linked_book(spark, data_dir)).value_counts(
        CATEGORIES
    )
    level_counts = materialize(level_counts, "levels")
    cardinalities = dict(level_counts.groupBy("column_name").count().collect())
    start_index, when_clauses = len(MEASURES), []
    for name in CATEGORIES:
        when_clauses.append(f"WHEN '{name}' THEN {start_index}")
        start_index += cardinalities.get(name, 1) - 1
    offset_expr = f"CASE column_name {' '.join(when_clauses)} END"
    return number_rows(level_counts, ["column_name"], ["value"], "place").selectExpr(
        "column_name",
        "value AS level_name",
        "int(place - 1) AS level_no",
        "wide_rows",
        "IF(place > 1, concat(column_name, '_', value), NULL) AS indicator_name",
        f"IF(place > 1, int({offset_expr} + place - 2), NULL) AS feature_no",
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's feature vector (unscaled measures and one-hot indicators) and label."""
    book = load_linked_book(spark, data_dir)
    encoded = assemble_features(
        one_hot_encode(build_feature_table(book), _collect_category_levels(book))
    )
    return encoded.select(*ROW_IDS, "features", LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the feature rows, with exact counts per label."""
    rows = join_wide(load_linked_book(spark, data_dir)).select(*ROW_IDS, LABEL)
    return splitting.stratified_split(materialize(rows, "row-ids"))


def standardized_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode, split and standardize the feature rows, fitting the scaler on the training set only.

    Overwrites the ``sets`` table, partitioned into train and test, and saves the fitted
    parameters to ``preprocessing.json``.
    """
    output = resolve_output_folder(spark, output)
    columns = (*ROW_IDS, LABEL, "indicators", "split_name", *MEASURES)
    with scratch_scope(spark):
        book = load_linked_book(spark, data_dir)
        features = build_split_features(book)
        preprocessing = Preprocessing(
            _collect_category_levels(book),
            fit_scaler(features, where=IS_TRAIN),
            book.bounds,
        )
        prepared = preprocessing.prepare(features).select(*columns)
        prepared.write.parquet(
            f"{output}/sets", mode="overwrite", partitionBy="split_name"
        )
    preprocessing.save(spark, output)
    return spark.read.schema(prepared.schema).parquet(f"{output}/sets").select(*columns)


def frozen_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: str = DEFAULT_CUTOVER,
) -> DataFrame:
    """Fit bounds, levels and scaling on loans before ``cutover`` and apply them to newer loans.

    The fitted parameters are saved to ``preprocessing.json`` and reloaded to transform the newer
    rows, as a scoring job would. With no earlier loans to fit on, the result is empty.
    """
    output = resolve_output_folder(spark, output)
    book = load_linked_book(spark, data_dir, "recorded_at")
    train_book = replace(book, account=book.account.where(is_before_cutover(cutover)))
    scoring_book = replace(
        book, account=book.account.where(~is_before_cutover(cutover))
    )

    scaler = compute_pooled_moments(train_book, MEASURES).moments
    raise_if_infinite(
        [name for name, moments in scaler.items() if not moments.is_finite]
    )
    Preprocessing(
        _collect_category_levels(train_book),
        scaler,
        compute_column_bounds(train_book.account),
    ).save(spark, output)
    return apply_preprocessing(Preprocessing.load(spark, output), scoring_book)


def apply_preprocessing(preprocessing: Preprocessing, book: LinkedBook) -> DataFrame:
    """Apply fitted preprocessing to the feature rows; the scaled delay may fall outside 0..210."""
    book = replace(book, account=label_delays(book.account, preprocessing.bounds))
    features = fill_numeric(fill_missing(join_wide(book)), ["scaled_delay"])
    if preprocessing.scaler:
        raise_if_infinite(find_infinite_measures(book))
    else:
        features = features.where(lit(False))
    return preprocessing.prepare(features).select(
        *ROW_IDS,
        "scaled_delay",
        *MEASURES,
        "indicators",
        has_unseen_level(preprocessing.levels).alias("has_unseen_level"),
    )


def _collect_category_levels(book: LinkedBook) -> Levels:
    """Collect category levels, which depend only on person rows, without reading larger sides."""
    accounts = book.account.select(*book.keys).distinct()
    persons = book.person.select(*book.keys, *CATEGORIES).distinct()
    return fit_levels(
        fill_missing(null_safe_join(accounts, persons, book.keys, "left"))
    )


def find_infinite_measures(book: LinkedBook) -> list[str]:
    """Return the measures that are infinite in any feature row, without building the wide join.

    The sides are joined only if one contains an infinite value, to check whether its row is linked.
    """
    infinite_rows = (
        book.sides[side]
        .where(
            " OR ".join(f"abs({name}) = double('inf')" for name in SIDE_COLUMNS[side])
        )
        .select(f"{side}_row")
        for side in ("account", "deposit", "payment")
    )
    if not reduce(DataFrame.union, infinite_rows).count():
        return []
    aggregates = {
        side: [f"max(abs({name})) AS {name}" for name in SIDE_COLUMNS[side]]
        for side in ("deposit", "payment")
    }
    accounts = with_summaries(book, aggregates)
    max_abs_values = accounts.selectExpr(
        *(f"max(abs({name}))" for name in MEASURES)
    ).first()
    return [name for name, value in zip(MEASURES, max_abs_values) if value == math.inf]
