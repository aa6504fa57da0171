"""Schemas of the five loan book extracts and of the feature table built from them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Extract:
    """Definition of one input extract: its table name, CSV file name and required columns.

    ``times`` and ``notes`` are optional columns that only some jobs need.
    """

    table: str
    file_name: str
    keys: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    times: tuple[str, ...] = ("recorded_at",)
    notes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.numbers + self.texts

    @property
    def schema(self) -> str:
        """The required columns as a DDL string."""
        column_types = (
            (self.keys, "bigint"),
            (self.numbers, "double"),
            (self.texts, "string"),
        )
        return ", ".join(
            f"{name} {dtype}" for names, dtype in column_types for name in names
        )

    def with_text_keys(self) -> Extract:
        """Return a copy with string key columns, for lenders that use alphanumeric keys."""
        return replace(self, keys=(), texts=self.keys + self.texts)

    def keyed_by(self, key_type: str) -> Extract:
        return self.with_text_keys() if key_type == "string" else self


def get_key_type(df: DataFrame) -> str:
    """Return 'string' if the person or account key is a string column, otherwise 'bigint'."""
    key_types = {dtype for name, dtype in df.dtypes if name in RELATIONS.keys}
    return "string" if "string" in key_types else "bigint"


# These file and column names are the data contract with the producers of the extracts.
RELATIONS = Extract(
    "loan_relations",
    "ca_relation_typed.csv",
    keys=("person_key", "account_key"),
    notes=("holder_role",),
)
ACCOUNTS = Extract(
    "loan_accounts",
    "account_typed.csv",
    keys=("account_key",),
    numbers=(
        "base_interest_rate",
        "repay_frequency",
        "number_of_total_installments",
        "delay_days",
        "overdue_expenses",
        "total_balance",
        "collateral_amount",
    ),
)
DEPOSITS = Extract(
    "deposit_accounts",
    "deposit_account_typed.csv",
    keys=("person_key",),
    numbers=("accounting_balance", "available_balance"),
)
PAYMENTS = Extract(
    "loan_payments",
    "payment_typed.csv",
    keys=("account_key",),
    numbers=("capital_amount", "payinterest", "payexpenses"),
    times=("paid_at", "recorded_at"),
    notes=("payment_ref",),
)
PERSONS = Extract(
    "persons",
    "person_typed.csv",
    keys=("person_key",),
    texts=("marital_status", "gender"),
)
EXTRACTS = (RELATIONS, ACCOUNTS, DEPOSITS, PAYMENTS, PERSONS)

# Numeric features, in feature order. delay_days is excluded because the label is derived from it.
ACCOUNT_MEASURES = tuple(name for name in ACCOUNTS.numbers if name != "delay_days")
MEASURES = ACCOUNT_MEASURES + DEPOSITS.numbers + PAYMENTS.numbers

# Categorical features, in feature order, each with the default used to impute missing values.
CATEGORY_DEFAULTS = {"gender": "M", "marital_status": "single"}
CATEGORIES = tuple(CATEGORY_DEFAULTS)

LABEL = "target_variable"

# Composite key of a feature row: the positions of the four source rows that it joins.
ROW_IDS = ("account_row", "deposit_row", "payment_row", "person_row")
FEATURE_COLUMNS = (*ROW_IDS, "account_key", *MEASURES, *PERSONS.texts, LABEL)


class LoanBook(NamedTuple):
    """The five extracts, in the order of ``EXTRACTS``.

    Each has its required columns and ``row_ord``, the unique position of a row in its file.
    Missing numeric values are null, never NaN.
    """

    relations: DataFrame
    accounts: DataFrame
    deposits: DataFrame
    payments: DataFrame
    persons: DataFrame
