"""Running totals of the payment stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loanloom.operators.columns import fill_numeric
from loanloom.operators.joins import null_safe_join
from loanloom.operators.linking import keep_first, drop_unlinked
from loanloom.plans.links import one_to_one_link
from loanloom.schemas import PAYMENTS, get_key_type
from loanloom.sources.storage import materialize, resolve_output_folder
from loanloom.sources.versioned import CHANGE_COLUMN, VersionedTable
from loanloom.streaming.runner import Pace, run_foreach_batch, read_extract_stream

AMOUNT_COLUMNS = PAYMENTS.numbers
_AMOUNT_FIELDS = ", ".join(f"{name} double" for name in AMOUNT_COLUMNS)


def stream_account_payment_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the payment count, amount totals and latest payment time per linked account.

    The stream is aggregated first, in Spark's state store. Only the totals updated by a micro-batch
    are joined to the link table, so a high-volume account contributes a single row to the join.
    """
    output = resolve_output_folder(spark, output)
    link = drop_unlinked(one_to_one_link(spark, data_dir), "person_key").drop("row_ord")
    link, key_type = materialize(link, "link"), get_key_type(link)
    table = VersionedTable(
        spark,
        f"{output}/totals",
        f"account_key {key_type}, person_key {key_type}, payment_rows bigint, {_AMOUNT_FIELDS}, "
        "last_paid_at timestamp_ntz",
        ["account_key"],
    )
    stream = read_extract_stream(
        spark, data_dir, PAYMENTS, pace, paid_at="timestamp_ntz"
    )
    totals = (
        fill_numeric(stream)
        .groupBy("account_key")
        .agg(
            count("*").alias("payment_rows"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
            F.max("paid_at").alias("last_paid_at"),
        )
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        # Materialize first: state commits only if every row is read, which a join to an empty link skips.
        table.upsert(
            version,
            null_safe_join(materialize(batch_df, "totals"), link, ["account_key"]),
        )

    run_foreach_batch(totals, upsert_batch, output, pace)
    return table.read()


def stream_daily_repayments(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain totals per payment date, deduplicated by ``payment_ref``.

    A payment is late if it was recorded more than 24 hours after it was made.
    """
    output = resolve_output_folder(spark, output)
    timestamp_cols = {"paid_at": "timestamp_ntz", "recorded_at": "timestamp_ntz"}
    stream = read_extract_stream(
        spark, data_dir, PAYMENTS, pace, payment_ref="string", **timestamp_cols
    )
    payments = fill_numeric(stream).selectExpr(
        "IF(payment_ref IS NULL, concat('row ', row_ord), concat('ref ', payment_ref)) AS payment",
        "row_ord",
        "to_date(paid_at) AS paid_on",
        "1L AS payment_rows",
        "IF(recorded_at > paid_at + INTERVAL 24 HOURS, 1L, 0L) AS late_rows",
        *AMOUNT_COLUMNS,
    )
    repayments = DailyRepayments(spark, output)
    run_foreach_batch(payments, repayments.merge, output, pace)
    return repayments.days.read()


class DailyRepayments:
    """Daily totals and the deduplicated payment rows they are computed from.

    Deduplication keeps the row with the lowest ``row_ord`` regardless of arrival order, so it
    cannot use Spark's ``dropDuplicates``, which keeps the first to arrive. ``counted`` indexes the
    retained rows by payment, and ``entries`` indexes their amounts by date.
    """

    _TALLIES = ("payment_rows", "late_rows", *AMOUNT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        daily_schema = (
            f"paid_on date, payment_rows bigint, late_rows bigint, {_AMOUNT_FIELDS}"
        )
        self.days = VersionedTable(spark, f"{folder}/days", daily_schema, ["paid_on"])
        self.counted = VersionedTable(
            spark,
            f"{folder}/counted",
            "payment string, row_ord bigint, paid_on date",
            ["payment"],
        )
        self.entries = VersionedTable(
            spark,
            f"{folder}/entries",
            f"row_ord bigint, {daily_schema}",
            ["row_ord"],
            "paid_on",
        )

    def merge(self, payments: DataFrame, version: int) -> None:
        """Add new payments to the daily totals. Days with a superseded payment are recomputed,
        because subtracting doubles would introduce floating-point errors.
        """
        existing_df = self.counted.matching(payments, version).selectExpr(
            "payment", "row_ord AS old_row", "paid_on AS old_day"
        )
        deduped_df = keep_first(payments, ["payment"]).join(
            existing_df, "payment", "left"
        )
        deduped_df = materialize(
            deduped_df.where("old_row IS NULL OR row_ord < old_row"), "payments"
        )
        self.counted.upsert(version, deduped_df)
        superseded_df = deduped_df.where("old_row IS NOT NULL").selectExpr(
            "old_row AS row_ord", "old_day AS paid_on", f"'deleted' AS {CHANGE_COLUMN}"
        )
        inserted_df = deduped_df.withColumn(CHANGE_COLUMN, lit("inserted"))
        changes = inserted_df.unionByName(superseded_df, allowMissingColumns=True)
        changes = self.entries.merge(version, changes)

        old_totals = self.days.matching(changes, version)
        totals = old_totals.unionByName(self._per_day(deduped_df))
        if not superseded_df.isEmpty():
            totals = null_safe_join(
                totals, superseded_df.select("paid_on").distinct(), ["paid_on"], "anti"
            )
            totals = totals.unionByName(
                self._per_day(self.entries.matching(superseded_df, version + 1))
            )
        self.days.revise(version, old_totals, self._per_day(totals))

    def _per_day(self, df: DataFrame) -> DataFrame:
        return df.groupBy("paid_on").agg(
            *(F.sum(name).alias(name) for name in self._TALLIES)
        )
