"""Evaluation metrics for scored rows, and formatting of the accuracy report."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, inline

from loanloom.schemas import LABEL

# Callers of the service depend on this exact wording.
REPORT_FORMAT = "The accuracy of the model was: {:.4f}"


class Accuracy(NamedTuple):
    """Counts of total and correct predictions."""

    rows: int
    correct_rows: int

    @property
    def share(self) -> float:
        return self.correct_rows / self.rows


def accuracy(
    scored_df: DataFrame, label_col: str = LABEL, prediction_col: str = "prediction"
) -> Accuracy:
    """Compute unweighted accuracy over all rows, including duplicates."""
    return Accuracy(
        *scored_df.selectExpr(
            "count(*)", f"count_if({label_col} = {prediction_col})"
        ).first()
    )


def format_report(score: float) -> str:
    """Format the accuracy report. Python rounds half to even; Spark's ``format_string`` does not."""
    return REPORT_FORMAT.format(score)


def threshold_curve(scored_df: DataFrame, step: int = 5) -> DataFrame:
    """Compute confusion counts and rates at each probability threshold (in percent) in one pass."""
    threshold_exprs = [
        f"""struct({percent} AS cutoff_percent,
                   count_if({LABEL} = 1) AS test_positives, count_if({LABEL} = 0) AS test_negatives,
                   count_if({LABEL} = 1 AND probability > {percent} / 100) AS true_positives,
                   count_if({LABEL} = 0 AND probability > {percent} / 100) AS false_positives)"""
        for percent in range(0, 101, step)
    ]
    counts_df = scored_df.selectExpr(
        f"array({', '.join(threshold_exprs)}) AS points"
    ).select(inline("points"))
    return counts_df.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, test_positives) AS recall_rate",
        """try_divide(true_positives + test_negatives - false_positives,
                      test_positives + test_negatives) AS accuracy""",
    )


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the predicted and observed positive rate for each non-empty probability bin."""
    bin_index = expr(f"int(least(floor(probability * {num_bins}), {num_bins - 1}))")
    return scored_df.groupBy(bin_index.alias("band")).agg(
        count("*").alias("test_rows"),
        F.sum(LABEL).alias("test_positives"),
        avg("probability").alias("predicted_rate"),
        avg(LABEL).alias("observed_rate"),
        expr(f"avg(pow(probability - {LABEL}, 2)) AS brier_score"),
    )


def errors_by_group(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and errors per value of each string column. Only scored rows count as test rows."""
    counts_df = (
        df.unpivot([LABEL, "prediction"], list(columns), "column_name", "level_name")
        .groupBy("column_name", "level_name")
        .agg(
            expr("count(*) AS wide_rows"),
            expr(f"count_if({LABEL} = 1) AS positive_rows"),
            expr("count(prediction) AS test_rows"),
            expr(f"count_if({LABEL} = 1 AND prediction IS NOT NULL) AS test_positives"),
            expr(f"count_if(prediction > {LABEL}) AS false_positives"),
            expr(f"count_if(prediction < {LABEL}) AS false_negatives"),
        )
    )
    return counts_df.selectExpr(
        "*", "1 - try_divide(false_positives + false_negatives, test_rows) AS accuracy"
    )
