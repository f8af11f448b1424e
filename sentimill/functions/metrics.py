"""Binary classification metrics from confusion counts (label 1 is the positive class).

One partial-plus-final hash aggregate gives tp, fp, fn and tn per group; accuracy,
precision, recall, F1 and R2 are then plain column arithmetic on four integers, so
the metrics of any number of batches cost one shuffle of one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "r2"]


def confusion_counts(df: DataFrame, group_cols: list[str], label_col: str = "label",
                     prediction_col: str = "prediction", n_name: str = "n") -> DataFrame:
    """Count n, tp, fp, fn and tn per group."""
    y, p = F.col(label_col), F.col(prediction_col)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(n_name),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """accuracy, precision, recall, f1 and r2 as expressions of the four counts.

    precision is 0 with no positive prediction, recall 0 with no positive label and
    F1 0 when tp is 0. R2 scores the hard predictions: 1 - n(fp+fn)/(P N), or, with one
    class present, 1 when every row is right and 0 otherwise; under two rows it is
    undefined (null). All are null when there are no rows.
    """
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    pos, neg = tp + fn, fp + tn
    empty = n == 0
    accuracy = F.when(~empty, (tp + tn) / n)
    precision = F.when(~empty, F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)))
    recall = F.when(~empty, F.when(pos == 0, F.lit(0.0)).otherwise(tp / pos))
    f1 = F.when(~empty, F.when(tp == 0, F.lit(0.0)).otherwise(2 * tp / (2 * tp + fp + fn)))
    one_class = (pos == 0) | (neg == 0)
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(one_class, F.when(fp + fn == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - n * (fp + fn) / (pos * neg)))
    return {"accuracy": accuracy, "precision": precision, "recall": recall, "f1": f1, "r2": r2}


def with_metrics(df: DataFrame) -> DataFrame:
    """Append the five metrics to a frame holding tp, fp, fn and tn."""
    cols = metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return df.withColumns(cols)


def running_max(value_col: str, order_col: str, partition_cols: list[str] | None = None,
                include_current: bool = True) -> Column:
    """Largest non-null value so far in order, 0 when there is none.

    With ``include_current`` false the window ends at the previous row, which is how
    the published logs record their best-so-far column.
    """
    window = Window.partitionBy(*(partition_cols or [])).orderBy(order_col)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    return F.coalesce(F.max(value_col).over(window), F.lit(0.0))
