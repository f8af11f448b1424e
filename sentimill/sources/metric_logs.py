"""Metrics CSV logs: parse the three historical layouts, and write keyed logs.

Layouts, told apart by a file's first line:

- ``published``: header ``Score,Accuracy,Precision,Recall,F1 Score,max_f1score``; its
  maximum column is the best F1 of *earlier* lines;
- ``writer``: header ``accuracy,fscore,precision,recall,score,max_f1score``; the maximum
  includes the line and restarts with a repeated header after a restart;
- ``draft``: no header, five values R2, accuracy, precision, recall, F1.

"Score" is R2 throughout. Logs arrive as one row per line (file name, line number,
text), so parsing is a projection plus one per-file window for line numbering.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.session import new_run_dir

# Header lines of the two layouts that have one, exactly as written.
PUBLISHED_HEADER = "Score,Accuracy,Precision,Recall,F1 Score,max_f1score"
WRITER_HEADER = "accuracy,fscore,precision,recall,score,max_f1score"
HEADERS = [PUBLISHED_HEADER, WRITER_HEADER]

# Column order of each layout's data lines.
LAYOUT_FIELDS = {
    "published": ["r2", "accuracy", "precision", "recall", "f1", "max_f1"],
    "writer": ["accuracy", "f1", "precision", "recall", "r2", "max_f1"],
    "draft": ["r2", "accuracy", "precision", "recall", "f1"],
}
VALUE_COLUMNS = ["accuracy", "precision", "recall", "f1", "r2", "max_f1"]


def is_header(line: Column) -> Column:
    return line.isin(*HEADERS)


def is_data(line: Column) -> Column:
    return (line != "") & ~is_header(line)


def file_layouts(lines: DataFrame) -> DataFrame:
    """``(log_name, layout)`` from each file's first line."""
    first = lines.groupBy("log_name").agg(F.min_by("line", "line_no").alias("first_line"))
    layout = (F.when(F.col("first_line") == PUBLISHED_HEADER, F.lit("published"))
              .when(F.col("first_line") == WRITER_HEADER, F.lit("writer"))
              .otherwise(F.lit("draft")))
    return first.select("log_name", layout.alias("layout"))


def parse_logs(lines: DataFrame) -> DataFrame:
    """One typed row per data line: log_name, seq, line_no, layout and six values."""
    layouts = file_layouts(lines)
    data = lines.filter(is_data(F.col("line"))).join(layouts, "log_name")
    parts = F.split(F.col("line"), ",")
    values = {}
    for name in VALUE_COLUMNS:
        expr = None
        for layout, fields in LAYOUT_FIELDS.items():
            if name not in fields:
                continue
            pick = F.trim(parts.getItem(fields.index(name))).try_cast("double")
            expr = (F.when(F.col("layout") == layout, pick) if expr is None
                    else expr.when(F.col("layout") == layout, pick))
        values[name] = expr.otherwise(F.lit(None).cast("double"))
    seq = F.row_number().over(Window.partitionBy("log_name").orderBy("line_no")).cast("bigint")
    return data.select("log_name", seq.alias("seq"), "line_no", "layout",
                       *[values[c].alias(c) for c in VALUE_COLUMNS])


def write_keyed_log(df: DataFrame, path: str, columns: list[str], header: bool) -> None:
    """Write a metrics log as CSV: a folder and file per run, with its run and batch ids as last columns.

    Batches in ``df`` replace their earlier rows; a run's other batches are kept, and so are
    other runs. So a restarted writer repeats neither a header nor a row.
    """
    spark = df.sparkSession
    rows = df.select(*columns, "run_id", "batch_id")
    try:
        logged = read_keyed_log(spark, path, columns, header)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        # Written aside first, because the runs' folders are read here and replaced below.
        aside = f"{new_run_dir(spark, 'metrics-log-rewrite')}/rows"
        kept = (logged.join(rows.select("run_id").distinct(), "run_id", "left_semi")
                .join(rows.select("run_id", "batch_id"), ["run_id", "batch_id"], "left_anti"))
        kept.select(*rows.columns).union(rows).write.parquet(aside)
        rows = spark.read.schema(rows.schema).parquet(aside)
    (rows.withColumn("run", F.col("run_id")).repartition("run").sortWithinPartitions("run", "batch_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", str(header).lower()).partitionBy("run").csv(path))


def read_keyed_log(spark: SparkSession, path: str, columns: list[str], header: bool) -> DataFrame:
    """Read back a log written by :func:`write_keyed_log`."""
    schema = ", ".join([*(f"{c} double" for c in columns), "run_id string", "batch_id bigint"])
    return (spark.read.schema(schema).option("header", str(header).lower()).csv(path)
            .select(*columns, "run_id", "batch_id"))
