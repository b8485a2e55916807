"""Result sinks.

All sinks replace earlier output at the target path: Spark's overwrite mode clears the path
and the file commit protocol publishes the new files when the job commits, so a rerun after
a failed or stopped run leaves exactly one complete result. Paths may be any file-system URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV, replacing earlier output. NULL is written as an empty
    field, so a one-row all-NULL answer writes a single empty value."""
    df.write.mode("overwrite").option("header", "false").csv(path)


def answer_as_csv(answer: DataFrame, path: str) -> DataFrame:
    """Write ``answer`` as headerless CSV, replacing earlier output, and return the written rows.

    A one-column answer has one row, which stands as an empty line if it is NULL.
    """
    stored = answer.sparkSession.read.schema(answer.schema)
    if len(answer.columns) > 1:
        write_headerless_csv(answer, path)
        return stored.csv(path)
    write_single_value_csv(answer, path)
    (col,) = answer.columns
    return stored.csv(path).agg(F.max(col).alias(col))


def tuple_line(*cols: str) -> F.Column:
    """``(a,b,c)`` text of the given columns; doubles print as Spark renders them."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_tuple_lines(df: DataFrame, path: str, cols: list[str] | None = None) -> None:
    """Write one ``(v1,v2,...)`` text line per row, replacing earlier output."""
    cols = cols or df.columns
    df.select(tuple_line(*cols).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing earlier output. With ``partition_by`` each
    value gets its own folder (NULL values go to Spark's default-partition folder)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_value_csv(df: DataFrame, path: str) -> None:
    """Write a one-column numeric result as headerless CSV lines, a NULL as an empty line.

    Spark's CSV writer skips a row whose only value is NULL; a one-row answer with no value
    must still leave one empty line.
    """
    (col,) = df.columns
    df.select(F.coalesce(F.col(col).cast("string"), F.lit("")).alias("value")).write.mode("overwrite").text(path)
