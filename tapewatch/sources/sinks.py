"""Writers the jobs use: appends to tables and one text file per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_DIR = "session"


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table folder (created on first write)."""
    df.write.mode("append").format(fmt).save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table folder's content with `df`."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_session_files(df: DataFrame, out_dir: str, session_col: str, line_col: str,
                        order_cols: list[str]) -> None:
    """Write one text file per session, lines in `order_cols` order.

    Sessions are hash-partitioned so each lands whole in one writer task,
    sorted there (with spill) and written under `session=<value>/`. Spark
    escapes path characters such as ':' in the folder name, so names never
    contain colons.
    """
    ordered = (df.select(F.col(session_col).alias(SESSION_DIR), F.col(line_col).alias("value"),
                         *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)])
               .repartition(SESSION_DIR)
               .sortWithinPartitions(SESSION_DIR, *[f"_o{i}" for i in range(len(order_cols))]))
    ordered.select(SESSION_DIR, "value").write.mode("overwrite").partitionBy(SESSION_DIR).text(out_dir)
