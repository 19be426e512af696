"""The symbol list: tickers taken from the raw lines of a symbol CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators.ordering import index_in_order

# The four-ticker preset used when a run asks for the small symbol set
# (the last one is Ford, kept as the generator writes it).
PRESET_SYMBOLS = ("AMZN", "GOOG", "NFLX", "F")

HEADER_TICKER = "Symbol"


def load_symbols(lines: DataFrame, line_no_col: str = "line_no",
                 line_col: str = "line") -> DataFrame:
    """`symbol_idx, line_no, ticker` from raw CSV lines.

    The ticker is the text before the first comma (the whole line when it
    has none), untrimmed and case kept; header and blank tickers are
    dropped, repeats kept. `symbol_idx` numbers the kept lines from 0 in
    line order.
    """
    ticker = F.substring_index(F.col(line_col), ",", 1)
    kept = (lines.select(F.col(line_no_col).alias("line_no"), ticker.alias("ticker"))
            .where((F.col("ticker") != "") & (F.col("ticker") != HEADER_TICKER)))
    numbered = index_in_order(kept, "line_no", name="symbol_idx")
    return numbered.select(F.col("symbol_idx").cast("int"), F.col("line_no").cast("int"),
                           "ticker").orderBy("symbol_idx")


def read_symbol_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a symbol CSV file as `line_no, line`, numbered in file order."""
    from tapewatch.sources.logs import read_log_files

    folder, _, name = path.rstrip("/").rpartition("/")
    lines = read_log_files(spark, folder or ".", name)
    return lines.select(F.col("line_number").cast("int").alias("line_no"),
                        F.col("value").alias("line"))


def preset_symbols(spark: SparkSession) -> DataFrame:
    """The four-ticker preset as a symbol list."""
    rows = [(i, i + 1, s) for i, s in enumerate(PRESET_SYMBOLS)]
    return spark.createDataFrame(rows, "symbol_idx int, line_no int, ticker string")


def symbol_count(symbols: DataFrame) -> DataFrame:
    """One row: symbols loaded (repeats included) and distinct ticker texts."""
    return symbols.agg(F.count("*").alias("symbols"),
                       F.countDistinct("ticker").alias("distinct_symbols"))
