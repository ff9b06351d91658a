"""Text and CSV folder outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, column: str | None = None, mode: str = "overwrite") -> int:
    """Write one line per row of the single (or named) string column; return the lines written.

    The count is read back from the written folder, so it reports what landed.
    """
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
    return df.sparkSession.read.text(path).count()


def write_csv(df: DataFrame, path: str, *, header: bool = False, mode: str = "overwrite",
              n_files: int | None = None) -> None:
    """Write comma-separated lines, replacing earlier output by default.

    ``n_files`` caps the number of part files (a shuffle-free coalesce); left
    unset, every task writes its own part, which keeps large exports parallel.
    """
    out = df.coalesce(n_files) if n_files else df
    out.write.mode(mode).option("header", str(header).lower()).csv(path)
