"""Side inputs: a small file's lines made available next to every record.

The file's lines are gathered into one array (in line order) by a scalar
subquery: Spark evaluates it once and ships the value with the plan to every
task, with no join. The file is checked to be small first: a side file larger
than the limit is refused, since every task would hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side file, in total characters, that is shipped to every task.
MAX_SIDE_CHARS = 64 * 1024 * 1024


def side_lines_row(side: DataFrame, order: str = "line_no", line: str = "line",
                   name: str = "side_lines") -> DataFrame:
    """One row holding the side file's lines in ``order`` (empty array when
    the file is empty)."""
    collected = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(line).alias("l"))))
    return side.agg(F.coalesce(F.transform(collected, lambda x: x["l"]),
                               F.array().cast("array<string>")).alias(name))


def with_side_lines(records: DataFrame, side: DataFrame, order: str = "line_no",
                    line: str = "line", name: str = "side_lines",
                    max_chars: int = MAX_SIDE_CHARS) -> DataFrame:
    """Attach the side file's lines as an array column to every record
    (batch or stream; the side file is static)."""
    size = side.agg(F.coalesce(F.sum(F.length(line)), F.lit(0)).alias("n"),
                    F.count(F.lit(1)).alias("rows")).first()
    if size["n"] + size["rows"] > max_chars:
        raise ValueError(f"side file has {size['n']} characters; the limit for a "
                         f"broadcast side input is {max_chars}")
    lines = side_lines_row(side, order, line, name).scalar()
    return records.withColumn(name, lines)
