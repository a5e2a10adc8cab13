"""Row-wise transforms: temperature conversion, keying, line parsing and
tokenizing. Each is a projection (or an explode) of built-in expressions, so
it fuses with the scan into one code-generated stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import is_even
from eventlens.functions.lines import parse_line
from eventlens.functions.temperature import CONVERSIONS
from eventlens.functions.tokens import tokens


def convert_temperature(df: DataFrame, column: str = "temperature", name: str = "converted",
                        rule: str = "job") -> DataFrame:
    """Add ``name`` = the converted ``column``; ``rule`` is ``job`` (the sensor
    job's ``(t - 32) / (5/9)``) or ``celsius`` (``(t - 32) * 5 / 9``)."""
    return df.withColumn(name, CONVERSIONS[rule](column))


def key_by_parity(df: DataFrame, value: str = "value", name: str = "is_even") -> DataFrame:
    """Add the parity key used by the interval join: true for even values."""
    return df.withColumn(name, is_even(value))


def parse_event_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``key``, ``ts_ms``, ``bad`` and ``reason`` parsed from ``line``.

    Bad lines keep their row with null key and time; ``quarantine`` and
    ``good_events`` split them apart.
    """
    p = parse_line(line)
    return (df.withColumn("_p", p)
              .withColumns({"key": F.col("_p.key"), "ts_ms": F.col("_p.ts_ms"),
                            "reason": F.col("_p.reason")})
              .withColumn("bad", F.col("reason").isNotNull())
              .drop("_p"))


def good_events(parsed: DataFrame) -> DataFrame:
    """The parsed lines that yielded a key and a time."""
    return parsed.where(~F.col("bad"))


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ("line_no", "line")) -> DataFrame:
    """The lines that did not parse, with the reason."""
    return parsed.where(F.col("bad")).select(*keep, "reason")


def tokenize_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
                   word: str = "word", position: str | None = "position") -> DataFrame:
    """One row per token; ``position`` counts tokens from 1 within the line."""
    if position is None:
        return df.select(*keep, F.explode(tokens(line)).alias(word))
    exploded = df.select(*keep, F.posexplode(tokens(line)).alias("_pos", word))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), word)


def word_counts(words: DataFrame, word: str = "word", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and any extra keys)."""
    return words.groupBy(word, *extra_keys).agg(F.count(F.lit(1)).alias("count"))
