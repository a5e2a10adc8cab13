"""Jobs over free text: tokenizing, word counts (total and per arrival
window), frequent words, and text files written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, floor_to
from eventlens.functions.tokens import tokens
from eventlens.operators.approx import frequent_items
from eventlens.operators.transforms import tokenize_lines, word_counts
from eventlens.operators.windows import window_aggregate
from eventlens.session import new_work_dir
from eventlens.sinks.tables import write_and_read
from eventlens.sources.tables import read_table

ARRIVAL_WINDOW_MS = 5_000


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenized_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token: ``line_id, position, word``."""
    return tokenize_lines(text_lines(spark, root).select("line_id", "line"))


def word_count_total(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    words = tokenize_lines(text_lines(spark, root).select("line"), keep=(), position=None)
    return word_counts(words)


def word_count_per_arrival_window(lines: DataFrame, window_ms: int = ARRIVAL_WINDOW_MS) -> DataFrame:
    """Word occurrences per window of the lines' arrival time."""
    words = tokenize_lines(lines.select("line", "arrival_ms"), keep=("arrival_ms",), position=None)
    agg = window_aggregate(words, ["word"], "arrival_ms", window_ms,
                           [F.count(F.lit(1)).alias("count")])
    return agg.select("word", "window_start_ms", "window_end_ms", "count")


def text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5 s arrival window over all text lines."""
    return word_count_per_arrival_window(text_lines(spark, root))


def frequent_words(spark: SparkSession, root: str, min_share: float = 0.00075) -> DataFrame:
    """Words making up at least ``min_share`` of all tokens, with counts."""
    words = tokenize_lines(text_lines(spark, root).select("line"), keep=(), position=None)
    return frequent_items(words, "word", min_share)



def trending_words(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """Per hour of arrival, the ``most`` words whose count grew most over the hour
    before; ties go to the word that sorts first."""
    words = tokenize_lines(text_lines(spark, root).select("line", "arrival_ms"), keep=("arrival_ms",), position=None)
    counts = words.groupBy(floor_to("arrival_ms", HOUR_MS).alias("hour_start_ms"), "word").agg(F.count(F.lit(1)).alias("count"))
    # Each count stands in its own hour and, as the previous one, in the next.
    both = F.explode(F.array(
        F.struct(F.col("hour_start_ms").alias("hour"), F.col("count").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct((F.col("hour_start_ms") + HOUR_MS).alias("hour"), F.lit(0).cast("long").alias("now"), F.col("count").alias("before"))))
    grown = (counts.select("word", both.alias("c")).groupBy(F.col("c.hour").alias("hour_start_ms"), "word")
             .agg(F.sum("c.now").alias("count"), F.sum("c.before").alias("previous_count")).where("count > previous_count"))
    rank = F.row_number().over(Window.partitionBy("hour_start_ms").orderBy(F.desc(F.col("count") - F.col("previous_count")), "word"))
    return (grown.withColumn("rank", rank).where(F.col("rank") <= most)
            .select("hour_start_ms", "rank", "word", "count", "previous_count"))


def word_pairs(spark: SparkSession, root: str, least: int = 10, work_dir: str | None = None) -> DataFrame:
    """Neighbouring words of a line that meet at least ``least`` times, with their lift: how many
    times more often than if all words were shuffled.

    One pass counts words and pairs together, a word being a pair without a second. Rare
    pairs are dropped before the counts are stored, so what follows reads little more than
    the vocabulary.
    """
    words = text_lines(spark, root).select(tokens("line").alias("w"))
    # Each word stands once alone and once with the word after it, if there is one.
    alone = F.transform("w", lambda word: F.struct(word.alias("first_word"), F.lit(None).cast("string").alias("second_word")))
    following = F.transform(F.slice("w", F.lit(2), F.greatest(F.size("w") - 1, F.lit(0))),
                            lambda word, i: F.struct(F.get("w", i).alias("first_word"), word.alias("second_word")))
    counts = (words.select(F.inline(F.concat(alone, following))).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("second_word").isNull() | (F.col("count") >= least)))
    stored = write_and_read(counts, work_dir or new_work_dir(spark, "word-pairs"))
    single = stored.where("second_word IS NULL")
    total = single.agg(F.sum("count").cast("double")).first()[0]
    of = lambda word: single.where(F.col("count") >= least).select(F.col("first_word").alias(word), F.col("count").cast("double").alias(f"_{word}"))
    pairs = stored.where("second_word IS NOT NULL").join(of("first_word"), "first_word").join(of("second_word"), "second_word")
    lift = F.col("count") * F.lit(total) / (F.col("_first_word") * F.col("_second_word"))
    return pairs.select("first_word", "second_word", "count", lift.alias("lift"))
