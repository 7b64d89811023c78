"""Sentence splitting, lexicon scoring and per-minute sentiment class counts.

The default scorer is a word-weight lexicon: the words of a sentence are
summed, a word right after ``not``, ``no`` or ``never`` counts negated, and
the sum maps to one of five classes (0 hostile .. 4 very positive). A tweet
takes the class of its first longest sentence; a tweet without a sentence is
neutral. Wherever a lexicon is taken, a model of your own can be passed instead
(``own_scorer``); ``chatterlens.operators.model`` trains one with Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions import lookup
from chatterlens.functions.text import class_of_sum, longest, minute_window, negated, sentences, words
from chatterlens.schemas import SENTIMENT_CLASSES
from chatterlens.session import checkpoint_root

POSITION = ["feed_partition", "feed_offset"]
NEUTRAL = 2

# A function that loads a model; the model gives the class (0 to 4) of every sentence of a series.
ModelLoader = Callable[[], Callable[[pd.Series], pd.Series]]


def lexicon_constant(lexicon: DataFrame) -> Column:
    """The lexicon as one constant that ``lookup.find`` searches."""
    return lookup.keyed_constant(lexicon.groupBy("word").agg(F.max("weight").alias("weight")), "word", "weight")


def sentence_sum(ws: Column, lex: Column) -> Column:
    """Summed lexicon weight of a sentence's words ``ws``, negations applied.

    ``ws`` must be a column reference (see ``with_words``): inside the lambda
    the previous word is looked up in it, and an expression there would be
    re-evaluated for every word.
    """
    weights = F.transform(ws, lambda w, i: F.coalesce(lookup.find(lex, w), F.lit(0))
                          * F.when(negated(ws, i), -1).otherwise(1))
    return F.aggregate(weights, F.lit(0), lambda acc, x: acc + x)


def with_words(df: DataFrame, sentence_col: str, name: str = "_w") -> DataFrame:
    """Add the sentiment words of ``sentence_col`` as column ``name``."""
    return df.withColumn(name, words(F.col(sentence_col)))


def with_sum(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``_sum``, the lexicon weight of the words ``_w``.

    The constant is a column here, since lambdas take no subqueries; it is
    dropped again before any shuffle.
    """
    lexed = df.withColumn("_lex", lexicon_constant(lexicon))
    return lexed.withColumn("_sum", sentence_sum(F.col("_w"), F.col("_lex"))).drop("_lex")


def split_sentences(tweets: DataFrame) -> DataFrame:
    """One row per sentence: position, 0-based ``pos``, ``sentence``, ``length``."""
    return (tweets.select(*POSITION, F.posexplode(sentences(F.col("content"))).alias("pos", "sentence"))
            .withColumn("length", F.length("sentence").cast("int")))


def own_scorer(load: ModelLoader) -> Callable[[Column], Column]:
    """The class of a sentence column by a model of your own; a null sentence is neutral.

    ``load`` runs on the executors, once per task, and the model gets whole Arrow batches of
    sentences. An importable function under ``functools.cache`` loads once per Python worker.
    A class other than 0 to 4 ends the job with an error.
    """
    def classes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()
        for batch in batches:
            known = batch.notna().to_numpy()
            found = np.full(len(batch), NEUTRAL)
            if known.any():
                given = np.asarray(model(batch[known].reset_index(drop=True)))
                if len(given) != known.sum() or not np.isin(given, range(len(SENTIMENT_CLASSES))).all():
                    raise ValueError(f"a sentence model must give each sentence a class from 0 to {len(SENTIMENT_CLASSES) - 1}")
                found[known] = given
            yield pd.Series(found)

    return F.pandas_udf(classes, "int")


def score_sentences(tweets: DataFrame, scorer: DataFrame | ModelLoader) -> DataFrame:
    """One row per sentence with its ``class`` by a lexicon or a model of your own."""
    sents = split_sentences(tweets).select(*POSITION, "pos", "sentence")
    if not isinstance(scorer, DataFrame):
        return sents.withColumn("class", own_scorer(scorer)(F.col("sentence")))
    sents = with_sum(with_words(sents, "sentence"), scorer)
    return sents.withColumn("class", class_of_sum(F.col("_sum"))).drop("_w", "_sum")


def with_sentiment(tweets: DataFrame, scorer: DataFrame | ModelLoader) -> DataFrame:
    """Add ``score``, the class of each tweet's first longest sentence, by a lexicon or a model of your own.

    Only the chosen sentence is scored, and the work stays a per-row
    projection: no join and no shuffle. With a lexicon it needs no Python.
    """
    chosen = tweets.withColumn("_s", longest(sentences(F.col("content"))))
    if not isinstance(scorer, DataFrame):
        return chosen.withColumn("score", own_scorer(scorer)(F.col("_s"))).drop("_s")
    chosen = with_sum(with_words(chosen, "_s"), scorer)
    score = F.when(F.col("_s").isNull(), F.lit(NEUTRAL)).otherwise(class_of_sum(F.col("_sum")))
    return chosen.withColumn("score", score.cast("int")).drop("_s", "_w", "_sum")


def tweet_sentiment(tweets: DataFrame, lexicon: DataFrame | ModelLoader) -> DataFrame:
    """``feed_partition, feed_offset, id, date, score`` per tweet."""
    return with_sentiment(tweets, lexicon).select(*POSITION, "id", "date", "score")


def class_totals() -> list[Column]:
    """Aggregates that count the rows of each class in a column of its name."""
    return [F.count_if(F.col("score") == k).alias(name) for k, name in enumerate(SENTIMENT_CLASSES)]


def class_counts(scored: DataFrame, time_col: str = "date", *more: Column) -> DataFrame:
    """Tweets per class per minute window (window end), one column per class;
    only windows holding a tweet. ``more`` are further aggregates."""
    return scored.groupBy(minute_window(F.col(time_col)).end.alias("date")).agg(*class_totals(), *more)


def minute_spine(dates: DataFrame, col: str = "date", present: Column | None = None) -> DataFrame:
    """Every whole minute from the earliest to the latest ``col``, inclusive,
    counting only rows where ``present`` holds (all rows by default).

    The range comes from a one-row aggregate; the spine grows with the time
    span (1,440 rows a day), not with the data. Days are listed first and dealt
    to tasks, which list the minutes of one day at a time.
    """
    ts = F.col(col) if present is None else F.when(present, F.col(col))
    bounds = dates.agg(F.date_trunc("minute", F.min(ts)).alias("lo"), F.max(ts).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("_day")).repartition("_day")
    day = F.col("_day").cast("timestamp")
    return days.select(F.explode(F.sequence(
        F.greatest("lo", day), F.least("hi", day + F.expr("INTERVAL 1439 MINUTES")), F.expr("INTERVAL 1 MINUTE"))).alias(col))


def fill_minutes(counts: DataFrame) -> DataFrame:
    """Class counts with every minute between the first and the last present,
    minutes without a row all zeros."""
    # The counts are checkpointed: the spine's bounds and the result both read
    # them, and the tweets behind them are read and scored once.
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    total = sum((F.col(c) for c in SENTIMENT_CLASSES), F.lit(0))
    spine = minute_spine(counts, present=total > 0)
    filled = spine.join(counts, "date", "left")
    return filled.select("date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in SENTIMENT_CLASSES])


def sentiment_counts(tweets: DataFrame, lexicon: DataFrame | ModelLoader, *, time_col: str = "date",
                     fill: bool = True) -> DataFrame:
    """Per-minute class counts of tweets; with ``fill``, empty minutes as zeros."""
    counts = class_counts(with_sentiment(tweets, lexicon), time_col)
    return fill_minutes(counts) if fill else counts


def backfill(stored: DataFrame, tweets: DataFrame, lexicon: DataFrame | ModelLoader) -> DataFrame:
    """Stored minute counts with the missing minutes counted again from ``tweets``.

    ``stored`` has one row per minute, empty ones included, so a minute without
    a row was missed. Stored rows stay as they are. ``recounted`` marks the
    others; those of an earlier repair keep their mark. Only tweets of missed
    minutes are scored.
    """
    known = F.col("recounted") if "recounted" in stored.columns else F.lit(False)
    missed = minute_spine(stored).join(stored.select("date"), "date", "left_anti")
    dated = tweets.select("content", F.col("date").alias("_date"), minute_window(F.col("date")).end.alias("date"))
    lost = dated.join(missed, "date", "left_semi").select("content", F.col("_date").alias("date"))
    counts = class_counts(with_sentiment(lost, lexicon))
    repaired = missed.join(counts, "date", "left").select(
        "date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SENTIMENT_CLASSES],
        F.lit(True).alias("recounted"))
    return stored.select("date", *SENTIMENT_CLASSES, known.alias("recounted")).unionByName(repaired)


def tweet_volume(tweets: DataFrame, time_col: str = "date") -> DataFrame:
    """Tweets per minute window (window end), windows holding a tweet."""
    return (tweets.groupBy(minute_window(F.col(time_col)).end.alias("date"))
            .agg(F.count(F.lit(1)).alias("tweets")))


def late_arrivals(tweets: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Per arrival minute window: tweets, those arriving more than
    ``late_seconds`` after their date, those arriving before it, and the
    greatest lateness in seconds. Sizes the streaming watermark."""
    lateness = F.unix_micros("arrival_ts") - F.unix_micros("date")
    return (tweets.groupBy(minute_window(F.col("arrival_ts")).end.alias("date"))
            .agg(F.count(F.lit(1)).alias("tweets"),
                 F.count_if(lateness > late_seconds * 1_000_000).alias("late"),
                 F.count_if(lateness < 0).alias("early"),
                 (F.max(lateness) / 1_000_000).cast("double").alias("max_lateness_s")))


def assign_windows(tweets: DataFrame) -> DataFrame:
    """Each tweet with the bounds of its minute window."""
    w = minute_window(F.col("date"))
    return tweets.select(*POSITION, "date", w.start.alias("window_start"), w.end.alias("window_end"))


# Chart order of the stacked classes; very positive is not charted.
STACK_CLASSES = ["hostile", "negative", "neutral", "positive"]


def sentiment_stack(rows: DataFrame) -> DataFrame:
    """Diverging stack of each minute: for counts h, n, u, p, hostile is
    [-h, 0], negative [-h-n, -h], neutral [0, u], positive [u, u+p]; a zero
    count sits at the top of the non-negative stack so far.

    A per-row projection and explode: no window and no shuffle.
    """
    h, n, u, p = (F.col(c).cast("double") for c in STACK_CLASSES)
    zero = F.lit(0.0)
    parts = [
        ("hostile", F.when(h == 0, zero).otherwise(-h), zero),
        ("negative", F.when(n == 0, zero).otherwise(-h - n), F.when(n == 0, zero).otherwise(-h)),
        ("neutral", zero, u),
        ("positive", u, u + p),
    ]
    arr = F.array(*[F.struct(F.lit(name).alias("class"), y0.alias("y0"), y1.alias("y1"))
                    for name, y0, y1 in parts])
    return rows.select("date", F.explode(arr).alias("_p")).select(
        "date", "_p.class", F.col("_p.y0").cast("double").alias("y0"),
        F.col("_p.y1").cast("double").alias("y1"))


def stack_extent(stack: DataFrame) -> DataFrame:
    """One row: the lowest ``y0`` and highest ``y1`` of a stack."""
    return stack.agg(F.min("y0").cast("double").alias("low"), F.max("y1").cast("double").alias("high"))


def with_extent(stack: DataFrame) -> DataFrame:
    """Add the stack's ``low`` and ``high`` to every row; both come from one
    one-row aggregate passed as a scalar subquery."""
    extent = stack.agg(F.struct(F.min("y0").cast("double").alias("low"),
                                F.max("y1").cast("double").alias("high"))).scalar()
    return stack.withColumn("_extent", extent).select(
        *stack.columns, F.col("_extent.low").alias("low"), F.col("_extent.high").alias("high"))
