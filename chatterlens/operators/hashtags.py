"""Hashtag occurrences, per-minute counts, trending tags and the word cloud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.text import cloud_pieces, hashtags, minute_window
from chatterlens.operators.ranking import global_rank
from chatterlens.operators.sentiment import class_totals
from chatterlens.session import checkpoint_root

POSITION = ["feed_partition", "feed_offset"]


def extract_hashtags(tweets: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: position, 0-based ``pos``, ``hashtag``."""
    return tweets.select(*POSITION, F.posexplode(hashtags(F.col("content"))).alias("pos", "hashtag"))


def hashtag_counts(tweets: DataFrame, time_col: str = "date", *more: Column) -> DataFrame:
    """Uses per (hashtag, minute window end). ``time_col`` picks event time
    (``date``) or arrival time (``arrival_ts``); ``more`` are further aggregates
    over the tweets' other columns.

    The count is combined map-side before the shuffle on (hashtag, date), so
    a dominant tag costs one partial row per task and window.
    """
    uses = tweets.withColumn("date", minute_window(F.col(time_col)).end)
    uses = uses.withColumn("hashtag", F.explode(hashtags(F.col("content"))))
    return uses.groupBy("hashtag", "date").agg(F.count(F.lit(1)).alias("counts"), *more)


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each minute: counts descending, then tag.

    The rank filter becomes a per-task top-k before the shuffle on ``date``
    (window group limit), so each minute ships at most k rows per task.
    """
    w = Window.partitionBy("date").orderBy(F.desc("counts"), F.asc("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "hashtag", "counts"))


def streamgraph(counts: DataFrame) -> DataFrame:
    """Each tag's ``share`` of all tag uses in its minute, for a streamgraph.

    Minutes are summed before they are joined back, so a busy minute is not
    gathered in one task.
    """
    totals = counts.groupBy("date").agg(F.sum("counts").alias("_total"))
    return counts.join(totals, "date").select(
        "hashtag", "date", "counts", F.try_divide("counts", "_total").alias("share"))


def rising(counts: DataFrame, since: Column, k: int = 10) -> DataFrame:
    """The ``k`` tags of each clock hour that gained most uses over the hour before.

    ``counts`` holds one row per tag and minute window, labelled by its end, so
    a row dated 10:00 belongs to the hour from 9:00. ``since`` is the first date
    of all: its hour has none before it to compare with and is left out. Every
    row counts for its own hour and, as ``previous``, for the next, so one
    aggregation compares neighbouring hours without a join.
    """
    hour = F.date_trunc("hour", F.col("date") - F.expr("INTERVAL 1 MICROSECOND"))
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct(hour.alias("hour"), F.col("counts").alias("uses"), none.alias("previous")),
                   F.struct((hour + F.expr("INTERVAL 1 HOUR")).alias("hour"), none.alias("uses"),
                            F.col("counts").alias("previous")))
    hours = (counts.select("hashtag", F.inline(both)).groupBy("hour", "hashtag")
             .agg(F.sum("uses").alias("uses"), F.sum("previous").alias("previous"))
             .withColumn("gain", F.col("uses") - F.col("previous")))
    w = Window.partitionBy("hour").orderBy(F.desc("gain"), F.asc("hashtag"))
    return (hours.where((F.col("gain") > 0) & (F.col("hour") >= since))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("int").alias("rank"), "hashtag", "uses", "previous", "gain"))


def mood(scored: DataFrame) -> DataFrame:
    """Per hashtag the tweets that use it and how many fall in each sentiment class.

    A tweet counts once for each of its distinct tags; ``scored`` is the result
    of ``with_sentiment``.
    """
    used = scored.select("score", F.explode(F.array_distinct(hashtags(F.col("content")))).alias("hashtag"))
    return used.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tweets"), *class_totals())


def keyword_tags(found: DataFrame) -> DataFrame:
    """How often each tag stands beside each keyword, and how much more often than elsewhere.

    ``found`` has one row per tweet with its distinct ``keywords`` and ``tags``.
    ``share`` is the part of a keyword's tweets that use the tag, ``lift`` that
    share over the tag's share of all tweets. Every tweet also counts for "any
    keyword" and "any tag" (null), so one pass gives the pairs and all totals.
    """
    any_one = F.array(F.lit(None).cast("string"))
    counts = (found.select("tags", F.explode(F.concat("keywords", any_one)).alias("keyword"))
              .select("keyword", F.explode(F.concat("tags", any_one)).alias("hashtag"))
              .groupBy("keyword", "hashtag").agg(F.count(F.lit(1)).alias("tweets")))
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()  # read four times below
    no_keyword, no_tag = F.col("keyword").isNull(), F.col("hashtag").isNull()
    by_keyword = counts.where(~no_keyword & no_tag).select("keyword", F.col("tweets").alias("_keyword"))
    by_tag = counts.where(no_keyword & ~no_tag).select("hashtag", F.col("tweets").alias("_tag"))
    total = counts.where(no_keyword & no_tag).select("tweets").scalar()
    share = F.col("tweets") / F.col("_keyword")
    return (counts.where(~no_keyword & ~no_tag).join(by_keyword, "keyword").join(by_tag, "hashtag")
            .select("keyword", "hashtag", "tweets", share.alias("share"),
                    (share / (F.col("_tag") / total)).alias("lift")))


def stop_fragments(stop_words: DataFrame) -> DataFrame:
    """Every substring of two or more code points of every stop word as stored.

    A word-cloud piece is a stop word when it occurs inside one; joining on
    these fragments makes that substring test an equi-join.
    """
    w = F.col("word")
    n = F.length(w)
    frags = F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(F.lit(1), n - i + 1), lambda m: F.substring(w, i, m))))
    return (stop_words.filter(n >= 2)
            .select(F.explode(frags).alias("term"))
            .filter(F.length("term") >= 2).distinct())


def cloud_terms(store: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``hashtag, term`` per word-cloud term of each stored hashtag row.

    Pieces come from ``cloud_pieces``; a piece inside any stop word is
    dropped by an anti-join with ``stop_fragments`` (small, so adaptive
    execution broadcasts it; a large list falls back to a shuffle join).
    """
    terms = store.select("hashtag", F.explode(cloud_pieces(F.col("hashtag"))).alias("term"))
    return terms.join(stop_fragments(stop_words), "term", "left_anti").select("hashtag", "term")


def word_frequencies(terms: DataFrame) -> DataFrame:
    """Occurrences ``n`` per distinct term."""
    return terms.groupBy(F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def font_sizes(freq: DataFrame) -> DataFrame:
    """Add ``size = 10 + 90 * n / max n`` and ``font_px = floor(size)``.

    ``max n`` is a one-row aggregate passed as a scalar subquery, not an
    unpartitioned window.
    """
    top = freq.agg(F.max("n")).scalar()
    size = F.lit(10.0) + F.lit(90.0) * F.col("n") / top
    return (freq.withColumn("size", size.cast("double"))
            .withColumn("font_px", F.floor("size").cast("int")))


def word_weights(freq: DataFrame) -> DataFrame:
    """Font sizes and a ``rank`` over all terms: n descending, then word."""
    sized = font_sizes(freq)
    return global_rank(sized, [F.desc("n"), F.asc("word")], "rank").select(
        "word", "n", "size", "font_px", "rank")
