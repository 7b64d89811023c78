"""Text rules: hashtags, word-cloud pieces, sentences, words and search tokens.

All are built-in Spark expressions (regular expressions, ``split``,
higher-order array functions), so they run inside the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashtags: after lower-casing, these characters are deleted and line feeds
# become spaces; the text is then split on the space character only.
HASHTAG_DELETED = ",.!?:;"

# Word-cloud pieces: a hashtag splits on runs of space and these characters.
CLOUD_SEPARATORS = r"""[ '()*":;\[\]|{},.!?-]+"""

# Sentences are maximal runs without . ! ? plus the marks that end them.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
SENTENCE_TRIM = " \t\r\n"
# Sentiment words: runs of ASCII letters after lower-casing.
WORD_PATTERN = r"[a-z]+"
# Words that flip the sign of the word after them.
NEGATIONS = ["not", "no", "never"]

# Archive search tokens: maximal runs of Unicode letters and digits.
SEARCH_TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Tokens of ranked search: runs of Unicode letters and decimal digits.
RANKING_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# Unicode white space, trimmed from both ends of tracked keywords.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def hashtags(content: Column) -> Column:
    """The hashtag tokens of a text, in order, repeats kept.

    Lower-case (full Unicode), delete , . ! ? : ;, turn line feeds into
    spaces, split on ' ' and keep tokens starting with '#'. Tabs and CR do not
    separate, so '#a,#b' is '#a#b' and '#a\\r\\n#b' gives '#a\\r' and '#b'.
    """
    normal = F.translate(F.lower(content), "\n" + HASHTAG_DELETED, " ")
    return F.filter(F.split(normal, " "), lambda t: t.startswith("#"))


def cloud_pieces(tag: Column) -> Column:
    """A stored hashtag split into lower-cased word-cloud pieces of two or more
    code points (stop words are removed by a join, see ``drop_stop_terms``)."""
    pieces = F.transform(F.split(tag, CLOUD_SEPARATORS), lambda p: F.lower(p))
    return F.filter(pieces, lambda p: F.length(p) > 1)


def sentences(content: Column) -> Column:
    """Sentences of a text: pattern matches trimmed of space, tab, CR, LF;
    empty ones dropped."""
    found = F.regexp_extract_all(content, F.lit(SENTENCE_PATTERN), 0)
    trimmed = F.transform(found, lambda s: F.trim(s, F.lit(SENTENCE_TRIM)))
    return F.filter(trimmed, lambda s: s != "")


def longest(items: Column) -> Column:
    """The first longest string of an array (code points); NULL when empty."""
    return F.aggregate(
        items, F.lit(None).cast("string"),
        lambda best, s: F.when(best.isNull() | (F.length(s) > F.length(best)), s)
        .otherwise(best))


def words(sentence: Column) -> Column:
    """Sentiment words: ``[a-z]+`` runs of the lower-cased sentence."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD_PATTERN), 0)


def negated(ws: Column, i: Column) -> Column:
    """True when word ``i`` of ``ws`` directly follows a negation."""
    return F.coalesce(F.get(ws, i - 1).isin(*NEGATIONS), F.lit(False))


def class_of_sum(total: Column) -> Column:
    """Sentiment class of a summed weight: <= -3 hostile (0), -2..-1 negative
    (1), 0 neutral (2), 1..2 positive (3), >= 3 very positive (4)."""
    return (F.when(total <= -3, 0).when(total <= -1, 1).when(total == 0, 2)
            .when(total <= 2, 3).otherwise(4)).cast("int")


def search_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    found = F.regexp_extract_all(text, F.lit(SEARCH_TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def ranking_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters and decimal digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(RANKING_TOKEN_PATTERN), 0)


def trim_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, OUTER_SPACE, "")


def minute_window(ts: Column) -> Column:
    """The 60 s tumbling window [s, s + 60 s) of a timestamp, s a whole minute."""
    return F.window(ts, "60 seconds")
