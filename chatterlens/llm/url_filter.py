"""Allow and block lists for page addresses, in DataFrame operations only.

A blocked Bloom filter of the listed (host, path) rules drops the addresses
that fit no rule; a hash join on the exact rule then removes false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per listed rule and bits set for each; the filter never holds more than
# MAX_BLOCKS 64-bit blocks (32 MB), beyond which only its hit rate suffers.
BITS_PER_RULE = 16
BITS_SET = 5
MAX_BLOCKS = 1 << 22
DEFAULT_VERDICT = "allow"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` as they stand in the address.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, in
    lower case; the path runs on to ``?``, ``#`` or the end. Without ``://``,
    and where the address is null, both are empty.
    """
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    return (pages.withColumn("host", ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("rule_host", "rule_path"), F.lit(blocks)).cast("int")


def _mask() -> Column:
    """The bits of a rule inside its block."""
    mixed = F.xxhash64("rule_path", "rule_host")
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_SET):
        bit = F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter's 64-bit ``words`` in block order."""
    used = rules.groupBy(_block(blocks).alias("block")).agg(F.bit_or(_mask()).alias("word"))
    every = rules.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    return (every.join(used, "block", "left")
            .agg(F.array_sort(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))
            .select(F.col("w.word").alias("words")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains where the page's path starts with the
    rule's; the longest rule wins, and of rules listed twice a ``block`` wins.
    Pages that no rule fits have a null ``rule`` and are allowed. Existing columns of
    these names are replaced, others kept, and repeated pages judged alike. An empty table gives no rows.
    """
    rules = (rules.where("host is not null and path is not null")
             .groupBy(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("listed")))
    listed = rules.agg(F.count(F.lit(1)), F.collect_set(F.length("rule_path")),
                       F.max(F.size(F.split("rule_host", r"\.")))).first()
    pages = with_host_and_path(pages.drop("host", "path", "rule", "verdict"), url)
    count, lengths, labels = listed
    if not count:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(DEFAULT_VERDICT)})
    blocks = min(MAX_BLOCKS, max(1, count * BITS_PER_RULE // 64))
    words = bloom_filter(rules, blocks).scalar()

    # The last labels of the host, and the path's beginnings of listed lengths.
    parts = F.slice(F.reverse(F.split("host", r"\.")), 1, labels)
    tails = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda n: F.array_join(F.reverse(F.slice(parts, 1, n)), "."))
    heads = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)]),
                     lambda p: p.isNotNull())
    possible = (pages.select("host", "path").distinct()
                .withColumn("rule_host", F.explode(tails)).withColumn("rule_path", F.explode(heads))
                .where(F.get(words, _block(blocks)).bitwiseAND(_mask()) == _mask()))
    size = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    judged = (possible.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path")
              .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "listed"), size).alias("best"))
              .select("host", "path", "best.rule", F.col("best.listed").alias("verdict")))
    return pages.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)))
