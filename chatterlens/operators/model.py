"""A trained sentence-level sentiment model as an alternative scorer.

The lexicon rule only knows its listed words. The model learns word and
word-pair weights from sentences: a Spark ML pipeline (letter-run tokens,
bigrams, term counts, multinomial logistic regression), trained and
applied as distributed Spark jobs. With no hand-labelled tweets, the
training labels come from the lexicon rule itself (distant supervision);
pass any labelled sentences instead to learn other labels.

A tweet takes the model's class of its first longest sentence, as with the
lexicon rule; a tweet without a sentence is neutral.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.text import longest, sentences
from chatterlens.operators.sentiment import NEUTRAL, POSITION, score_sentences

# About as many labelled sentences are learned from at most. All their terms are kept.
TRAINING_SENTENCES = 200_000


def sentence_pipeline(max_iter: int = 100, reg: float = 3e-3, l1: float = 1.0) -> Pipeline:
    """Tokens are ``[a-z]+`` runs of the lower-cased sentence; features are
    counts of the tokens and token pairs that the training sentences hold (so
    "not good" differs from "good"); a small set makes a small model. The
    L1 penalty keeps the few informative terms; without it the model fits
    every rare token of the training sentences."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="_tokens", pattern="[a-z]+", gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="_tokens", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _pairs) AS _terms FROM __THIS__"),
        CountVectorizer(inputCol="_terms", outputCol="features", vocabSize=(1 << 31) - 1),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg, elasticNetParam=l1),
    ])


def lexicon_labelled_sentences(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``feed_partition, feed_offset, pos, sentence, label`` with the lexicon class as label."""
    return score_sentences(tweets, lexicon).withColumn("label", F.col("class").cast("double")).drop("class")


def split_by_record(sentences_df: DataFrame, holdout_pct: int = 20):
    """Train and held-out sets, split by a hash of the record's feed position
    so that all sentences of one tweet land on the same side."""
    bucket = F.pmod(F.xxhash64(*POSITION), F.lit(100))
    return sentences_df.filter(bucket >= holdout_pct), sentences_df.filter(bucket < holdout_pct)


def train(labelled: DataFrame, sentences: int = TRAINING_SENTENCES, **kw) -> PipelineModel:
    """Learn from ``sentence, label``; of more than ``sentences`` rows an even sample of about that size."""
    rows = labelled.select("sentence", "label")
    count = rows.count()
    return sentence_pipeline(**kw).fit(rows.sample(sentences / count, seed=7) if count > sentences else rows)


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of sentences whose predicted class equals the label."""
    pred = model.transform(labelled.select("sentence", "label"))
    row = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row.acc) if row.acc is not None else float("nan")


def model_tweet_sentiment(tweets: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the model's class of each tweet's first longest sentence.

    One pass scores all tweets: those without a sentence go through the model
    with an empty one and are neutral whatever it says.
    """
    chosen = tweets.withColumn("_s", longest(sentences(F.col("content"))))
    scored = model.transform(chosen.withColumn("sentence", F.coalesce("_s", F.lit(""))))
    score = F.when(F.col("_s").isNull(), F.lit(NEUTRAL)).otherwise(F.col("prediction"))
    return scored.select(*tweets.columns, score.cast("int").alias("score"))
