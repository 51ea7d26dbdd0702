"""Binary text classifier: tokens, stop words, hashed term counts and
logistic regression, as an MLlib pipeline.

Features: the text lower-cased and split at every single white-space
character (punctuation kept), English stop words removed ignoring case, raw
term counts in 1,000 hashed buckets (MurmurHash3, no inverse document
weighting). Model: logistic regression with an intercept, standardised
features, L2 penalty 0.01 and at most 10 iterations; class 1 is predicted
when its probability exceeds 0.5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path

NUM_FEATURES = 1000
MAX_ITER = 10
REG_PARAM = 0.01

def with_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Null text becomes the empty string, which the tokenizer accepts."""
    return df.withColumn(text, F.coalesce(F.col(text), F.lit("")))


def tokenizer(text: str = "text", out: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=text, outputCol=out)


def stop_word_remover(tokens: str = "tokens", out: str = "filtered") -> StopWordsRemover:
    """English stop words (the 181-word default list), ignoring case."""
    return StopWordsRemover(inputCol=tokens, outputCol=out, caseSensitive=False,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"))


def term_hasher(tokens: str = "filtered", out: str = "features",
                num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features)


def text_pipeline(text: str = "text", label: str = "label", num_features: int = NUM_FEATURES,
                  max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> Pipeline:
    """Tokenizer -> stop words -> hashed term counts -> logistic regression."""
    return Pipeline(stages=[
        tokenizer(text, "tokens"),
        stop_word_remover("tokens", "filtered"),
        term_hasher("filtered", "features", num_features),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                           regParam=reg_param),
    ])


def tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the tokenizer's output column."""
    return tokenizer(text, out).transform(with_text(df, text))


def filtered_tokens(df: DataFrame, text: str = "text", out: str = "filtered") -> DataFrame:
    """Add the tokens without stop words."""
    return stop_word_remover("_tokens", out).transform(tokens(df, text, "_tokens")).drop("_tokens")


def term_counts(df: DataFrame, id_col: str = "id", text: str = "text",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (id, bucket) with at least one filtered token:
    ``id, bucket, term_count``. Only the non-zero buckets of each sparse
    vector are produced."""
    hashed = term_hasher("filtered", "_features", num_features).transform(
        filtered_tokens(df.select(id_col, text), text, "filtered"))
    layout = F.unwrap_udt("_features")
    pairs = hashed.select(id_col, F.explode(F.arrays_zip(layout["indices"].alias("bucket"),
                                                         layout["values"].alias("count")))
                          .alias("_p"))
    return pairs.select(id_col, F.col("_p.bucket").cast("int").alias("bucket"),
                        F.col("_p.count").cast("bigint").alias("term_count"))


def fit(train: DataFrame, text: str = "text", label: str = "label", **params) -> PipelineModel:
    """Train the pipeline (an action: runs the optimiser's passes)."""
    return stored(text_pipeline(text, label, **params).fit(with_text(train, text)), train.sparkSession)


def stored(model, spark: SparkSession):
    """A fitted model, written to the checkpoint folder and read back.

    A newly fitted one holds a summary of its training and with it the session,
    which cannot be sent to executors once anything in it was observed
    (``DataFrame.observe``); scoring would then fail. A stored model has no summary.
    """
    path = scratch_path(spark, "fitted-model")
    model.write().save(path)
    return type(model).load(path)


def score_texts(model: PipelineModel, df: DataFrame, keep: tuple[str, ...], text: str = "text") -> DataFrame:
    """``*keep, prediction, probability`` with probability = P(class 1)."""
    return model.transform(with_text(df, text)).select(
        *keep, "prediction", vector_to_array("probability")[1].alias("probability"))


def score(model: PipelineModel, df: DataFrame, id_col: str = "id", text: str = "text",
          label: str = "label") -> DataFrame:
    """``id, label, prediction, probability`` of labelled texts."""
    return score_texts(model, df, (id_col, label), text)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows, accuracy`` (share of rows predicted right)."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
