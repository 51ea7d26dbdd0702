"""Segments of users who buy alike, by how often and for how much."""

from __future__ import annotations

import argparse

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.transaction_table import stored_transactions
from tidewater.session import build_session, materialize, scratch_path


def user_behaviour(transactions: DataFrame) -> DataFrame:
    """``user_id, transaction_count, total_amount`` and their logarithms, by which users are
    compared; a negative total counts as 0 there."""
    users = transactions.groupBy("user_id").agg(F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount"))
    return users.withColumn("log_count", F.log("transaction_count")) \
        .withColumn("log_amount", F.log1p(F.greatest(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0))))


def assign_segments(model: PipelineModel, users: DataFrame) -> DataFrame:
    """``user_id, transaction_count, total_amount, segment`` (from 1) for the users that
    :func:`user_behaviour` returns, by a fitted model."""
    return model.transform(users).select("user_id", "transaction_count", "total_amount", (F.col("prediction") + 1).alias("segment"))


def user_segments_job(spark: SparkSession, source: str, model_path: str, segments: int = 4, seed: int = 1) -> DataFrame:
    """Fit segments to the users of a transaction table, save them to ``model_path``,
    replacing earlier ones, and return each user's.

    k-means over the two logarithms, each scaled to mean 0 and deviation 1. A table
    without users has no segments and saves none.
    """
    users = materialize(user_behaviour(spark.read.parquet(source)))
    if users.isEmpty():
        return users.select("user_id", "transaction_count", "total_amount", F.lit(0).alias("segment"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["log_count", "log_amount"], outputCol="behaviour"),
        StandardScaler(inputCol="behaviour", outputCol="features", withMean=True, withStd=True),
        KMeans(k=segments, seed=seed, maxIter=200, tol=1e-7, initSteps=5),
    ]).fit(users)
    model.write().overwrite().save(model_path)
    return assign_segments(model, users)


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segments of all users with recorded transactions."""
    return user_segments_job(spark, stored_transactions(spark, tables_dir), scratch_path(spark, "user-segments"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Group users into segments of similar buying behaviour.")
    parser.add_argument("transactions", help="Parquet folder of the transaction table")
    parser.add_argument("model", help="folder for the fitted segments (replaced)")
    parser.add_argument("destination", help="Parquet folder for the users' segments (replaced)")
    parser.add_argument("--saved", action="store_true", help="assign users to the segments saved earlier")
    args = parser.parse_args(argv)
    spark = build_session("user-segments")
    if args.saved:
        users = assign_segments(PipelineModel.load(args.model), user_behaviour(spark.read.parquet(args.transactions)))
    else:
        users = user_segments_job(spark, args.transactions, args.model)
    users.write.mode("overwrite").parquet(args.destination)
    spark.stop()


if __name__ == "__main__":
    main()
