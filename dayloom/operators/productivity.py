"""Productivity scores: learn an activity's score from its name and category.

Scored report rows (productivity -2..2) train a multinomial logistic
regression in Spark ML.  Features are the one-hot category and hashed word
tokens of the activity name, so unseen activities of a known category still
score well.  Whole activity names are held out, so the held-out rows show how well
names never seen in training are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.session import materialize

# Scores run from -2 (very distracting) to 2 (very productive); labels are score + 2.
SCORE_OFFSET = 2
HELD_OUT_PERCENT = 20


def scored_rows(rows: DataFrame) -> DataFrame:
    """Unpacked report rows with a score and an activity name, labelled and split."""
    r = rows.filter(F.col("productivity").isNotNull() & F.col("activity").isNotNull())
    r = r.filter(F.col("productivity").between(-SCORE_OFFSET, SCORE_OFFSET))
    bucket = F.pmod(F.xxhash64(F.lower(F.trim("activity"))), F.lit(100))
    return r.select(
        "user_id",
        "report_date",
        "row_pos",
        "activity",
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        "productivity",
        (F.col("productivity") + SCORE_OFFSET).cast("double").alias("label"),
        (bucket < HELD_OUT_PERCENT).alias("held_out"),
    )


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="category_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["category_ix"], outputCols=["category_vec"], handleInvalid="keep"),
            RegexTokenizer(inputCol="activity", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="name_vec", numFeatures=1 << 12),
            VectorAssembler(inputCols=["category_vec", "name_vec"], outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=30, regParam=1e-3, weightCol="weight"),
        ]
    )


def train(scored: DataFrame) -> PipelineModel:
    """Fit on the training split: each distinct name, category and score once, weighted by its rows."""
    rows = scored.filter(~F.col("held_out")).groupBy("activity", "category", "label")
    return pipeline().fit(materialize(rows.agg(F.count("*").cast("double").alias("weight")), "scored-names"))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted score per row (``predicted``, -2..2)."""
    p = model.transform(rows)
    return p.select(
        "user_id",
        "report_date",
        "row_pos",
        "activity",
        "category",
        "productivity",
        (F.col("prediction").cast("int") - SCORE_OFFSET).alias("predicted"),
    )


def productivity_score_model(rows: DataFrame) -> DataFrame:
    """Train on scored rows and return predictions for the held-out rows."""
    scored = scored_rows(rows)
    return predict(train(scored), scored.filter(F.col("held_out")))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out rows whose score is predicted exactly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("productivity")).cast("double")).alias("accuracy"),
    )
