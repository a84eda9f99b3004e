"""Learned operators: entity type classification and mention forecasting.

Both train and score with Spark (Spark ML and SQL aggregates), so the training
data and the scored rows stay distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NUM_FEATURES = 1 << 18


def type_classifier_pipeline(smoothing: float = 0.5) -> Pipeline:
    """Character 2- and 3-grams of the lowercased word (with start and end markers),
    hashed, then a multinomial naive Bayes over the entity types. Input columns:
    ``word`` and, for training, ``entity_type``."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="entity_type", outputCol="label", handleInvalid="skip"),
            SQLTransformer(statement="SELECT *, split(concat('^', lower(word), '$'), '') AS chars FROM __THIS__"),
            NGram(n=2, inputCol="chars", outputCol="bigrams"),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            SQLTransformer(statement="SELECT *, concat(bigrams, trigrams) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_type_classifier(dictionary: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit the classifier on the distinct (name, type) pairs of the dictionary."""
    examples = dictionary.select(F.col("entity_name").alias("word"), "entity_type").distinct()
    return type_classifier_pipeline(smoothing).fit(examples)


def predict_types(model: PipelineModel, words: DataFrame, word: str = "token") -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` (the model's probability for it) to ``words``."""
    labels = model.stages[0].labels
    # Scoring skips the first stage, which only indexes the training labels.
    scored = PipelineModel(stages=model.stages[1:]).transform(words.withColumn("word", F.col(word)))
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    out = named.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
    helper = ["word", "chars", "bigrams", "trigrams", "grams", "features", "rawPrediction", "probability", "prediction"]
    return out.drop(*[c for c in helper if c != word])


def mention_forecast(daily: DataFrame, first_day: Column, last_day: Column, window: int = 7) -> DataFrame:
    """Next-day mention forecast per entity from its zero-filled daily history.

    For each entity, days from ``first_day`` to ``last_day`` without mentions count
    as 0. A least-squares line over the whole history gives the trend; the forecast
    is the line's value for the next day, floored at 0. The recent ``window``-day
    mean is reported beside it. All fitting is done with SQL aggregates per entity.
    """
    entities = daily.select("entity_type", "entity_name").distinct()
    days = entities.select(
        "entity_type", "entity_name", F.explode(F.sequence(first_day, last_day)).alias("fetch_date")
    )
    filled = days.join(daily, ["entity_type", "entity_name", "fetch_date"], "left").select(
        "entity_type",
        "entity_name",
        "fetch_date",
        F.datediff("fetch_date", first_day).cast("double").alias("t"),
        F.coalesce(F.col("mentions"), F.lit(0)).cast("double").alias("y"),
    )
    horizon = F.datediff(last_day, first_day).cast("double")
    fit = filled.groupBy("entity_type", "entity_name").agg(
        F.count("*").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.when(F.col("t") > horizon - window, F.col("y"))).alias("recent"),
        F.max_by("y", "t").alias("last_mentions"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    return fit.select(
        "entity_type",
        "entity_name",
        F.date_add(last_day, 1).alias("forecast_date"),
        F.col("n").cast("bigint").alias("history_days"),
        F.col("last_mentions").cast("bigint").alias("last_mentions"),
        (F.col("recent") / F.least(F.col("n"), F.lit(window))).alias("recent_mean"),
        slope.alias("trend_per_day"),
        F.greatest(F.lit(0.0), intercept + slope * (horizon + 1)).alias("forecast_mentions"),
    )
