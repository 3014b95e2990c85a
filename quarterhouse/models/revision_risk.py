"""Predict the probability that a first estimate will be revised, using logistic regression.

All features are categorical and known when a quarter is first published. The model is therefore fitted on distinct
feature combinations weighted by count, rather than on individual rows. Feature hashing handles any cardinality;
categories unseen in training do not affect the predicted risk.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quarterhouse.config import Settings
from quarterhouse.history.revisions import get_first_and_last_values
from quarterhouse.layers import current, silver
from quarterhouse.session import checkpoint_rows

SERIES_FEATURES = ("measure_code", "duration_code", "seasonal")
FEATURES = ("footnote_codes", "period", *SERIES_FEATURES)
DEFAULT_RISK = 0.5

_REG_PARAM = 0.01


def predict_revision_risk(
    raw_observations: DataFrame, raw_series: DataFrame, training_years: tuple[int, int]
) -> DataFrame:
    """Train on the quarters in ``training_years`` and predict ``risk`` for every later quarter."""
    first_year, last_year = training_years
    quarters = get_first_and_last_values(
        silver.filter_raw_since_year(raw_observations, first_year)
    )
    quarters = quarters.join(
        current.entries(raw_series, *SERIES_FEATURES), "series_id", "left"
    )
    quarters = checkpoint_rows(
        quarters.fillna("", list(FEATURES)).withColumn(
            "revised", col("first_value") != col("last_value")
        )
    )
    scored = _fit_and_score(
        quarters.where(col("year") > last_year),
        training=quarters.where(col("year") <= last_year),
    )
    return scored.select(*current.OBSERVATION_KEY, "first_value", "risk", "revised")


def _fit_and_score(quarters: DataFrame, training: DataFrame) -> DataFrame:
    weighted_examples = checkpoint_rows(
        training.groupBy(
            *FEATURES, col("revised").cast("double").alias("label")
        ).count()
    )
    if weighted_examples.isEmpty():
        return quarters.withColumn("risk", lit(DEFAULT_RISK))
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-4).fit(
        hasher.transform(weighted_examples)
    )
    scored = _strip_training_summary(model, quarters.sparkSession).transform(
        hasher.transform(quarters)
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model via shared storage, keeping the weights but dropping the training summary.

    The summary references the session, which cannot be serialised into a task once it has observed metrics.
    """
    model_path = f"{Settings(spark).run_folder}/revision_risk_model"
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)
