"""Scoring with a forest trained by Spark MLlib instead of the forest tables.

A saved ``PipelineModel`` whose input column is a feature vector scores the
valid records directly; its positive-class probability becomes the score and
its prediction the decision, so its output lines up with the weighted vote.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.records import output_label


def score_with_mllib(records: DataFrame, model_path: str, features_col: str = "features_vec") -> DataFrame:
    """``(record_id, purpose, label, score, prediction)`` from a saved MLlib pipeline."""
    model = PipelineModel.load(model_path)
    vec = records.withColumn(features_col, array_to_vector("features"))
    scored = model.transform(vec)
    return scored.select(
        "record_id",
        "purpose",
        output_label(F.col("purpose"), F.col("label")).alias("label"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("prediction"),
    )
