"""Correction of forecasts by how earlier forecasts of the same model compared with demand."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recalibrate(scored: DataFrame, coming: DataFrame) -> DataFrame:
    """``coming`` forecasts with ``calibrated``: the demand that earlier forecasts of that height met.

    Per model, the correction is the non-decreasing function of ``yhat`` closest
    to the demand ``y`` of ``scored`` by squared error, linear between the
    forecasts seen and constant beyond them. So the order of forecasts stays. It
    is null for a model without earlier forecasts. One fit for each model.
    """
    # Equal forecasts are one weighted point, which also makes the fit's input small.
    points = scored.groupBy("model", "yhat").agg(F.avg("y").alias("_y"), F.count("*").cast("double").alias("_weight"))
    known = [r["model"] for r in scored.where("model is not null").select("model").distinct().collect()]
    fit = IsotonicRegression(featuresCol="yhat", labelCol="_y", weightCol="_weight", predictionCol="calibrated")
    corrected = [fit.fit(points.where(F.col("model") == name)).transform(coming.where(F.col("model") == name)) for name in known]
    others = coming.where(~F.coalesce(F.col("model").isin(known), F.lit(False))).withColumn("calibrated", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, corrected, others)
