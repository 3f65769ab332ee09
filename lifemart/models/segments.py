"""Value segments of in-force owners by k-means clustering (``pyspark.ml``).

Features are income, lifetime value, holdings and digital engagement,
log-scaled where they are money and standardised, so no single unit
dominates the distance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifemart.operators.staging import stage

FEATURES = ["log_income", "log_ltv", "policies", "log_face", "portal_user", "app_days"]


def owner_features(owners: DataFrame, income: DataFrame, ltv: DataFrame, holdings: DataFrame, portal: DataFrame,
                   app: DataFrame) -> DataFrame:
    """One numeric feature row per owner; missing values become 0."""
    rows = (
        owners.join(income.select(F.col("client_id").alias("owner_id"), "income_capped"), "owner_id", "left")
        .join(ltv, "owner_id", "left")
        .join(holdings, "owner_id", "left")
        .join(portal.select(F.col("client_id").alias("owner_id"), F.lit(1.0).alias("portal_user")), "owner_id", "left")
        .join(app.select(F.col("client_id").alias("owner_id"), "active_days"), "owner_id", "left")
    )

    def log_pos(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))

    return rows.select(
        "owner_id",
        log_pos("income_capped").alias("log_income"),
        log_pos("ltv").alias("log_ltv"),
        F.coalesce(F.col("policies").cast("double"), F.lit(0.0)).alias("policies"),
        log_pos("face").alias("log_face"),
        F.coalesce(F.col("portal_user"), F.lit(0.0)).alias("portal_user"),
        F.coalesce(F.col("active_days").cast("double"), F.lit(0.0)).alias("app_days"),
    )


def value_segments(features: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign each owner to one of ``k`` value segments; adds the distance to its centre."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
        ]
    )
    # Fitting passes over the features several times: compute them once.
    features = stage(features)
    model = pipe.fit(features)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("features")
    own = F.element_at(centre_col, F.col("segment") + 1)
    dist = F.sqrt(
        F.aggregate(F.zip_with(vec, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    return out.select("owner_id", *FEATURES, F.col("segment").cast("int"), dist.alias("distance"))
