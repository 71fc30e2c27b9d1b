"""User segmentation by lifetime activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.money import is_positive, money_sum
from txlens.model import PAIR_KEY
from txlens.operators.legs import explode_directions
from txlens.plans.scratch import stage


def user_activity(transfers: DataFrame) -> DataFrame:
    """Compute each user's transfer count, sum of positive amounts and distinct counterparties per direction."""
    positive_amount = F.when(is_positive("amount"), F.col("amount")).otherwise(0.0)
    pair_totals = transfers.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("count"), money_sum(positive_amount).alias("amount")
    )
    aggregates = []
    for direction in ("sent", "received"):
        aggregates += [
            F.expr(
                f"sum(if(direction = '{direction}', count, 0)) AS {direction}_count"
            ),
            money_sum(F.expr(f"if(direction = '{direction}', amount, 0)")).alias(
                f"{direction}_amount"
            ),
            F.expr(f"count_if(direction = '{direction}') AS {direction}_partners"),
        ]
    return explode_directions(pair_totals).groupBy("user_id").agg(*aggregates)


def segment_users(
    transfers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return `user_activity` with a `segment` from k-means on its six log-transformed, standardised features."""
    users = stage(user_activity(transfers)).frame
    feature_columns = users.columns[1:]
    stddevs = users.agg(
        *(F.stddev_pop(F.log1p(name)) for name in feature_columns)
    ).first()
    nonzero_stddevs = {
        name: stddev for name, stddev in zip(feature_columns, stddevs) if stddev
    }
    if num_segments == 1 or not nonzero_stddevs:
        return users.withColumn("segment", F.lit(0))

    # Centring does not affect distances, so the features are only scaled.
    scaled_features = F.array(
        *(F.log1p(name) / stddev for name, stddev in nonzero_stddevs.items())
    )
    user_features = users.withColumn("features", array_to_vector(scaled_features))
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        maxIter=50,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(user_features).transform(user_features).drop("features")
