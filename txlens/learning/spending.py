"""Estimation of typical payment amounts for senders without an account profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.money import is_positive
from txlens.operators.accounts import above_profile, normal_bound
from txlens.plans.lookup import salted_lookup
from txlens.plans.scratch import stage

# High enough to be stable for uniformly distributed amounts, and low enough to ignore large outliers.
_ESTIMATE_PERCENTILE = 0.8
# In small samples that percentile equals the maximum, so it is capped at this multiple of the median.
_MAX_MEDIAN_MULTIPLE = 4
# A small-sample estimate above this percentile of all senders' estimates is likely to be noise.
_BIG_SPENDER_PERCENTILE = 0.9
_FOLDS = 5
_SMALLEST, _LARGEST = 1e-300, 1e300


def estimate_spending(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each sender's `estimated_spending`, along with their account's `known_spending` if available.

    The estimate is a percentile of the sender's positive amounts times a calibration factor: the median ratio of
    known spending to that percentile. Factors are computed out-of-fold, so a sender's own profile never leaks
    into their estimate, which can therefore be used to validate that profile.
    """
    percentiles = F.percentile_approx("amount", [0.5, _ESTIMATE_PERCENTILE])
    sender_stats = (
        transfers.filter(is_positive("amount"))
        .groupBy("send_id")
        .agg(
            F.count("*").alias("sent_count"),
            F.least(_MAX_MEDIAN_MULTIPLE * percentiles[0], percentiles[1]).alias(
                "typical"
            ),
        )
    )
    profiles = accounts.filter(is_positive("spending")).selectExpr(
        "account_id AS send_id", "spending AS known_spending"
    )
    senders = stage(
        sender_stats.join(profiles, "send_id", "left").withColumn(
            "fold", F.pmod(F.hash("send_id"), _FOLDS)
        )
    ).frame

    ratios = (
        f"if(fold = {fold}, NULL, known_spending / typical)" for fold in range(_FOLDS)
    )
    factors = senders.agg(
        F.array(*(F.expr(f"percentile_approx({ratio}, 0.5)") for ratio in ratios))
    ).scalar()
    return senders.withColumn("factors", factors).selectExpr(
        "send_id",
        "sent_count",
        "known_spending",
        f"least(greatest(typical * coalesce(factors[fold], 1), {_SMALLEST}D), {_LARGEST}D) AS estimated_spending",
    )


def screen_unprofiled(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the transfers that exceed `normal_bound` for senders without known spending.

    The bound is estimated from `sent_count` payments. Small samples are unreliable, so estimates above
    `_BIG_SPENDER_PERCENTILE` are shrunk toward that percentile, with a weight that halves per additional payment.
    """
    estimates = estimate_spending(transfers, accounts)
    threshold = estimates.agg(
        F.percentile_approx("estimated_spending", _BIG_SPENDER_PERCENTILE)
    ).scalar()
    estimate = F.col("estimated_spending")
    shrinkage = F.pow(0.5, F.col("sent_count") - 1)
    spending = F.least(
        estimate, F.pow(estimate, 1 - shrinkage) * F.pow(threshold, shrinkage)
    )
    bounds = estimates.filter("known_spending IS NULL").select(
        "send_id", normal_bound(spending).alias("normal_bound"), "sent_count"
    )
    with_bounds = salted_lookup(transfers, bounds, ["send_id"], "inner")
    return with_bounds.filter(above_profile()).select(
        *transfers.columns, "normal_bound", "sent_count"
    )
