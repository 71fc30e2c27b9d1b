"""High-amount thresholds and the FRAUD and HIGH anomaly flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_finite
from txlens.operators.accounts import above_profile, build_sender_profiles
from txlens.plans.lookup import salted_lookup
from txlens.plans.quantiles import exact_percentile
from txlens.plans.scratch import stage

# Amounts at or above this percentile are high. Samples of up to SMALL_SAMPLE_MAX_ROWS rows use the maximum instead.
HIGH_PERCENTILE = 0.95
SMALL_SAMPLE_MAX_ROWS = 5


def compute_amount_thresholds(
    transfers: DataFrame,
    keys: Sequence[str] = (),
    percentile: float = HIGH_PERCENTILE,
    amount: str = "amount",
) -> DataFrame:
    """Compute the exact high-amount `threshold` per key, or for the whole table if `keys` is empty."""
    stats = exact_percentile(transfers, keys, amount, percentile)
    return stats.selectExpr(
        *keys,
        f"if(row_count > {SMALL_SAMPLE_MAX_ROWS}, percentile, maximum) AS threshold",
    )


def compute_global_threshold(
    transfers: DataFrame, percentile: float = HIGH_PERCENTILE, amount: str = "amount"
) -> Column:
    """Return the table-wide threshold as a literal, to allow predicate pushdown."""
    return F.lit(
        compute_amount_thresholds(transfers, (), percentile, amount).first().threshold
    ).cast("double")


def _with_anomaly_flag(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Add `anomaly` to a DataFrame with a `threshold` column. Without a `tx_type` column, no row is flagged FRAUD."""
    is_labelled_fraud = is_fraud() if "tx_type" in df.columns else F.lit(False)
    is_high = (F.col(amount) >= F.col("threshold")) & ~F.isnan(amount)
    return df.withColumn(
        "anomaly",
        F.when(is_labelled_fraud, "FRAUD").when(is_high, "HIGH").otherwise(""),
    )


def flag_anomalies(
    df: DataFrame, percentile: float = HIGH_PERCENTILE, amount: str = "amount"
) -> DataFrame:
    """Add the table-wide `threshold` and `anomaly`: FRAUD if labelled as fraud, else HIGH or the empty string.

    A DataFrame without the `amount` column is returned unchanged.
    """
    if amount not in df.columns:
        return df
    return _with_anomaly_flag(
        df.withColumn("threshold", compute_global_threshold(df, percentile, amount)),
        amount,
    )


def flag_anomalies_per_sender(
    transfers: DataFrame, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """Like `flag_anomalies`, but with a separate threshold for each sender."""
    thresholds = stage(
        compute_amount_thresholds(transfers, ["send_id"], percentile)
    ).frame
    return _with_anomaly_flag(salted_lookup(transfers, thresholds, ["send_id"]))


def flag_anomalies_per_page(
    df: DataFrame, page_col: str, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """Add `anomaly` to displayed rows, with a separate threshold per `page_col` value. Each page must be small."""
    window = Window.partitionBy(page_col)
    valid_amount = F.nanvl("amount", F.lit(None))
    threshold = F.when(
        F.count("*").over(window) > SMALL_SAMPLE_MAX_ROWS,
        F.percentile(valid_amount, percentile).over(window),
    ).otherwise(F.max(valid_amount).over(window))
    return _with_anomaly_flag(df.withColumn("threshold", threshold)).drop("threshold")


def backtest_rules(
    transfers: DataFrame, accounts: DataFrame, percentile: float = HIGH_PERCENTILE
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the three alert rules against the fraud label."""
    labelled = transfers.filter(is_finite("amount")).select(
        "send_id", "amount", is_fraud().alias("fraud")
    )
    rules = {
        "high_overall": F.col("amount")
        >= compute_global_threshold(labelled, percentile),
        "high_for_sender": F.col("amount") >= F.col("threshold"),
        "above_profile": above_profile(),
    }
    thresholds = compute_amount_thresholds(labelled, ["send_id"], percentile).join(
        build_sender_profiles(accounts), "send_id", "left"
    )
    enriched = salted_lookup(labelled, stage(thresholds).frame, ["send_id"])
    rule_aggs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(condition).alias("fired"),
            F.count_if(condition & F.col("fraud")).alias("hits"),
        )
        for name, condition in rules.items()
    ]
    counts = enriched.agg(
        F.array(*rule_aggs).alias("outcomes"),
        F.count("*").alias("used"),
        F.count_if("fraud").alias("frauds"),
    )
    return counts.selectExpr("inline(outcomes)", "used", "frauds").selectExpr(
        "rule_name",
        "hits AS true_positives",
        "fired - hits AS false_positives",
        "frauds - hits AS false_negatives",
        "used - fired - frauds + hits AS true_negatives",
        "try_divide(hits, fired) AS rule_precision",
        "try_divide(hits, frauds) AS rule_recall",
    )
