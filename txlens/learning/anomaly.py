"""Unsupervised anomaly scoring for transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.learning.habits import SIZE_UNIT, compute_sender_stats, size
from txlens.model import PAIR_KEY
from txlens.plans.lookup import salted_lookup

# Weight of the population prior in each sender's statistics, as a pseudo-count of payments.
_PRIOR_WEIGHT = 2
# Added to the variance to keep z-scores finite for senders who always pay the same amount.
_MIN_VARIANCE = 0.05 * SIZE_UNIT**2


def anomaly_scores(transfers: DataFrame) -> DataFrame:
    """Add `anomaly_score`: how unusual the amount is for the sender, plus up to 1 for a rare payee.

    Each sender's log amounts are modelled as normal, using leave-one-out estimates shrunk toward the population.
    Senders with a single transfer are scored against the population alone. The amount contributes its absolute
    z-score, halved if it is below the mean. A zero, negative or NaN amount adds 1.
    """
    with_log_amount = transfers.select("*", size())
    global_mean, global_mean_square = with_log_amount.selectExpr(
        "coalesce(avg(size), 0)", "coalesce(avg(size * size), 0)"
    ).first()
    pair_counts = transfers.groupBy(*PAIR_KEY).agg(F.count("*").alias("pair_count"))
    enriched = salted_lookup(
        with_log_amount, compute_sender_stats(transfers), ["send_id"]
    )
    enriched = salted_lookup(enriched, pair_counts, PAIR_KEY, source=transfers)

    effective_count = f"(paid_count - 1 + {_PRIOR_WEIGHT})"
    sender_mean = (
        f"((size_sum - size + {_PRIOR_WEIGHT * global_mean}D) / {effective_count})"
    )
    sender_mean_square = f"((size_squares - size * size + {_PRIOR_WEIGHT * global_mean_square}D) / {effective_count})"
    z_score = f"(size - {sender_mean}) / sqrt({sender_mean_square} - pow({sender_mean}, 2) + {_MIN_VARIANCE}D)"
    return enriched.selectExpr("*", f"{z_score} AS deviation").selectExpr(
        *transfers.columns,
        """greatest(deviation, -deviation / 2) + 1 / pair_count + if(amount <= 0 OR isnan(amount), 1, 0)
           AS anomaly_score""",
    )
