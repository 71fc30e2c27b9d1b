"""Enrichment and validation of transfers against the bank's account data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_finite, is_positive, money_sum
from txlens.functions.times import slot, utc_hour
from txlens.model import DAY, HOUR, MONTH
from txlens.operators.legs import explode_directions
from txlens.operators.lifetime import transfer_total_aggs
from txlens.plans.lookup import salted_lookup

# Business hours in UTC (both ends inclusive), and their activity rate relative to off-peak hours.
PEAK_HOURS = (9, 18)
PEAK_MULTIPLIER = 5.0


def enrich_parties(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `known`, `bank`, `income` and `spending` for both parties, prefixed with `sender_` and `receiver_`."""
    enriched = transfers
    for role, join_key in (("sender", "send_id"), ("receiver", "receive_id")):
        attributes = (
            f"{name} AS {role}_{name}" for name in ("bank", "income", "spending")
        )
        party_accounts = accounts.selectExpr(
            f"account_id AS {join_key}", f"true AS {role}_known", *attributes
        )
        joined = salted_lookup(enriched, party_accounts, [join_key], source=transfers)
        enriched = joined.select(*enriched.columns, *party_accounts.columns[1:])
    return enriched.fillna(False, ["sender_known", "receiver_known"])


def find_unmatched_parties(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return users with transfers but no matching account, along with their sent and received totals."""
    role_filters = {
        direction: F.col("direction") == direction for direction in ("sent", "received")
    }
    user_totals = (
        explode_directions(transfers)
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(in_role).alias(f"{role}_count")
                for role, in_role in role_filters.items()
            ),
            *(
                money_sum(F.when(in_role, F.col("amount")).otherwise(0.0)).alias(
                    f"{role}_amount"
                )
                for role, in_role in role_filters.items()
            ),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return user_totals.join(
        accounts.selectExpr("account_id AS user_id"), "user_id", "left_anti"
    )


def find_bank_mismatches(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate, per account and `stated_bank`, the legs whose stated bank differs from the account record."""
    stated_bank = F.expr(
        "if(direction = 'sent', send_entity, receive_entity) AS stated_bank"
    )
    totals = (
        explode_directions(transfers)
        .groupBy(F.col("user_id").alias("account_id"), stated_bank)
        .agg(*transfer_total_aggs())
    )
    return (
        accounts.select("account_id", "bank")
        .join(totals, "account_id")
        .filter("stated_bank != bank")
    )


def normal_bound(spending: Column) -> Column:
    """Return the upper bound on a normal payment amount, given the account's typical spending."""
    return F.greatest(F.lit(1), 2 * spending)


def build_sender_profiles(accounts: DataFrame) -> DataFrame:
    """Return `sender_bank`, `income` and `normal_bound` (the largest normal payment) for each `send_id`.

    Invalid numeric values become null.
    """
    return accounts.select(
        F.col("account_id").alias("send_id"),
        F.col("bank").alias("sender_bank"),
        F.when(is_positive("income"), F.col("income")).alias("income"),
        F.when(is_finite("spending"), normal_bound(F.col("spending"))).alias(
            "normal_bound"
        ),
    )


def with_sender_profile(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `sender_bank`, `normal_bound` and `income_ratio` (amount / income), or null where unknown."""
    enriched = salted_lookup(transfers, build_sender_profiles(accounts), ["send_id"])
    return enriched.withColumn(
        "income_ratio", F.when(is_finite("amount"), F.expr("amount / income"))
    ).drop("income")


def above_profile() -> Column:
    """Return whether `amount` is finite and exceeds the sender's `normal_bound`."""
    return is_finite("amount") & (F.col("amount") > F.col("normal_bound"))


def screen_amounts(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return transfers that exceed their sender's `normal_bound`, enriched with the sender's profile."""
    return with_sender_profile(transfers, accounts).filter(above_profile())


def generate_alerts(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return transfers that trigger an `alert`: FRAUD if labelled as fraud, else ABOVE_PROFILE."""
    alert = F.when(is_fraud(), "FRAUD").when(above_profile(), "ABOVE_PROFILE")
    return (
        with_sender_profile(transfers, accounts)
        .withColumn("alert", alert)
        .filter("alert IS NOT NULL")
    )


def build_activity_profile(
    transfers: DataFrame, accounts: DataFrame, peak_multiplier: float = PEAK_MULTIPLIER
) -> DataFrame:
    """Compare each account's observed and expected counts of sent transfers in peak and off-peak hours.

    An account is expected to spend its monthly income in payments of its typical size.
    """
    timestamped = transfers.filter("event_time IS NOT NULL")
    is_peak = utc_hour("event_time").between(*PEAK_HOURS)
    observed_counts = timestamped.groupBy(F.col("send_id").alias("account_id")).agg(
        F.count_if(is_peak).alias("peak"), F.count_if(~is_peak).alias("off_peak")
    )
    day_span = slot(F.max("event_time"), DAY) - slot(F.min("event_time"), DAY) + 1
    num_days = timestamped.agg(F.coalesce(day_span, F.lit(0))).scalar()

    peak_time = (PEAK_HOURS[1] - PEAK_HOURS[0] + 1) * HOUR
    day_parts = [
        F.struct(
            F.lit(name).alias("day_part"),
            F.zeroifnull(name).alias("observed_count"),
            F.lit(float(multiplier)).alias("_multiplier"),
            F.lit(duration.total_seconds()).alias("_seconds"),
        )
        for name, multiplier, duration in (
            ("peak", peak_multiplier, peak_time),
            ("off_peak", 1, DAY - peak_time),
        )
    ]
    expected_rate = F.when(
        is_positive("income") & is_positive("spending"),
        F.expr(f"least(1, _multiplier * income / spending / {MONTH.total_seconds()}D)"),
    )
    expected_count = expected_rate * num_days * F.col("_seconds")
    return (
        accounts.join(observed_counts, "account_id", "left")
        .select("account_id", "income", "spending", F.inline(F.array(*day_parts)))
        .select(
            "account_id",
            "day_part",
            "observed_count",
            expected_rate.alias("expected_rate"),
            expected_count.alias("expected_count"),
        )
        .selectExpr("*", "try_divide(observed_count, expected_count) AS activity_ratio")
    )
