"""Fraud scoring for transfers, using logistic regression trained on the labelled history."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.messages import is_fraud
from txlens.functions.money import is_positive
from txlens.functions.times import shift_timestamp
from txlens.learning.habits import (
    SIZE_UNIT,
    compute_sender_stats,
    size,
    with_prior_sender_stats,
)
from txlens.model import PAIR_KEY, TRANSFER_CORE_COLUMNS
from txlens.operators.windows import max_event_time
from txlens.plans.concurrent import run_together
from txlens.plans.lookup import salted_lookup
from txlens.plans.scratch import stage

# Model features as SQL expressions. `level` is ln(1 + amount) and `surprise` is its z-score against the sender's
# history. Every feature is finite, even when inputs are missing.
FEATURES = {
    "level": "level",
    "surprise": "surprise",
    "strong_surprise": "greatest(surprise - 2, 0)",
    "experience": "log1p(paid_count)",
    "new_payee": "new_payee",
    "level_to_new_payee": "new_payee * level",
    "surprise_to_new_payee": "new_payee * surprise",
    "above_spending": "greatest(level - log1p(spending), 0)",
    "near_income": "greatest(level - log1p(income) + 3, 0)",
    "no_profile": "if(spending IS NULL, 1, 0)",
    "surprise_without_profile": "if(spending IS NULL, surprise, 0)",
}

TEST_PERIOD = timedelta(days=21)


def _select_profiles(accounts: DataFrame) -> DataFrame:
    profile_columns = (
        F.when(is_positive(name), F.col(name)).alias(name)
        for name in ("income", "spending")
    )
    return accounts.select(F.col("account_id").alias("send_id"), *profile_columns)


def _with_features(enriched: DataFrame) -> DataFrame:
    """Add `inputs`, the array of `FEATURES`, to transfers enriched with sender statistics and profiles."""
    mean = f"size_sum / paid_count / {SIZE_UNIT}"
    # Two pseudo-observations with variance 1 keep the standard deviation away from zero for low-volume senders.
    stddev = f"sqrt((size_squares / {SIZE_UNIT**2} - paid_count * pow({mean}, 2) + 2) / (paid_count + 2))"
    return (
        enriched.withColumns(
            {"level": size() / SIZE_UNIT, "paid_count": F.zeroifnull("paid_count")}
        )
        .selectExpr(
            "*",
            f"if(paid_count = 0, 0, least(greatest((level - {mean}) / {stddev}, -4), 8)) AS surprise",
            "if(known_payee, 0, 1) AS new_payee",
        )
        .selectExpr(
            *enriched.columns, f"array({', '.join(FEATURES.values())}) AS inputs"
        )
    )


def build_labelled_examples(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return timestamped transfers with the `is_fraud` label and point-in-time `inputs`, materialised eagerly."""
    labelled = history.filter("event_time IS NOT NULL").select(
        *TRANSFER_CORE_COLUMNS, is_fraud().alias("is_fraud")
    )
    enriched = salted_lookup(
        with_prior_sender_stats(labelled),
        _select_profiles(accounts),
        ["send_id"],
        source=labelled,
    )
    return stage(_with_features(enriched).select(*labelled.columns, "inputs")).frame


@dataclass(frozen=True)
class FraudScorer:
    """A fitted model with the sender and payee lookup tables needed to compute features for new transfers."""

    model: GeneralizedLinearRegressionModel
    senders: DataFrame
    payees: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, accounts: DataFrame) -> "FraudScorer":
        """Fit a scorer on the output of `build_labelled_examples`."""
        # One half-weight pseudo-example per class keeps the model defined for single-class or empty training data.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(FEATURES)}) AS inputs",
            "double(id) AS label",
            "0.5D AS weight",
        )
        training = examples.selectExpr(
            "inputs", "double(is_fraud) AS label", "1D AS weight"
        ).union(prior)
        # With so few features, Newton's method needs far fewer passes over the data than L-BFGS.
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=0.1, tol=0.01
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector(F.col("inputs")))
        )
        senders = compute_sender_stats(examples).join(
            _select_profiles(accounts), "send_id", "full"
        )
        return cls(model, senders, examples.select(*PAIR_KEY).distinct())

    def save(self, path: str) -> None:
        """Save the model and its lookup tables to a new folder."""
        writes = [
            lambda: self.model.save(f"{path}/model"),
            lambda: self.senders.write.parquet(f"{path}/senders"),
            lambda: self.payees.write.parquet(f"{path}/payees"),
        ]
        run_together(self.senders.sparkSession, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudScorer":
        """Load a saved scorer."""
        model = GeneralizedLinearRegressionModel.load(f"{path}/model")
        return cls(
            model,
            spark.read.parquet(f"{path}/senders"),
            spark.read.parquet(f"{path}/payees"),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `inputs` with `score`, the predicted fraud probability."""
        # Inlining the model as SQL takes a few multiplications in generated code and avoids a UDF call per row.
        terms = (
            f"{weight}D * inputs[{index}]"
            for index, weight in enumerate(self.model.coefficients.toArray())
        )
        log_odds = " + ".join([f"{self.model.intercept}D", *terms])
        return examples.selectExpr(
            "* EXCEPT (inputs)", f"1 / (1 + exp(-({log_odds}))) AS score"
        )

    def score(self, transfers: DataFrame) -> DataFrame:
        """Add `score` to new transfers, based on the sender, receiver and amount. The label is never used."""
        payees = self.payees.selectExpr("*", "true AS known_payee")
        enriched = salted_lookup(transfers, self.senders, ["send_id"])
        enriched = salted_lookup(enriched, payees, PAIR_KEY, source=transfers)
        return self.predict(
            _with_features(enriched).select(*transfers.columns, "inputs")
        )


def train_scorer(history: DataFrame, accounts: DataFrame, path: str) -> None:
    """Train a scorer on the full history and save it to `path`."""
    FraudScorer.fit(build_labelled_examples(history, accounts), accounts).save(path)


def train_and_test(
    history: DataFrame,
    accounts: DataFrame,
    path: str,
    test_period: timedelta = TEST_PERIOD,
) -> DataFrame:
    """Train and save a scorer with the last `test_period` held out, and return the scored holdout set."""
    examples = build_labelled_examples(history, accounts)
    is_holdout = F.col("event_time") > shift_timestamp(
        max_event_time(history), -test_period
    )
    scorer = FraudScorer.fit(examples.filter(~is_holdout), accounts)
    scorer.save(path)
    return scorer.predict(examples.filter(is_holdout))
