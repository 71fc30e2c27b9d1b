"""Test the trained models for held-out accuracy and data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import INF, NAN, at, frame, collect_rows, transfer
from txlens.functions.messages import is_fraud
from txlens.functions.times import shift_timestamp
from txlens.learning.anomaly import anomaly_scores
from txlens.learning.fraud import FraudScorer, train_and_test, train_scorer
from txlens.learning.habits import with_prior_sender_stats
from txlens.learning.segments import segment_users
from txlens.learning.spending import estimate_spending, screen_unprofiled
from txlens.operators.ingest import decode_transfers
from txlens.operators.windows import max_event_time
from txlens.queries import estimates
from txlens.sources import datasets


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_useful_probabilities(scored_pdf, least_area):
    assert scored_pdf.score.between(0, 1).all()
    assert roc_auc(scored_pdf.is_fraud, scored_pdf.score) > least_area
    assert (
        (scored_pdf.score - scored_pdf.is_fraud) ** 2
    ).mean() < 0.8 * scored_pdf.is_fraud.var()


def test_fraud_scorer_generalizes_to_held_out_weeks_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = estimates.train_fraud_scorer(spark, sample_dir)
    assert_useful_probabilities(scored_df.toArrow().to_pandas(), least_area=0.95)

    history_df = datasets.history(spark, sample_dir)
    is_held_out = F.col("event_time") > shift_timestamp(
        max_event_time(history_df), -timedelta(days=21)
    )
    assert scored_df.count() == history_df.where(is_held_out).count()
    relabelled_df = history_df.withColumn(
        "tx_type", F.when(is_held_out, "fraud_alert").otherwise(F.col("tx_type"))
    )
    rescored_df = train_and_test(
        relabelled_df, datasets.accounts(spark, sample_dir), str(tmp_path / "model")
    )
    assert_same_rows(rescored_df.drop("is_fraud"), scored_df.drop("is_fraud"))


@pytest.mark.parametrize("label", ["transfer", "fraud_alert"])
def test_scorer_trained_on_single_class_and_edge_cases_returns_probabilities(
    spark, awkward_dir, tmp_path, label
):
    history_df = datasets.history(spark, awkward_dir).withColumn(
        "tx_type", F.lit(label)
    )
    train_scorer(history_df, datasets.accounts(spark, awkward_dir), str(tmp_path))
    edge_cases = [
        transfer(sender, "x", amount)
        for sender in ("hub", "stranger")
        for amount in (NAN, INF, -INF, 0.0, 9.0)
    ]
    scores = (
        FraudScorer.load(spark, str(tmp_path))
        .score(frame(spark, edge_cases))
        .toArrow()
        .to_pandas()
        .score
    )
    assert len(scores) == len(edge_cases) and scores.between(0, 1).all()


def test_prior_sender_stats_use_only_strictly_earlier_transfers(spark):
    rows = [
        transfer("a", payee, time=at(hours=hour))
        for payee, hour in [("b", 0), ("b", 0), ("b", 1), ("c", 2)]
    ]
    sender_stats = collect_rows(
        with_prior_sender_stats(frame(spark, rows)), "paid_count", "known_payee"
    )
    assert sender_stats == [(0, False), (0, False), (2, True), (3, False)]


def test_anomaly_scores_separate_fraud_without_labels(spark, sample_dir):
    history_df = (
        datasets.history(spark, sample_dir)
        .withColumn("is_fraud", is_fraud())
        .drop("tx_type")
    )
    scored_pdf = anomaly_scores(history_df).toArrow().to_pandas()
    assert roc_auc(scored_pdf.is_fraud, scored_pdf.anomaly_score) > 0.9


def test_anomaly_scores_are_finite_and_equal_for_duplicate_rows(spark, awkward_dir):
    scored_pdf = (
        estimates.unlabelled_anomaly_scores(spark, awkward_dir).toArrow().to_pandas()
    )
    assert (
        len(scored_pdf) == datasets.history(spark, awkward_dir).count()
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert scored_pdf[scored_pdf.tx_id == "copied"].anomaly_score.nunique() == 1


def test_anomaly_score_is_relative_to_sender_baseline(spark):
    rows = [transfer("rich", "shop", 900.0)] * 30 + [transfer("poor", "shop", 5.0)] * 30
    scored_df = anomaly_scores(
        frame(spark, [*rows, transfer("poor", "shop", 900.0)])
    ).where("amount = 900")
    scores = dict(collect_rows(scored_df, "send_id", "anomaly_score"))
    assert scores["poor"] > scores["rich"] + 3


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    users_pdf = (
        estimates.segment_users(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    features = np.log1p(users_pdf.drop(columns="segment"))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users_pdf.segment).mean()
    assert list(centroids.index) == list(range(5))
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == users_pdf.segment).mean() > 0.97
    assert (
        sq_distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        < 0.35 * (features**2).to_numpy().sum()
    )

    history_pdf = datasets.history(spark, sample_dir).toArrow().to_pandas()
    by_sender = history_pdf.assign(amount=history_pdf.amount.clip(lower=0)).groupby(
        "send_id"
    )
    expected = (
        by_sender.agg({"batch_id": "size", "amount": "sum", "receive_id": "nunique"})
        .reindex(users_pdf.index)
        .fillna(0)
    )
    assert np.allclose(
        users_pdf[["sent_count", "sent_amount", "sent_partners"]], expected
    )


@pytest.mark.parametrize("links", [[("a", "a")], [("a", "b"), ("c", "d")]])
def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(
    spark, links
):
    users_df = segment_users(frame(spark, [transfer(*link) for link in links]))
    assert (
        len(set(collect_rows(users_df, "sent_count", "segment")))
        == len(set(collect_rows(users_df, "segment")))
        == len(links)
    )


def test_spending_estimates_are_accurate_without_target_leakage(spark, sample_dir):
    estimates_df = estimates.estimate_spending_profiles(spark, sample_dir)
    labelled_pdf = (
        estimates_df.where("sent_count >= 20 AND known_spending IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(labelled_pdf) >= 50
        and (labelled_pdf.estimated_spending / labelled_pdf.known_spending - 1)
        .abs()
        .median()
        < 0.1
    )

    sender = labelled_pdf.iloc[0]
    perturbed_spending = F.when(F.col("account_id") == sender.send_id, 1e9).otherwise(
        F.col("spending")
    )
    accounts_df = datasets.accounts(spark, sample_dir).withColumn(
        "spending", perturbed_spending
    )
    recomputed_df = estimate_spending(
        datasets.history(spark, sample_dir), accounts_df
    ).where(F.col("send_id") == sender.send_id)
    assert recomputed_df.first().estimated_spending == sender.estimated_spending


def test_estimates_spending_without_known_values(spark, awkward_dir):
    estimates_df = estimate_spending(
        datasets.history(spark, awkward_dir),
        datasets.accounts(spark, awkward_dir).limit(0),
    )
    values = estimates_df.toArrow().to_pandas().estimated_spending
    assert len(values) and (values > 0).all() and np.isfinite(values).all()


def test_estimated_profiles_detect_fraud_by_unprofiled_senders(spark, sample_dir):
    flagged_df = estimates.screen_unprofiled_senders(spark, sample_dir)
    unprofiled_df = estimates.estimate_spending_profiles(spark, sample_dir).where(
        "known_spending IS NULL"
    )
    screened_df = datasets.history(spark, sample_dir).join(unprofiled_df, "send_id")
    screened_df = screened_df.selectExpr(
        "*", "greatest(1, 2 * estimated_spending) AS normal_bound"
    )
    above_threshold_df = screened_df.where("amount > normal_bound").select(
        *flagged_df.columns
    )
    assert_same_rows(
        flagged_df.where("sent_count > 40"), above_threshold_df.where("sent_count > 40")
    )
    assert (
        above_threshold_df.drop("normal_bound")
        .exceptAll(flagged_df.drop("normal_bound"))
        .isEmpty()
    )
    assert (
        flagged_df.where(is_fraud()).count()
        > 0.7 * screened_df.where(is_fraud()).count()
    )
    assert flagged_df.count() < 0.1 * screened_df.count()


def test_screens_senders_with_few_payments(spark, awkward_dir):
    payments = {f"usual{i}": [10.0] * 12 for i in range(30)}
    payments |= {
        "thin": [1.0, 1.0, 1.0, 9000.0],
        "once": [9000.0],
        "modest": [15.0],
        "rich": [9000.0] * 12,
    }
    history_df = frame(
        spark,
        [
            transfer(sender, "shop", amount)
            for sender, amounts in payments.items()
            for amount in amounts
        ],
    )
    flagged_df = screen_unprofiled(
        history_df, datasets.accounts(spark, awkward_dir).limit(0)
    )
    actual = collect_rows(flagged_df, "send_id", "amount", "normal_bound", "sent_count")
    assert actual == [("once", 9000.0, 20.0, 1), ("thin", 9000.0, 8.0, 4)]
