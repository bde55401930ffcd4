"""Tests for approximate and ML jobs: error bounds, holdout accuracy and consistent totals."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from loanlake.jobs import JOBS
from loanlake.plans.servicing.estimates import estimate_distinct_loans
from loanlake.sinks.editions import get_current_edition, read_published
from tests.brute_force.tracker import dated_rows
from tests.support.compare import assert_rows, rows_of


def area_under_roc(scores_and_labels):
    negatives = sorted(score for score, label in scores_and_labels if not label)
    positives = [score for score, label in scores_and_labels if label]
    twice_u_statistic = sum(
        bisect.bisect_left(negatives, s) + bisect.bisect_right(negatives, s)
        for s in positives
    )
    return twice_u_statistic / 2 / len(negatives) / len(positives)


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_distinct_loan_estimates_are_within_three_percent(
    spark, folders, warehouse, output, data
):
    loans = defaultdict(list)
    for day, row in dated_rows(warehouse(data)):
        if row.servicer is not None and row.loan_id is not None:
            for period in (f"{day:%Y-%m}", "all"):
                loans[row.servicer, period].append(row.loan_id)
    estimates = rows_of(
        JOBS["approx_distinct_loans"](spark, folders[data], output=str(output))
    )

    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in loans.items()
    )
    for servicer, period, _, estimate in estimates:
        assert estimate == pytest.approx(len(set(loans[servicer, period])), rel=0.03)
    sketches_df = read_published(spark, f"{output}/delinquency/loan_sketches")[
        "monthly"
    ]
    assert_rows(estimate_distinct_loans(sketches_df), estimates)


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_percentiles_are_observed_balances_within_rank_tolerance(
    spark, folders, warehouse, data
):
    groups = defaultdict(list)
    for day, row in dated_rows(warehouse(data)):
        if row.upb_actual_ending is not None and not math.isnan(row.upb_actual_ending):
            for group in {
                "Total",
                {"DSCR": "DSCR", "Bridge": "BRIDGE"}.get(row.product, "Total"),
            }:
                groups[day, group].append(row.upb_actual_ending)
    estimates = rows_of(JOBS["approx_balance_percentiles"](spark, folders[data]))

    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for day, group, count, *percentiles in estimates:
        balances = sorted(groups[day, group])
        tolerance = 0.002 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = balances.index(value) + 1
            max_rank = bisect.bisect_right(balances, value)
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@pytest.mark.parametrize("data", ["sample", "large"])
def test_risk_model_holdout_auc_is_at_least_credit_score_baseline(
    spark, folders, warehouse, output, data
):
    tables = warehouse(data)
    buckets = ("60-89", "90-119", "120+", "REO")
    delinquent_ids = {
        row.loan_id for row in tables.payment_status if row.mba in buckets
    }
    credit_scores = defaultdict(set)
    for loan in tables.purchased_loans:
        if loan.env == "prod" and loan.loan_id is not None:
            credit_scores[loan.loan_id] |= {loan.fico} - {None}
    predictions = rows_of(
        JOBS["delinquency_risk_model"](spark, folders[data], output=str(output))
    )
    assert sorted(row[:3] for row in predictions) == sorted(
        (loan, loan[-1] in "05", loan in delinquent_ids) for loan in credit_scores
    )

    holdout = [
        (loan, prob, label)
        for loan, is_holdout, label, prob in predictions
        if is_holdout
    ]
    model_auc = area_under_roc([(prob, label) for _, prob, label in holdout])
    baseline_auc = area_under_roc(
        [
            (-max(credit_scores[loan], default=math.inf), label)
            for loan, _, label in holdout
        ]
    )
    assert model_auc >= baseline_auc
    assert abs(sum(prob - label for _, prob, label in holdout)) < 0.1 * len(holdout)
    model_dir = get_current_edition(spark, f"{output}/models/delinquency_risk")
    metrics = dict(
        row[:2] for row in spark.read.parquet(f"{model_dir}/quality").collect()
    )
    assert metrics == pytest.approx(
        {"model": model_auc, "credit_score": baseline_auc}, abs=1e-3
    )


def test_holdout_labels_do_not_leak_into_training(run, tables):
    def train_and_score():
        return dict(
            run(JOBS["delinquency_risk_model"])
            .select("loan_id", "probability")
            .collect()
        )

    rng = random.Random(5)
    for loan in range(40):
        tables.add(
            "purchased_loans", env="prod", loan_id=str(loan), fico=rng.randint(600, 800)
        )
    tables.tracker("2024/5/31", [(loan, "REO", 1.0) for loan in ("1", "2", "3")])
    scores_before = train_and_score()
    tables.tracker("2024/6/28", [(loan, "REO", 1.0) for loan in ("5", "10", "15")])
    assert train_and_score() == pytest.approx(scores_before)


@pytest.mark.parametrize("loans", [[], ["10"], ["10", "11"]])
def test_risk_model_scores_loans_with_little_or_no_training_data(run, tables, loans):
    for loan in loans:
        tables.add("purchased_loans", env="prod", loan_id=loan)
    predictions = run(JOBS["delinquency_risk_model"]).collect()
    assert [0 <= row.probability <= 1 for row in predictions] == [True] * len(loans)
