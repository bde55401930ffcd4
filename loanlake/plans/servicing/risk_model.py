"""Predict a loan's probability of serious delinquency from attributes known at purchase."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanlake.clock import DEFAULT_RUN_TIME
from loanlake.plans.run import Run
from loanlake.sinks.editions import new_edition
from loanlake.sources import tracker
from loanlake.workspace import materialize

_FEATURE_SOURCE_COLUMNS = (
    "fico",
    "as_is_ltv",
    "borrower_experience",
    "interest_rate",
    "product",
    "purchase_date",
)

# Numeric features: the default used to impute nulls, then the lower and upper clipping bounds.
_FEATURE_SCALES = {
    "fico": (720, 300, 850),
    "as_is_ltv": (0.7, 0, 2),
    "borrower_experience": (3, 0, 30),
    "interest_rate": (0.1, 0, 0.3),
}
_TYPICAL_AGE_DAYS = 365
_SCORE_DECIMALS = 5


def label_loan_outcomes(loans: DataFrame, tracker_df: DataFrame) -> DataFrame:
    """Return one row per loan with its purchase attributes, delinquency label and holdout flag."""
    delinquent_ids = tracker_df.filter(
        col("mba").isin(*tracker.SERIOUS_DELINQUENCY_BUCKETS)
    ).select("loan_id")
    return (
        loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(*(F.max(column).alias(column) for column in _FEATURE_SOURCE_COLUMNS))
        .join(
            delinquent_ids.distinct().withColumn("found", lit(True)), "loan_id", "left"
        )
        .selectExpr(
            "* EXCEPT (found)",
            "right(loan_id, 1) IN ('0', '5') AS is_holdout",
            "found IS NOT NULL AS went_delinquent",
        )
    )


def features(as_of: date) -> Column:
    """Build the feature vector.

    Loan age is included because older loans have had more time to become delinquent.
    """
    numeric_exprs = [
        f"least(greatest(coalesce({column}, {default}), {lower}), {upper})"
        for column, (default, lower, upper) in _FEATURE_SCALES.items()
    ]
    age_sql = f"coalesce(datediff(DATE '{as_of}', purchase_date), {_TYPICAL_AGE_DAYS})"
    derived_exprs = [
        f"ln(30 + greatest({age_sql}, 0))",
        "product <=> 'DSCR'",
        "product <=> 'Ground Up'",
    ]
    features_sql = ", ".join(
        f"double({expr})" for expr in numeric_exprs + derived_exprs
    )
    return array_to_vector(F.expr(f"array({features_sql})"))


def fit(train_df: DataFrame, loan_count: int) -> LogisticRegressionModel:
    """Fit a logistic regression with L2 regularization inversely proportional to ``loan_count``."""
    estimator = LogisticRegression(
        family="binomial", regParam=10 / loan_count, maxIter=30, tol=1e-5
    )
    return estimator.fit(
        train_df.selectExpr("features", "double(went_delinquent) AS label")
    )


def compute_holdout_auc(predictions: DataFrame) -> DataFrame:
    """Compute the holdout ROC AUC for the model and for a credit-score-only baseline.

    Tied pairs count as 0.5. AUC is computed from a score histogram, with scores rounded to bound
    its size.
    """
    scores_sql = f"""map(
        'model', round(probability, {_SCORE_DECIMALS}),
        'credit_score', coalesce(-double(fico), double('-inf')))"""
    negatives_below_sql = (
        "sum(good) OVER (PARTITION BY ranking ORDER BY score) - good / 2"
    )
    return (
        predictions.filter("is_holdout")
        .selectExpr("went_delinquent", f"explode({scores_sql}) AS (ranking, score)")
        .groupBy("ranking", "score")
        .agg(
            F.expr("count_if(went_delinquent) bad"),
            F.expr("count_if(NOT went_delinquent) good"),
        )
        .selectExpr("*", f"{negatives_below_sql} AS beaten")
        .groupBy("ranking")
        .agg(
            F.expr(
                "try_divide(sum(bad * beaten), double(sum(bad)) * sum(good)) AS area_under_roc"
            ),
            F.expr("sum(bad) AS delinquent_loans"),
            F.expr("sum(good) AS other_loans"),
        )
    )


def delinquency_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Train and save the risk model, then score every loan with the reloaded model.

    Loans whose ID ends in 0 or 5 form the holdout set; its evaluation metrics are saved alongside
    the model. If the training set is empty, every loan gets a probability of 0.5.
    """
    run = Run.start(spark, data_dir, output, run_time)
    loans = materialize(
        label_loan_outcomes(
            run.production("purchased_loans"), run.table("payment_status")
        )
    )
    loans = loans.withColumn("features", features(run.day))
    train_df = loans.filter("NOT is_holdout")
    loan_count = train_df.count()
    with new_edition(spark, f"{run.output}/models/delinquency_risk") as edition_dir:
        if loan_count:
            fit(train_df, loan_count).save(f"{edition_dir}/model")
            predictions = LogisticRegressionModel.load(
                f"{edition_dir}/model"
            ).transform(loans)
            predictions = predictions.withColumn(
                "probability", vector_to_array("probability")[1]
            )
        else:
            predictions = loans.withColumn("probability", lit(0.5))
        compute_holdout_auc(predictions).write.parquet(f"{edition_dir}/quality")
    return predictions.select("loan_id", "is_holdout", "went_delinquent", "probability")
