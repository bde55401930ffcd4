"""Test that queries with shuffles return the same rows after an executor's output is lost."""

from concurrent.futures import ThreadPoolExecutor, wait

from loanlake.llm import queries
from tests.llm.corpora import assert_same_rows

SHUFFLE_QUERIES = (
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.source_mix_usage,
    queries.toxicity_scores,
    queries.repeated_passages,
)


def run_queries_with_shuffle_loss(spark, corpus_dir, n_losses):
    """Run all queries concurrently while dropping all shuffle output up to ``n_losses`` times."""
    spark_env = spark.sparkContext._jsc.sc().env()

    def collect_rows(query):
        return query(spark.newSession(), corpus_dir).collect()

    with ThreadPoolExecutor(len(SHUFFLE_QUERIES)) as pool:
        futures = [pool.submit(collect_rows, query) for query in SHUFFLE_QUERIES]
        for _ in range(n_losses):
            if wait(futures, timeout=1).not_done:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    return [future.result() for future in futures]


def get_retried_stage_ids(spark):
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId > 0}


def test_results_are_unchanged_after_shuffle_output_loss(spark, corpora):
    baseline, recovered = (
        run_queries_with_shuffle_loss(spark, corpora["sample"], n_losses)
        for n_losses in (0, 40)
    )
    assert get_retried_stage_ids(spark)
    for actual, expected in zip(recovered, baseline):
        assert_same_rows(actual, expected)
