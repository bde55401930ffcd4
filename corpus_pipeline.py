"""Five-stage pipeline that turns raw documents into shuffled training blocks.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
Every stage except the last preserves the input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loanlake import storage
from loanlake.llm.corpus import read_corpus_table
from loanlake.llm.decontamination import decontaminate
from loanlake.llm.minhash import MinHash
from loanlake.llm.near_duplicates import drop_near_duplicates
from loanlake.llm.pii.examples import generate_synthetic_examples
from loanlake.llm.pii.redaction import fit_span_model, redact
from loanlake.llm.quality import filter_quality
from loanlake.llm.queries import standard_mixture
from loanlake.session import create_cluster_session, create_local_session
from loanlake.workspace import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on their ``labels``.

    Null, empty and very short texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Texts without words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity_percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap ``benchmark`` passages.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and sample them by source weight, returning one row per shard slot.

    Texts without words are skipped. A null source is treated as its own source, and duplicate
    rows count as separate documents.
    """
    return standard_mixture(docs).blocks(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet under ``output``, which defaults to a new subfolder of the
    shared folder. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output_dir}/{stage_number}-{name}"
        attempts = storage.list_child_names(spark, stage_dir)
        path = f"{stage_dir}/attempt-{len(attempts)}"
        if not storage.exists(spark, f"{path}/_FINISHED"):
            path = f"{stage_dir}/attempt-{len(attempts) + 1}"
            storage.create_writer(stage(spark, docs, sf_dir)).parquet(path)
            storage.create_marker(spark, f"{path}/_FINISHED")
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print the output block count."""
    parser = argparse.ArgumentParser(
        description="Turn a text corpus into training blocks."
    )
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("--output", required=True, help="where the stages are written")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    spark = create_local_session(args.cores) if args.cores else create_cluster_session()
    print(
        f"{run(spark, args.input, output=args.output).count()} blocks under {args.output}"
    )


if __name__ == "__main__":
    main()
