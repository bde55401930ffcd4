"""All PII in this file is synthetic test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    replace_words,
    generate_text,
    write_corpus,
)


def read_stage_rows(output, stage_number):
    (marker_path,) = output.glob(f"{stage_number}-*/*/_FINISHED")
    return pq.read_table(marker_path.parent).to_pylist()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_columns(spark, corpora, name, stage):
    docs = spark.read.parquet(f"{corpora['awkward']}/documents.parquet")
    result = stage(spark, docs, corpora["awkward"])
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(range(32, 54)) <= {
        row.doc_id for row in rows
    }
    assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }


def test_blocks_contain_150_percent_of_retained_word_count(spark, corpus, output):
    blocks = corpus_pipeline.run(spark, corpus, output=str(output)).collect()
    retained_docs = read_stage_rows(output, 4)
    n_retained_words = sum(len(brute_force.words(doc["text"])) for doc in retained_docs)
    n_output_words = sum(len(brute_force.words(block.text)) for block in blocks)
    assert n_output_words == pytest.approx(1.5 * n_retained_words, abs=10)
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        doc["doc_id"] for doc in retained_docs
    }


def test_applies_every_stage_and_resumes_after_interruption(
    spark, tmp_path, output, monkeypatch
):
    clean_texts = [generate_text(seed, 120) for seed in range(200)]
    item_text = generate_text(900, 20)
    low_quality_texts = [
        generate_text(seed, 60).replace(" ", "### ") for seed in range(200, 240)
    ]
    texts_to_drop = [
        clean_texts[0],
        replace_words(clean_texts[1], {60}, "e"),
        f"{generate_text(901, 80)} {item_text}",
        "too short",
    ]
    texts = [
        *clean_texts,
        f"{generate_text(902, 50)} jo@example.org",
        *low_quality_texts,
        *texts_to_drop,
    ]
    folder = write_corpus(
        tmp_path,
        documents=[
            (i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)
        ],
        labels=[(i, int(i <= 200), 0) for i in range(230)],
        benchmark=[(1, item_text)],
    )

    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, output=str(output))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, interrupt) for name, _ in stages[:2]] + stages[2:],
    )
    output_text = " ".join(
        row.text
        for row in corpus_pipeline.run(spark, folder, output=str(output)).collect()
    )

    ids_by_stage = [
        sorted(doc["doc_id"] for doc in read_stage_rows(output, stage_number))
        for stage_number in range(1, 5)
    ]
    retained_ids = list(range(201))
    assert ids_by_stage == [
        [*retained_ids, 241, 242, 243],
        [*retained_ids, 243],
        retained_ids,
        retained_ids,
    ]
    assert all(doc["n_chars"] == len(doc["text"]) for doc in read_stage_rows(output, 4))
    assert (
        "[EMAIL]" in output_text and "@" not in output_text and "#" not in output_text
    )
