from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm.arrays import concat_ranges
from loanlake.llm.queries import repeated_passages
from loanlake.llm.radix_sort import group_equal_prefixes, leading_digits
from loanlake.llm.repeats import remove_repeated_substrings
from loanlake.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_documents_df, generate_text

repetitive_texts = st.lists(
    st.lists(st.sampled_from(["a", "b", "\n", "é", "abcabcabc"])).map("".join),
    min_size=1,
)


def assert_removes_all_repeats(spark, texts, window_bytes, **options):
    actual = sorted(
        remove_repeated_substrings(
            make_documents_df(spark, texts), window_bytes=window_bytes, **options
        ).collect()
    )
    assert [row[1:] for row in actual] == list(
        brute_force.remove_repeated_spans(texts, window_bytes)
    )


def test_repeated_passages_matches_brute_force(spark, corpus, rows_of):
    docs = rows_of(corpus, "documents")
    results = brute_force.remove_repeated_spans([doc["text"] for doc in docs], 200)
    expected = (
        (
            doc["doc_id"],
            size,
            size - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for doc, (size, spans, deduplicated) in zip(docs, results)
    )
    assert_same_rows(repeated_passages(spark, corpus).collect(), expected)


def test_keeps_repeats_below_window_size_and_may_split_multibyte_characters(spark):
    exact, short, prefix = (
        generate_text(seed, 99)[:size] for seed, size in enumerate((200, 199, 199))
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        short,
        short,
        prefix + "é",
        prefix + "è",
    ]
    assert_removes_all_repeats(spark, texts, 200)


def test_removes_all_repeats_when_oversized_buckets_need_multiple_passes(spark):
    passage = generate_text(0, 60)
    line = generate_text(1, 20)
    texts = [
        f"{generate_text(i, i % 50)} {passage} {generate_text(-i, 30)} {line} {i}"
        for i in range(2, 120)
    ]
    texts += (
        [passage] * 30 + ["ab" * (90 + i) + str(i) for i in range(30)] + ["z" * 5000]
    )
    assert_removes_all_repeats(spark, texts, 200, bucket_bytes=2000)


@pytest.mark.parametrize("window", [1, 13])
def test_removes_repeats_with_short_windows(spark, window):
    assert_removes_all_repeats(
        spark, [generate_text(seed, 30, 9) for seed in range(20)] + ["Q"], window
    )


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(1, 20), st.data())
def test_runs_cover_each_window_once_and_equal_windows_share_leading_digit(
    strings, window_bytes, data
):
    runs = leading_digits(
        TextBatch(pa.array(strings)),
        window_bytes,
        data.draw(st.integers(1, window_bytes)),
    )
    encoded_texts = [text.encode() for text in strings]
    covered = []
    digit_by_window = {}
    for doc_index, start, count, digit, _ in zip(*runs):
        for offset in range(start, start + count):
            covered.append((doc_index, offset))
            assert (
                digit_by_window.setdefault(
                    encoded_texts[doc_index][offset : offset + window_bytes], digit
                )
                == digit
            )
    assert covered == [
        (i, offset)
        for i, text in enumerate(encoded_texts)
        for offset in range(len(text) - window_bytes + 1)
    ]


@settings(deadline=None, database=None)
@given(repetitive_texts, st.integers(1, 20))
def test_radix_sort_returns_repeated_windows_in_sorted_order(strings, depth):
    texts = TextBatch(pa.array(strings))
    suffixes = concat_ranges(texts.bounds[:-1], (texts.sizes - depth + 1).clip(0))
    window_counts = Counter(texts.raw[start : start + depth] for start in suffixes)
    repeated, group_starts = group_equal_prefixes(texts, suffixes, depth)
    actual = [texts.raw[start : start + depth] for start in repeated]
    assert actual == sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )
    assert [actual[index] for index in group_starts] == sorted(set(actual))
