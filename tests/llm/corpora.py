"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, which may collide with columns of an input table.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "key",
    "digest",
    "size",
    "kept",
    "n_words",
    "spans",
    "count",
    "score",
    "a.b",
)

_LONG, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnsrl")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_words(text: str, positions, prefix: str) -> str:
    """Replace the words at ``positions`` with new tokens that start with ``prefix``."""
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_documents_df(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)), _LONG), "text": pa.array(texts, _TEXT)}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def write_corpus(folder, **tables) -> str:
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(rows), _TEXT)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build_edge_case_corpus() -> dict[str, list[tuple]]:
    item_text = generate_text(1, 30)
    base_text = generate_text(2, 200)
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "One",
            "two words",
            "12345 678",
            "  ",
            "\0 a\0",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            replace_words(base_text, {50}, "a"),
            replace_words(base_text, range(0, 200, 9), "b"),
        ),
        f"{generate_text(3, 40)} {item_text.upper()}, {generate_text(4, 40)}",
        " ".join(item_text.split()[:13]),
        " ".join(item_text.split()[:12]),
        f"{generate_text(5, 2000)} {' '.join(item_text.split()[5:19])}",
        f"Ünïcode É é İ ß 日本語 😀 ﻿{generate_text(6, 30)} ann.b@mail.example.org 😀 10.0.0.1",
        f"{generate_text(7, 30)} 4111 1111 1111 1111, +1 (202) 555-0143 and 300.1.1.1 the short item",
        "same line\n\n  \nsame line\r\nsame line\n  \nother line\n" * 3,
        "la " * 3000,
        "x" * 150_000,
        generate_text(8, 120_000),
        *(generate_text(seed, 60) for seed in range(10, 40)),
    ]
    languages = ("en", "de", None)
    sources = ("b", "a", None, "B", "é", "", "a")
    documents = [
        (i, text, languages[i % 3], sources[i % 7], None if i % 5 else 1)
        for i, text in enumerate(texts)
    ]
    documents += [
        documents[14],
        documents[30],
        (31, generate_text(50, 60), "en", "a", 0),
        (-7, base_text, "en", "a", 0),
    ]
    documents += [
        (None, text, None, None, None)
        for text in (None, base_text, item_text, generate_text(51, 60))
    ]
    documents += [(99, None, "en", "only empty", 0)]
    return {
        "documents": documents,
        "benchmark": [
            *(
                (9, item_text),
                (10, item_text),
                (10, item_text),
                (3, "Short, ITEM!"),
                (4, "one"),
                (5, None),
            ),
            *((6, "?!"), (None, "two words"), (7, "la " * 20)),
        ],
        "labels": [
            *((i, i % 2, i % 3 // 2) for i in range(50)),
            (3, 0, 1),
            (None, 1, 1),
            (51, None, None),
        ],
        "pages": [
            *(
                (1, None, None),
                (2, "u", ""),
                (3, "u", "<p>Twice"),
                (3, "u", "<p>Twice"),
            ),
            (None, "u", f"<article><p>{generate_text(9, 100_000)}"),
        ],
    }
