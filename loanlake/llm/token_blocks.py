"""Encode a corpus as compressed blocks of word ids, using under two bytes per token.

Each block holds whole documents and has its own dictionary. Only the dictionaries are joined to the
vocabulary, so a frequent word contributes one row per block and the vocabulary can be any size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from loanlake.llm.arrays import sizes_to_offsets, concat_ranges
from loanlake.llm.corpus import freeing_shuffles, settled, staged
from loanlake.llm.texts import to_list_array, split_batches
from loanlake.operators.ordering import with_global_row_number

UNKNOWN_WORD_ID = 0


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary whose ``words`` table has the columns word, count and word_id.

    Ids start at 1 in descending order of count. The empty word is the end-of-text token.
    """

    words: DataFrame
    n_words: int
    n_tokens: int


@dataclass(frozen=True)
class EncodedCorpus:
    blocks: DataFrame
    vocabulary: Vocabulary


class Block:
    """One decoded row of :attr:`EncodedCorpus.blocks`.

    ``tokens`` are indices into the ascending ``word_ids``; ``counts`` holds their vocabulary counts.
    """

    def __init__(self, batch: pa.Table | pa.RecordBatch, row: int):
        self.number = batch["block"][row].as_py()
        self.doc_ids = batch["doc_ids"][row].values
        self.lengths, self.learned = unpack(batch["docs"][row].as_buffer())
        self.word_ids, self.counts = unpack(batch["dictionary"][row].as_buffer())
        (self.tokens,) = unpack(batch["tokens"][row].as_buffer(), np.int32)
        self.bounds = sizes_to_offsets(self.lengths)

    def is_learned(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training documents."""
        return np.repeat(self.learned > 0, self.lengths)

    def first_tokens(self, count: int) -> np.ndarray:
        """Return the positions of each document's first ``count`` tokens."""
        return concat_ranges(self.bounds[:-1], np.minimum(self.lengths, count))

    def ngrams(self, order: int) -> np.ndarray:
        """Return one n-gram column per token, starting at the preceding token.

        Documents are padded on both sides with the end-of-text token.
        """
        ngrams = np.stack(
            [np.roll(self.tokens, 1 - position) for position in range(order)]
        )
        end_token = self.tokens[-1]
        for previous, current in zip(ngrams[1:], ngrams[2:]):
            current[previous == end_token] = end_token
        return ngrams


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(batch, row) for batch in batches for row in range(len(batch)))


def encode_corpus(
    docs: DataFrame,
    *,
    learn_from: Column | bool = True,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = 6 << 20,
) -> EncodedCorpus:
    """Encode each of ``docs`` (doc_id, text) as ASCII-lowercased words plus an end-of-text token.

    If no ``vocabulary`` is given, one is built from the rows where ``learn_from`` is true. A null
    text yields only the end-of-text token. Every row is a separate document regardless of its id,
    and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    base_schema = f"doc_ids array<{id_type}>, docs binary, tokens binary"
    is_train = coalesce(lit(learn_from), lit(False)).alias("learned")
    tokenised = docs.select("doc_id", is_train, "text").mapInArrow(
        lambda batches: map(_tokenise, _coalesce_batches(batches, block_bytes)),
        f"{base_schema}, words array<string>, counts array<int>",
    )
    with staged(tokenised.withColumn("block", monotonically_increasing_id())) as blocks:
        vocabulary = vocabulary or _count_words(blocks)
        entries = settled(
            blocks.select("block", posexplode("words").alias("place", "word"))
            .join(vocabulary.words, "word")
            .select("block", "place", "word_id", "count")
            .groupBy("block")
            .applyInArrow(_pack_entries, "block long, entries binary")
        )
        encoded = settled(
            blocks.drop("words", "counts")
            .join(entries, "block", "left")
            .mapInArrow(
                _remap_token_ids, f"block long, {base_schema}, dictionary binary"
            )
        )
    return EncodedCorpus(encoded, vocabulary)


def pack(numbers: np.ndarray) -> bytes:
    """Split a 2-D array of non-negative integers into byte planes and compress it with zstd."""
    byte_width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.empty((byte_width, *numbers.shape), np.uint8)
    for byte_index, plane in enumerate(planes):
        np.right_shift(numbers, 8 * byte_index, out=plane, casting="unsafe")
    return np.array(planes.shape, "<i4").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: pa.Buffer | bytes, dtype=np.int64) -> np.ndarray:
    shape = np.frombuffer(packed, "<i4", 3)
    content = pa.decompress(packed[12:], int(shape.prod()), "zstd")
    *lower_planes, numbers = np.frombuffer(content, np.uint8).reshape(shape)
    numbers = numbers.astype(dtype)
    for plane in reversed(lower_planes):
        numbers <<= 8
        numbers |= plane
    return numbers


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in split_batches(batches, "text"):
        pending.append(batch)
        if (pending_bytes := pending_bytes + batch.nbytes) >= block_bytes:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _tokenise(docs: pa.Table) -> pa.RecordBatch:
    text = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"].fill_null("")))
    # A trailing space makes the split emit the empty end-of-text token; empty texts yield only that.
    terminated = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(text, "", " "))
    word_lists = pc.ascii_split_whitespace(terminated)
    lengths = pc.list_value_length(word_lists).to_numpy()
    is_train = docs["learned"].to_numpy()
    encoded = pc.list_flatten(word_lists).combine_chunks().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    n_words = len(encoded.dictionary)
    counts = np.bincount(tokens[np.repeat(is_train, lengths)], minlength=n_words)
    return pa.record_batch(
        {
            "doc_ids": to_list_array([len(docs)], docs["doc_id"].combine_chunks()),
            "docs": [pack(np.stack([lengths, is_train]))],
            "tokens": [pack(tokens[None])],
            "words": to_list_array([n_words], encoded.dictionary),
            "counts": to_list_array([n_words], counts.astype(np.int32)),
        }
    )


def _count_words(blocks: DataFrame) -> Vocabulary:
    counts = (
        blocks.select(inline(arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    with freeing_shuffles(blocks.sparkSession):
        with_sort_key = counts.withColumn("rarity", -col("count"))
        ranked = with_global_row_number(with_sort_key, ["rarity", "word"], "rank")
    words = settled(ranked.select("word", (col("rank") + 1).alias("word_id"), "count"))
    n_words, n_tokens = words.agg(F.count("*"), F.sum("count")).first()
    return Vocabulary(words, n_words, n_tokens or 0)


def _pack_entries(entries: pa.Table) -> pa.Table:
    columns = np.stack(
        [entries[name].to_numpy() for name in ("place", "word_id", "count")]
    )
    by_word_id = columns[:, np.argsort(columns[1])]
    return pa.table({"block": entries["block"][:1], "entries": [pack(by_word_id)]})


def _remap_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remap each block's tokens to a dictionary sorted by word id, with unknown words at index 0."""
    for batch in batches:
        for row, packed in enumerate(batch["entries"]):
            entries = (
                unpack(packed.as_buffer())
                if packed.is_valid
                else np.zeros((3, 0), np.int64)
            )
            tokens = unpack(batch["tokens"][row].as_buffer())
            index_map = np.zeros(tokens.max() + 1, np.int32)
            index_map[entries[0]] = 1 + np.arange(entries.shape[1])
            dictionary = np.hstack([[[UNKNOWN_WORD_ID], [0]], entries[1:]])
            yield pa.record_batch(
                {
                    name: batch[name][row : row + 1]
                    for name in ("block", "doc_ids", "docs")
                }
                | {
                    "tokens": [pack(index_map[tokens])],
                    "dictionary": [pack(dictionary)],
                }
            )
