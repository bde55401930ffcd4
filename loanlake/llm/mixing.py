"""Mix sources by target weight into shuffled shards of fixed-length blocks, using only Spark SQL.

1. Shuffle each source's documents and pack their words contiguously into blocks.
2. Generate one ticket (a placeholder row) per block needed to reach each source's target, and
   assign tickets to output shard slots with a pseudorandom permutation. Per-shard source counts are
   thus multinomial, conditioned on the totals, so every source meets its target within its cap.
3. Map each source's slots, in output order, to a permutation of its block numbers, reshuffled every
   epoch. Blocks are therefore sampled without replacement within an epoch.
4. Join blocks to slots on the block number.

No step moves a whole source into one task or collects the sources or shards to the driver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlake.llm.corpus import settled
from loanlake.operators.joins import broadcast_if_small
from loanlake.operators.ordering import with_global_row_number, range_partition_and_sort

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 256


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture. Holds metadata only, no text.

    ``sources``: source, weight, source_size, target. ``placed``: one row per document, with its
    word ``offset`` within its source. ``slots``: shard, slot, source_no, block, and ``n_words``,
    the number of words the slot reads from the block.
    """

    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each document, as ``taken``.

        The other columns are doc_id, source, size, source_size and target.
        """
        block_start = col("block") * self.block_words
        overlap = least(
            block_start + col("n_words"), col("offset") + col("size")
        ) - greatest(block_start, col("offset"))
        doc_totals = (
            self._by_block(self.placed)
            .join(self.slots, ["source_no", "block"])
            .groupBy("row_no")
            .agg(F.sum(greatest(overlap, lit(0))).alias("taken"))
        )
        return (
            self.placed.join(doc_totals, "row_no", "left")
            .join(self.sources, "source_no")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
            )
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the output blocks, one row per slot, from the ``docs`` used to create the plan.

        Columns: shard, slot, source, block, n_words, ``doc_ids``, ``doc_words`` (words per
        document) and ``text`` (words separated by spaces, documents by newlines). Only a source's
        last block and the block that completes its target may be partial.
        """
        texts = docs.select(_document_key(docs), "text").dropDuplicates(["key"])
        relative_start = col("block") * self.block_words - col("offset")
        offset_in_doc = greatest(relative_start, lit(0))
        offset_in_block = greatest(-relative_start, lit(0))
        word_count = least(
            col("size") - offset_in_doc, self.block_words - offset_in_block
        )
        words = F.slice(
            "words", (offset_in_doc + 1).cast("int"), word_count.cast("int")
        )
        segment = struct(
            offset_in_block.alias("place"),
            word_count.alias("count"),
            col("key.doc_id"),
            array_join(words, " ").alias("text"),
        )
        tokenized_docs = self.placed.join(texts, "key").withColumn(
            "words", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
        )
        packed_blocks = (
            self._by_block(tokenized_docs.drop("text"))
            .select("source_no", "block", segment.alias("piece"))
            .repartition("source_no", "block")
            .groupBy("source_no", "block")
            .agg(sort_array(collect_list("piece")).alias("pieces"))
        )
        n_words = col("n_words")

        def count_used_words(segment: Column) -> Column:
            return least(segment["count"], n_words - segment.place).cast("int")

        def truncate_text(segment: Column) -> Column:
            return call_function(
                "substring_index", segment.text, lit(" "), count_used_words(segment)
            )

        return (
            self.slots.join(self.sources.select("source_no", "source"), "source_no")
            .join(packed_blocks, ["source_no", "block"])
            .withColumn(
                "pieces", F.filter("pieces", lambda segment: segment.place < n_words)
            )
            .select(
                "shard",
                "slot",
                "source",
                "block",
                "n_words",
                col("pieces.doc_id").alias("doc_ids"),
                transform("pieces", count_used_words).alias("doc_words"),
                array_join(transform("pieces", truncate_text), "\n").alias("text"),
            )
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        first_block = expr(f"offset DIV {self.block_words}")
        last_block = expr(f"(offset + size - 1) DIV {self.block_words}")
        return df.filter("size > 0").withColumn(
            "block", explode(sequence(first_block, last_block))
        )


def cycling_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a :func:`plan_mixture` weight function that cycles ``weights`` in source name order."""
    return lambda _, source_no: lit([float(weight) for weight in weights])[
        source_no % len(weights)
    ]


def plan_mixture(
    docs: DataFrame,
    weight_fn: Callable[[Column, Column], Column],
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``docs`` (doc_id, source, text) with ``budget`` times their word count.

    ``weight_fn`` maps a source's name and number to its weight; sources are numbered from 0 in code
    point order, nulls last. The budget is allocated by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    Each source contributes its target, rounded to a whole word. The plan is deterministic for the
    given rows and ``seed``, regardless of partitioning.

    Null or blank text has size 0 and contributes nothing; null or negative weights count as 0. A
    null source is treated like any other. Duplicate rows and rows with a null id each count as a
    separate document. Other columns are ignored, and empty input produces an empty mixture.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or budget < 0:
        raise ValueError(
            "blocks, shards and epochs must be positive, and the budget not negative"
        )
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = settled(docs.select(_document_key(docs), word_count.alias("size")))
    source_sizes = doc_sizes.groupBy("key.source").agg(
        F.sum("size").alias("source_size")
    )
    flagged_sources = source_sizes.withColumn("is_null", isnull("source"))
    numbered_sources = with_global_row_number(
        flagged_sources, ["is_null", "source"], "source_no"
    ).drop("is_null")
    raw_weight = weight_fn(col("source"), col("source_no")).cast("double")
    weighted_sources = settled(
        numbered_sources.withColumn("weight", greatest(raw_weight, lit(0.0)))
    )
    sources = broadcast_if_small(
        _with_targets(weighted_sources, budget, max_epochs), weighted_sources.count()
    )

    source_lookup = sources.select(struct("source").alias("name"), "source_no")
    hashed_docs = doc_sizes.join(
        source_lookup, struct("key.source") == col("name")
    ).select("source_no", xxhash64("key", lit(seed)).alias("lot"), "key", "size")
    doc_offsets = settled(
        _with_cumulative_offset(
            hashed_docs, ["lot", "key"], "size", within=["source_no"]
        )
    )
    slots = _fill_slots(sources, block_words, shard_blocks, seed)
    return Mixture(sources, doc_offsets.drop("lot"), settled(slots), block_words)


def permute_index(index: Column, size: Column, *key_cols: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``size`` - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any size and needs no
    lookup table. Each round pairs up the values and swaps about half of the pairs.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_no, *key_cols), size) - value, size)
        should_swap = xxhash64(greatest(value, partner), round_no, *key_cols) < 0
        return when(should_swap, partner).otherwise(value)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _document_key(docs: DataFrame) -> Column:
    text_hash = xxhash64(docs["text"]).alias("text_hash")
    return struct(docs["doc_id"], docs["source"], text_hash).alias("key")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (words_per_weight * weight >= cap)
        capped_words = F.sum(when(is_capped, cap).otherwise(0))
        stats = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (budget * F.sum("source_size") - capped_words).alias("left"),
            # Sum as decimal so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(38, 15)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_capped <= n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = stats.left / float(stats.open_weight)
        n_capped = stats.n_capped


def _with_cumulative_offset(
    df: DataFrame, order_by: Sequence[str], value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a unique ``row_no`` and ``offset``, the exclusive prefix sum of ``value_col`` per group.

    Running totals are computed within each range partition, then shifted by the subtotals of the
    group's preceding partitions, which take only one row each.
    """
    sorted_df = range_partition_and_sort(df, [*within, *order_by])
    partition_cols = [*within, "_range"]
    partition_offset = F.sum("_part").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - col("_part")
    subtotals = sorted_df.groupBy(*partition_cols).agg(F.sum(value_col).alias("_part"))
    local_offset = F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("_id")
    ) - col(value_col)
    return sorted_df.join(
        subtotals.withColumn("_start", partition_offset), partition_cols
    ).select(
        *df.columns,
        col("_id").alias("row_no"),
        (col("_start") + local_offset).alias("offset"),
    )


def _fill_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    quotas = (
        sources.select(
            "source_no", "source_size", F.round("target").cast("long").alias("goal")
        )
        .filter("goal > 0")
        .withColumn("n_blocks", ceil(col("source_size") / block_words))
        .withColumn(
            "quota",
            expr(
                f"goal DIV source_size * n_blocks + ceil(goal % source_size / {block_words})"
            ),
        )
    )
    assignments = settled(_assign_tickets_to_shards(quotas, shard_blocks, seed))
    counts = assignments.groupBy("source_no", "shard").count()
    rank_in_shard = (
        row_number().over(Window.partitionBy("source_no", "shard").orderBy("slot")) - 1
    )
    index_in_epoch = col("turn")
    n_full_blocks = expr(f"source_size DIV {block_words}")
    shuffled_block = permute_index(
        index_in_epoch, n_full_blocks, lit(seed), col("source_no"), col("epoch")
    )
    epoch_words = least(
        col("source_size"), col("goal") - col("epoch") * col("source_size")
    )
    return (
        assignments.join(
            _with_cumulative_offset(counts, ["shard"], "count", ["source_no"]),
            ["source_no", "shard"],
        )
        .withColumn("draw", col("offset") + rank_in_shard)
        .withColumns(
            {"epoch": expr("draw DIV n_blocks"), "turn": expr("draw % n_blocks")}
        )
        .select(
            "shard",
            "slot",
            "source_no",
            # A source's trailing partial block always comes last in each epoch.
            when(index_in_epoch < n_full_blocks, shuffled_block)
            .otherwise(index_in_epoch)
            .alias("block"),
            least(lit(block_words), epoch_words - index_in_epoch * block_words).alias(
                "n_words"
            ),
        )
    )


def _assign_tickets_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per ticket, with its pseudorandomly assigned ``shard`` and ``slot``."""
    n_tickets = quotas.agg(F.sum("quota")).first()[0] or 1
    last_ticket = col("quota") - 1
    global_slot = permute_index(
        col("offset") + col("ticket"), lit(n_tickets), lit(seed)
    )
    return (
        _with_cumulative_offset(quotas, ["source_no"], "quota")
        .withColumn(
            "first", explode(sequence(lit(0), last_ticket, lit(_TICKETS_PER_ROW)))
        )
        .repartition("source_no", "first")
        .withColumn(
            "ticket",
            explode(
                sequence(
                    "first", least(col("first") + _TICKETS_PER_ROW - 1, last_ticket)
                )
            ),
        )
        .withColumn("place", global_slot)
        .selectExpr(
            *quotas.columns,
            f"place DIV {shard_blocks} AS shard",
            f"place % {shard_blocks} AS slot",
        )
    )
