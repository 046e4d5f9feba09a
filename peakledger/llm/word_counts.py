"""Exact word counts and count ratios for operators that compare frequencies."""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.llm.batches import TokenizedTexts, iter_row_chunks, initialize_workers
from peakledger.llm.texts import sanitize_text

# A task aggregates and flushes its partial counts once it has buffered this many rows.
_MAX_PENDING_ROWS = 1_000_000


def _count_chunk_words(
    batch: pa.RecordBatch, texts: list[bytes], groups: Sequence[str], spelling: bytes
) -> pa.Table:
    group_codes = np.column_stack(
        [batch[name].dictionary_encode().indices.to_numpy() for name in groups]
    )
    _, first_rows, group_ids = np.unique(
        group_codes, axis=0, return_index=True, return_inverse=True
    )
    words = TokenizedTexts(texts, spelling)
    vocab_size = max(len(words.vocabulary), 1)

    doc_word_keys, term_counts = np.unique(
        words.texts * vocab_size + words.ids, return_counts=True
    )
    group_word_keys, key_indices = np.unique(
        group_ids[doc_word_keys // vocab_size] * vocab_size
        + doc_word_keys % vocab_size,
        return_inverse=True,
    )
    return pa.table(
        {
            **{
                name: batch[name].take(first_rows[group_word_keys // vocab_size])
                for name in groups
            },
            "word": pa.array(words.vocabulary, pa.string()).take(
                group_word_keys % vocab_size
            ),
            "count": np.bincount(key_indices, term_counts).astype(np.int64),
            "documents": np.bincount(key_indices),
        }
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch], groups: Sequence[str], spelling: bytes
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by(
            [*groups, "word"], use_threads=False
        )
        totals = by_word.aggregate([("count", "sum"), ("documents", "sum")])
        return totals.rename_columns(
            {"count_sum": "count", "documents_sum": "documents"}
        ).to_batches()

    pending = []
    for batch, texts in iter_row_chunks(batches):
        pending.append(_count_chunk_words(batch, texts, groups, spelling))
        if sum(map(len, pending)) >= _MAX_PENDING_ROWS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def count_words(docs: DataFrame, groups: Sequence[str], spelling: bytes) -> DataFrame:
    """Return the term frequency (``count``) and document frequency (``documents``) per ``word`` and group.

    ``groups`` must name non-null string columns. Counts are pre-aggregated map-side, so even the most frequent word
    is shuffled only a few times per task and group. The result is partitioned by word, so aggregating a word across
    groups needs no second shuffle.
    """
    initialize_workers(docs.sparkSession)
    schema = ", ".join(
        [
            *(f"{name} string" for name in groups),
            "word string, count long, documents long",
        ]
    )
    return (
        docs.select(*groups, sanitize_text("text").alias("text"))
        .mapInArrow(
            partial(_count_partition_words, groups=groups, spelling=spelling), schema
        )
        .repartition("word")
        .groupBy(*groups, "word")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def floor_ratio(numerators: Sequence[Column], denominators: Sequence[Column]) -> Column:
    """Floor-divide one product of positive integers by another. Each product may have up to 38 digits."""

    def divide_products(
        multiply: Callable[[Column, Column], Column], dtype: str
    ) -> Column:
        products = (
            reduce(multiply, (factor.cast(dtype) for factor in factors))
            for factors in (numerators, denominators)
        )
        return F.call_function("div", *products)

    # Decimal arithmetic is slow, so fall back to it only when a product overflows 64 bits.
    return F.coalesce(
        divide_products(F.try_multiply, "long"),
        divide_products(operator.mul, "decimal(38, 0)"),
    )
