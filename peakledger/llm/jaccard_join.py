"""Near-duplicate detection: an exact self-join of documents on the Jaccard similarity of word n-grams (shingles).

1. Deduplicate exact copies and sort each shingle set by ascending document frequency. Two similar sets must then
   share one of their first few shingles, the prefix.
2. Partition the candidate sets into blocks of bounded size, co-locating most near duplicates.
3. Pre-cluster near duplicates that span several blocks by joining within each block, under two independent blocking
   passes. This connects most of a large cluster while shuffling only two copies of each set.
4. Join on prefix shingles to find the blocks where each set may have a match that it is not yet connected to.
5. Compare each such pair of blocks in one task, which applies the length, positional and suffix filters and verifies
   the remaining candidates. Previously compared pairs are skipped, so no pair is verified twice.
6. Return a spanning forest from each task instead of all matching pairs, and merge the forests in Spark.

The filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each
is an upper bound on a pair's overlap, so there are no false negatives. Near duplicates that differ only in words
unique to each text are joined as one set. Step 3 only prunes pairs within a component, so the components are exact.
It is skipped when counting links: each cluster is then compared pairwise, distributed over its block pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import null_to_false
from peakledger.llm.batches import (
    WHITESPACE_TRANSLATION,
    Columns,
    TokenizedTexts,
    distinct,
    offsets,
    parent_indices,
    apply_text_udf,
    chunk_slices,
    concat_ranges,
    releasing_memory,
    initialize_workers,
    iter_text_chunks,
)
from peakledger.llm.texts import sanitize_text
from peakledger.operators.components import find_component_roots
from peakledger.operators.keyed import salted_join, with_group_totals
from peakledger.operators.sieve import split_by_candidate_keys
from peakledger.sources.scratch import materialize, new_scratch_path, working_space

# Number of segments that the suffix filter splits each suffix into, starting at the first common token.
SUFFIX_PARTS = 4
# Limit on the array elements allocated by one batch of the join or the verification.
_BATCH_SIZE = 1 << 19

_TEXTS_SCHEMA = "key binary, packed_text binary, copies long, first_doc_id long"
_COUNTS_SCHEMA = "shard int, bucket int, endings array<int>, counts array<int>"
_TOTALS_SCHEMA = "asking_shard int, bucket int, totals array<int>"
_SETS_SCHEMA = (
    "key binary, copies long, first_doc_id long, text_id long, set_key binary, size long, "
    "shingles array<long>, counts array<int>"
)
_LINKS_SCHEMA = "set_id long, connected_to long, links long"


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. Documents are linked if their sets of ``shingle_words``-grams reach ``similarity``.

    Shingles are counted in shards of about ``shard_bytes`` of text. A block is limited to about ``block_sets`` sets
    or ``block_shingles`` shingles. These three settings bound per-task work and memory, and never affect the result.
    Larger shards shuffle their counts in fewer rows, but a shard needs about 20 times its size in worker memory.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    shard_bytes: int = 4 << 20
    block_sets: int = 400
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.shard_bytes,
            self.block_sets,
            self.block_shingles,
        )
        if not 0 < self.similarity <= 1 or min(sizes) < 1:
            raise ValueError(
                "The similarity must be above 0 and at most 1, and all sizes must be positive"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


# Frequency-ordered shingle sets


def _normalize_text(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def _content_hash(normalized_text: bytes) -> bytes | None:
    """Return a 128-bit hash of text normalized for whitespace and ASCII case, or None if it has no words."""
    return xxhash.xxh3_128_digest(normalized_text) if normalized_text else None


def _text_keys(texts: list[bytes]) -> Columns:
    return {"key": [_content_hash(_normalize_text(text)) for text in texts]}


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch, so that even a heavily duplicated text is shuffled once per batch."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        keys, compressed = [], {}
        for text in (
            _normalize_text(text)
            for chunk in iter_text_chunks(batch["text"])
            for text in chunk
        ):
            keys.append(key := _content_hash(text))
            if key not in compressed:
                compressed[key] = compressor.compress(text)
        doc_keys = pa.table(
            {"key": pa.array(keys, pa.binary()), "doc_id": batch["doc_id"]}
        )
        grouped = doc_keys.group_by("key", use_threads=False).aggregate(
            [([], "count_all"), ("doc_id", "min")]
        )
        columns = {
            "key": grouped["key"],
            "packed_text": pa.array(
                [compressed[key] for key in grouped["key"].to_pylist()], pa.binary()
            ),
            "copies": grouped["count_all"],
            "first_doc_id": grouped["doc_id_min"],
        }
        yield from pa.table(columns).to_batches()


def _shingle_shard(
    shard: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's sorted distinct shingle hashes, and its (text index, shingle index) pairs as two arrays."""
    texts = list(
        map(zstandard.ZstdDecompressor().decompress, shard["packed_text"].to_pylist())
    )
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    starts, hashes = words.ngrams(n)
    short_indices = np.flatnonzero(words.counts < n)
    short_hashes = np.array(
        [xxhash.xxh3_64_intdigest(texts[i]) for i in short_indices], np.uint64
    )
    hashes, shingle_indices = np.unique(
        np.concatenate([hashes, short_hashes]).view(np.int64), return_inverse=True
    )
    pairs = distinct(
        np.concatenate([words.texts[starts], short_indices]) * len(hashes)
        + shingle_indices
    )
    return hashes, *np.divmod(pairs, len(hashes))


@releasing_memory
def _count_shard_shingles(shard: pa.Table, n: int, buckets: int) -> pa.Table:
    """Count a shard's shingles, bucketing by the high 32 bits of each hash and shuffling only the low 32 bits.

    Shingles that collide on both bucket and low bits are counted together. This can only overestimate a frequency,
    does so consistently across shards, and any global ordering gives the same join result.
    """
    hashes, _, shingle_indices = _shingle_shard(shard, n)
    bucket_ids, lengths = np.unique(
        (((hashes >> 32) + 2**31) * buckets) >> 32, return_counts=True
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "endings": pa.ListArray.from_arrays(
                offsets(lengths), hashes.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                offsets(lengths), np.bincount(shingle_indices).astype(np.int32)
            ),
        }
    )


@releasing_memory
def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    low_bits = bucket["endings"].combine_chunks()
    counts = bucket["counts"].combine_chunks()
    _, shingle_indices = np.unique(low_bits.flatten().to_numpy(), return_inverse=True)
    totals = (
        np.bincount(shingle_indices, counts.flatten().to_numpy())
        .clip(max=2**31 - 1)
        .astype(np.int32)
    )
    totals_by_shard = pa.ListArray.from_arrays(
        offsets(low_bits.value_lengths()), totals[shingle_indices]
    )
    return pa.table(
        {
            "asking_shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "totals": totals_by_shard,
        }
    )


@releasing_memory
def _sort_shard_shingles(
    shard: pa.Table, answers: pa.Table, n: int, similarity: Fraction
) -> pa.Table:
    shard = shard.sort_by("key")
    numerator, denominator = similarity.as_integer_ratio()
    hashes, text_indices, shingle_indices = _shingle_shard(shard, n)
    doc_freqs = (
        answers.sort_by("bucket")["totals"]
        .combine_chunks()
        .flatten()
        .to_numpy()[shingle_indices]
    )
    sizes = np.bincount(text_indices)
    n_shared = np.bincount(text_indices[doc_freqs > 1], minlength=len(sizes))
    can_link = n_shared * denominator >= sizes * numerator
    selected = np.flatnonzero((doc_freqs > 1) & can_link[text_indices])
    selected = selected[
        np.lexsort(
            (shingle_indices[selected], doc_freqs[selected], text_indices[selected])
        )
    ]
    shingles = hashes[shingle_indices[selected]]
    bounds = offsets(n_shared * can_link)

    set_keys = shard["key"].to_pylist()
    for i in np.flatnonzero(
        n_shared * denominator >= (2 * sizes - n_shared) * numerator
    ):
        set_keys[i] = xxhash.xxh3_128_digest(
            shingles[bounds[i] : bounds[i + 1]], seed=int(sizes[i])
        )
    return pa.table(
        {
            **{name: shard[name] for name in ("key", "copies", "first_doc_id")},
            "text_id": (shard["shard"][0].as_py() << 32) + np.arange(len(sizes)),
            "set_key": pa.array(set_keys, pa.binary()),
            "size": sizes,
            "shingles": pa.ListArray.from_arrays(bounds, shingles),
            "counts": pa.ListArray.from_arrays(bounds, doc_freqs[selected]),
        }
    )


def build_shingle_sets(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per distinct text: ``key``, ``copies``, ``first_doc_id``, a unique ``text_id`` and set ``size``.

    ``shingles`` holds 64-bit hashes sorted by ``counts`` (the number of distinct texts containing each), then by
    value. Shingles unique to one text would sort first and can never match, so they are dropped. If too few remain
    to reach the similarity threshold with any set, both arrays are empty.

    Equal-sized texts that differ only in their unique shingles, such as form letters with serial numbers, are
    equally similar to every other text. If they are also similar to each other, they share a ``set_key`` and are
    joined as one set.

    Shingle counts are pre-aggregated per shard, summed per hash bucket and joined back to the shards. This limits
    skew: even a shingle found in a third of the corpus reaches its bucket only once per shard. Shard and bucket
    assignment depends only on content, so task retries are deterministic.
    """
    spark = docs.sparkSession
    n = settings.shingle_words
    threshold = settings.threshold
    initialize_workers(spark)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / settings.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    texts = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
        .mapInArrow(_deduplicate_batches, _TEXTS_SCHEMA)
        .filter(F.col("key").isNotNull())
        .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int"))
        .repartition("shard")
        .groupBy("shard", "key")
        .agg(
            F.min("packed_text").alias("packed_text"),
            F.sum("copies").alias("copies"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
    )
    counts = texts.groupBy("shard").applyInArrow(
        lambda shard: _count_shard_shingles(shard, n, n_shards), _COUNTS_SCHEMA
    )
    totals = counts.groupBy("bucket").applyInArrow(
        lambda bucket: _sum_bucket_counts(bucket), _TOTALS_SCHEMA
    )
    cogrouped = texts.groupBy("shard").cogroup(totals.groupBy("asking_shard"))
    return cogrouped.applyInArrow(
        lambda shard, answers: _sort_shard_shingles(shard, answers, n, threshold),
        _SETS_SCHEMA,
    )


# Prefix join


def _min_overlap(threshold: Fraction) -> Column:
    return F.ceil(F.col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each set a ``block``, plus ``first_block`` and ``second_block`` where a blocking key spans several blocks.

    Near duplicates differ in their rare shingles, but usually share the minimum and maximum hash of their frequent
    ones. The first blocking pass uses the minimum as its key and the second uses the maximum, so a set separated
    from its cluster in one pass can still be grouped with it in the other.
    """
    min_overlap = _min_overlap(settings.threshold)
    frequent = F.slice("shingles", -min_overlap, min_overlap)
    weight = F.greatest(
        F.size("shingles").cast("long") * settings.block_sets,
        F.lit(settings.block_shingles),
    )
    blocking_keys = F.posexplode(
        F.array(F.array_min(frequent), F.array_max(frequent))
    ).alias("deal", "anchor")
    keyed_sets = sets.select("set_id", weight.alias("share"), blocking_keys)

    n_blocks = F.ceil(
        F.sum("share") / (settings.block_sets * settings.block_shingles)
    ).alias("n_blocks")
    block = F.xxhash64("anchor", F.pmod(F.hash("set_id", "deal"), "n_blocks"))
    is_first_pass = F.col("deal") == 0
    is_multi_block = F.col("n_blocks") > 1
    return (
        with_group_totals(
            keyed_sets, ["deal", "anchor"], n_blocks, spread_by=["set_id"]
        )
        .groupBy("set_id")
        .agg(
            F.max(F.when(is_first_pass, block)).alias("block"),
            F.max(F.when(is_first_pass & is_multi_block, block)).alias("first_block"),
            F.max(F.when(~is_first_pass & is_multi_block, block)).alias("second_block"),
        )
    )


def _build_prefix_postings(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one posting per set and prefix ``shingle``, with the set's ``block`` and remaining length (``rest``).

    ``crowd`` is the set's ``root`` if that is the most frequent root in its block, and null otherwise, so each block
    has at most one distinct non-null ``crowd``.
    """
    n_stored, root = F.size("shingles"), F.col("root")
    prefix = F.slice("shingles", 1, n_stored - _min_overlap(threshold) + 1)
    dominant_root = F.when(
        root == F.mode(root, deterministic=True).over(Window.partitionBy("block")), root
    )
    return (
        sets.select(
            "set_id",
            "size",
            n_stored.cast("long").alias("listed"),
            prefix.alias("prefix"),
        )
        .join(
            assignments.select("set_id", "block", dominant_root.alias("crowd")),
            "set_id",
        )
        .select(
            "set_id",
            "size",
            "listed",
            "block",
            "crowd",
            F.posexplode("prefix").alias("position", "shingle"),
        )
        .select(
            "shingle",
            "block",
            "crowd",
            "set_id",
            "size",
            (F.col("listed") - F.col("position")).alias("rest"),
        )
    )


def _find_candidate_blocks(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(set_id, partner)`` for each ``partner`` block that may hold a match outside the set's ``crowd``.

    Postings are aggregated by block before the join, so even a hot shingle costs at most two rows per block: one for
    its most frequent ``crowd`` component (``main``), and one for all other sets. That component is never joined with
    itself. The length and positional filters use the partner block's best-case statistics.
    """
    numerator, denominator = threshold.as_integer_ratio()
    stats = F.struct(
        F.count("*").alias("sets"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.max("rest").alias("rest"),
        "crowd",
    )
    groups = (
        postings.groupBy("shingle", "block", "crowd")
        .agg(stats.alias("theirs"))
        .withColumn(
            "main",
            F.mode("crowd", deterministic=True).over(Window.partitionBy("shingle")),
        )
        .withColumn("is_main", null_to_false(F.col("crowd") == F.col("main")))
    )
    probe_flags = F.when(F.bool_and("is_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    block_pairs = (
        groups.groupBy("shingle", "block")
        .agg(probe_flags.alias("sought"))
        .select("shingle", "block", F.explode("sought").alias("is_main"))
        .join(
            groups.select(
                "shingle", "is_main", F.col("block").alias("partner"), "theirs"
            ),
            ["shingle", "is_main"],
        )
    )
    size = F.col("size")
    dominant_root = F.col("crowd")
    partner_stats = F.col("theirs")
    is_same_group = (F.col("block") == F.col("partner")) & dominant_root.eqNullSafe(
        partner_stats["crowd"]
    )
    max_overlap = F.least("rest", partner_stats["rest"])
    return (
        postings.join(block_pairs, ["shingle", "block"])
        .filter(
            ~null_to_false(dominant_root == partner_stats["crowd"])
            & (~is_same_group | (partner_stats["sets"] > 1))
        )
        .filter(partner_stats["max_size"] * denominator >= size * numerator)
        .filter(
            max_overlap * (numerator + denominator)
            >= (size + partner_stats["min_size"]) * numerator
        )
        .select("set_id", "partner")
        .distinct()
    )


class OrderedSets:
    """Frequency-ordered sets of the given ``sizes``, where only the last ``n_stored`` tokens of each can be shared.

    ``tokens`` concatenates those tokens for all sets, each set sorted by corpus frequency (``counts``), then by value.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        n_stored: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
    ):
        _, first_indices, token_ids = np.unique(
            tokens, return_index=True, return_inverse=True
        )
        self._n_ranks = len(first_indices)
        self._ranks = np.argsort(np.argsort(counts[first_indices], kind="stable"))[
            token_ids
        ]
        self._sizes = sizes
        self._owners = parent_indices(n_stored)
        self._ends = offsets(n_stored)[1:]
        self._entries = self._owners * self._n_ranks + self._ranks

    def similar_pairs(
        self,
        left: np.ndarray,
        right: np.ndarray,
        similarity: Fraction,
        skip_if_equal: Sequence[pa.Array] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs ``x < y`` with ``left[x]`` and ``right[y]`` whose Jaccard similarity reaches ``similarity``.

        Pairs that share a non-null value in any ``skip_if_equal`` column are skipped.
        """
        x, y = self.candidates(left, right, similarity)
        for labels in skip_if_equal:
            is_pending = (
                pc.not_equal(labels.take(x), labels.take(y))
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            x, y = x[is_pending], y[is_pending]
        is_similar = self._overlaps(x, y) >= self._needed_overlaps(x, y, similarity)
        return x[is_similar], y[is_similar]

    def candidates(
        self, left: np.ndarray, right: np.ndarray, similarity: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs that pass the prefix, length, positional and suffix filters."""
        n_remaining = self._ends[self._owners] - np.arange(len(self._owners))
        in_prefix = (
            n_remaining * similarity.denominator
            >= self._sizes[self._owners] * similarity.numerator
        )
        x, y, first_rank = self._join(
            *(np.flatnonzero(in_prefix & side[self._owners]) for side in (left, right))
        )
        for upper_bound in (
            self._length_bound,
            self._positional_bound,
            self._suffix_bound,
        ):
            passes = upper_bound(x, y, first_rank) >= self._needed_overlaps(
                x, y, similarity
            )
            x = x[passes]
            y = y[passes]
            first_rank = first_rank[passes]
        return x, y

    def _join(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join two entry arrays on token. Return the set pairs and the rank of each pair's first common token."""
        indexed = indexed[np.argsort(self._ranks[indexed])]
        starts = offsets(np.bincount(self._ranks[indexed], minlength=self._n_ranks))
        n_matches = np.diff(starts)[self._ranks[probes]]
        n_sets = len(self._sizes)
        first_rank = np.full(n_sets * n_sets, self._n_ranks)
        for chunk in chunk_slices(n_matches, _BATCH_SIZE):
            probe = np.repeat(probes[chunk], n_matches[chunk])
            match = indexed[
                concat_ranges(starts[self._ranks[probes[chunk]]], n_matches[chunk])
            ]
            np.minimum.at(
                first_rank,
                self._owners[probe] * n_sets + self._owners[match],
                self._ranks[probe],
            )
        x, y = np.nonzero(
            np.triu(first_rank.reshape(n_sets, n_sets) < self._n_ranks, 1)
        )
        return x, y, first_rank[x * n_sets + y]

    def _needed_overlaps(
        self, x: np.ndarray, y: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        overlap_ratio = similarity / (1 + similarity)
        return -(
            -(self._sizes[x] + self._sizes[y])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )

    def _entry_from(self, set_indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the index of each set's first entry at or after the given rank."""
        return np.searchsorted(self._entries, set_indices * self._n_ranks + ranks)

    def _length_bound(self, x: np.ndarray, y: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.minimum(self._sizes[x], self._sizes[y])

    def _positional_bound(
        self, x: np.ndarray, y: np.ndarray, first_rank: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            self._ends[x] - self._entry_from(x, first_rank),
            self._ends[y] - self._entry_from(y, first_rank),
        )

    def _suffix_bound(
        self, x: np.ndarray, y: np.ndarray, first_rank: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same tokens and summing the shorter segment lengths."""
        start = self._entry_from(y, first_rank)
        y_splits = (
            start
            + (self._ends[y] - start) * np.arange(SUFFIX_PARTS)[:, None] // SUFFIX_PARTS
        )
        x_splits = self._entry_from(x, self._ranks[y_splits])
        x_lengths = np.diff(x_splits, axis=0, append=self._ends[None, x])
        y_lengths = np.diff(y_splits, axis=0, append=self._ends[None, y])
        return np.minimum(x_lengths, y_lengths).sum(axis=0)

    def _overlaps(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bitmaps = np.zeros((len(self._sizes), self._n_ranks // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (self._owners, self._ranks // 64),
            1 << (self._ranks % 64).astype(np.uint64),
        )
        overlaps = np.zeros(len(x), np.int64)
        for chunk in chunk_slices(np.full(len(x), bitmaps.shape[1]), _BATCH_SIZE):
            overlaps[chunk] = np.bitwise_count(
                bitmaps[x[chunk]] & bitmaps[y[chunk]]
            ).sum(axis=1)
        return overlaps


def _label_components(n_nodes: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[x] != labels[y]).any():
        np.minimum.at(labels, x, labels[y])
        np.minimum.at(labels, y, labels[x])
        labels = labels[labels]
    return labels


def _link_blocks(
    sets: pa.Table, threshold: Fraction, skip_if_equal: Sequence[str]
) -> pa.Table:
    """Join the sets of block ``low`` with those of block ``high``, which may be the same block or have no rows."""
    sets = sets.sort_by([("block", "ascending"), ("set_id", "ascending")])
    ids, sizes, copies, blocks = (
        sets[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    shingles = sets["shingles"].combine_chunks()
    counts = sets["counts"].combine_chunks()
    ordered = OrderedSets(
        sizes,
        shingles.value_lengths().to_numpy(),
        shingles.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )
    left, right = (blocks == sets[side].to_numpy() for side in ("low", "high"))
    x, y = ordered.similar_pairs(
        left, right, threshold, [sets[name].combine_chunks() for name in skip_if_equal]
    )
    n_links = (
        np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
    ).astype(np.int64)
    return pa.table(
        {
            "set_id": ids,
            "connected_to": ids[_label_components(len(ids), x, y)],
            "links": n_links,
        }
    )


def _compare_block_pairs(
    candidates: DataFrame, threshold: Fraction, skip_if_equal: Sequence[str]
) -> DataFrame:
    """Return the matching document count (``links``) and a ``connected_to`` set per set and ``partner`` block."""
    return (
        candidates.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda sets: _link_blocks(sets, threshold, skip_if_equal), _LINKS_SCHEMA
        )
        .filter(F.col("links") > 0)
    )


def _find_local_roots(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(set_id, root)`` for the components formed by links within each ``first_block`` and ``second_block``."""
    multi_block = assignments.filter(
        F.isnotnull("first_block") | F.isnotnull("second_block")
    ).drop("block")
    if multi_block.isEmpty():
        return _empty_roots(assignments)
    candidates = (
        sets.join(multi_block, "set_id")
        .select(
            "*",
            F.posexplode(F.array("first_block", "second_block")).alias(
                "deal", "dealt_to"
            ),
        )
        .filter(F.isnotnull("dealt_to"))
        .withColumn("block", F.xxhash64("deal", "dealt_to"))
        .withColumns(
            {
                "partner": F.col("block"),
                "met_in": F.when(F.col("deal") == 1, F.col("first_block")),
            }
        )
        .select(*sets.columns, "block", "partner", "met_in")
    )
    roots = find_component_roots(
        _compare_block_pairs(candidates, threshold, ["met_in"]).select(
            "set_id", "connected_to"
        )
    )
    return roots.union(roots.select("root").distinct().select("root", "root")).toDF(
        "set_id", "root"
    )


def _empty_roots(assignments: DataFrame) -> DataFrame:
    return assignments.select("set_id", F.col("set_id").alias("root")).limit(0)


def _build_similarity_edges(
    sets: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return edges from ``set_id`` to ``connected_to``. The ``links`` counts are complete only with ``count_links``."""
    threshold = settings.threshold
    linkable = sets.filter(F.size("shingles") > 0).select(
        "set_id", "size", "copies", "shingles", "counts"
    )
    assignments = materialize(_assign_blocks(linkable, settings), "blocks")
    roots = (
        _empty_roots(assignments)
        if count_links
        else _find_local_roots(linkable, assignments, threshold)
    )
    assignments = assignments.join(roots, "set_id", "left")

    candidate_blocks = _find_candidate_blocks(
        _build_prefix_postings(linkable, assignments, threshold), threshold
    )
    candidates = candidate_blocks.join(assignments, "set_id").join(linkable, "set_id")
    skip_if_equal = [] if count_links else ["root", "first_block", "second_block"]
    return _compare_block_pairs(candidates, threshold, skip_if_equal).union(
        roots.withColumn("links", F.lit(0))
    )


# Document clustering


def _find_components(
    docs: DataFrame, settings: JoinSettings, count_links: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the text ``key`` to ``set_key`` mapping, and the sets with their ``links`` and component ``root``."""
    texts = materialize(build_shingle_sets(docs, settings), "texts")

    sort_key = F.struct(
        F.isnull("first_doc_id").alias("has_no_id"), "first_doc_id", "key"
    )
    sets = texts.groupBy("set_key", "size").agg(
        F.min("text_id").alias("set_id"),
        F.sum("copies").alias("copies"),
        F.min(sort_key).alias("first_text"),
        F.any_value("shingles").alias("shingles"),
        F.any_value("counts").alias("counts"),
    )
    sets = materialize(sets, "sets")
    edges = materialize(_build_similarity_edges(sets, settings, count_links), "links")

    roots = find_component_roots(
        edges.select("set_id", "connected_to")
    ).withColumnRenamed("node", "set_id")
    sets_with_roots = (
        sets.drop("shingles", "counts")
        .join(
            edges.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .join(roots, "set_id", "left")
        .withColumns(
            {
                "links": F.coalesce("links", F.lit(0)),
                "root": F.coalesce("root", "set_id"),
            }
        )
    )
    return texts.select("key", "set_key"), sets_with_roots


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of similar rows) for each row.

    Counting links is quadratic in the size of a near-duplicate cluster. Disabling ``count_links`` omits ``n_links``
    and gives the same components, in linear time for clusters that are connected by within-block links alone.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than a shingle becomes a single
    shingle. A null or blank text has no shingles and no links. ``component_id`` is the lowest ``doc_id`` in the
    component; rows with null IDs are included, but it is null only if all IDs are. Repeated rows are treated like any
    other duplicates. Empty input returns no rows, and other columns are ignored. Texts are shingled without
    truncation, and shingles are compared by 64-bit hash. IDs must be integers.
    """
    spark = docs.sparkSession
    groups_path = new_scratch_path(spark, "text-groups")
    doc_keys_path = new_scratch_path(spark, "text-keys")
    with working_space(spark, "jaccard"):
        texts, sets = _find_components(docs, settings, count_links)
        component_id = F.min("first_text.first_doc_id").alias("component_id")
        labeled_sets = with_group_totals(
            sets, ["root"], component_id, spread_by=["set_id"]
        ).select(
            "set_key",
            F.col("size").alias("n_shingles"),
            "component_id",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
        )
        salted_join(texts, labeled_sets, ["set_key"], spread_by=["key"]).drop(
            "set_key"
        ).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)

    docs.select(
        "doc_id", apply_text_udf("text", _text_keys, "key binary")["key"].alias("key")
    ).write.parquet(doc_keys_path)
    doc_keys = spark.read.parquet(doc_keys_path)
    components = salted_join(doc_keys, groups, ["key"], spread_by=["doc_id"]).select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest integer ``doc_id`` (nulls last) in each component, preserving all columns.

    If several rows share that ID, only one is kept. Rows without words are never duplicates and are all kept. Rows
    are selected by ID and text key, and those with no exact or near duplicate pass through without a shuffle.
    """
    spark = docs.sparkSession
    duplicate_keys_path = new_scratch_path(spark, "grouped-texts")
    with working_space(spark, "jaccard"):
        texts, sets = _find_components(docs, settings)
        aggs = F.min("first_text")["key"].alias("leader"), F.sum("copies").alias("rows")
        duplicate_sets = with_group_totals(
            sets, ["root"], *aggs, spread_by=["set_id"]
        ).filter(F.col("rows") > 1)
        members = salted_join(
            texts,
            duplicate_sets.select("set_key", "leader"),
            ["set_key"],
            "inner",
            spread_by=["key"],
        )
        members.select(
            "key", (F.col("key") == F.col("leader")).alias("leads")
        ).write.parquet(duplicate_keys_path)
    duplicate_keys = spark.read.parquet(duplicate_keys_path)

    has_words = sanitize_text("text").rlike(r"\S")
    key = apply_text_udf("text", _text_keys, "key binary")["key"]
    keyed_docs = docs.filter(has_words).select(
        F.struct("*").alias("row"), key.alias("key")
    )
    candidates, unique_docs = split_by_candidate_keys(
        keyed_docs, duplicate_keys, ["key"], wanted_rows=duplicate_keys.count()
    )
    sort_key = F.struct(F.isnull("row.doc_id"), "row.doc_id", F.xxhash64("row.text"))
    return (
        candidates.groupBy("key")
        .agg(F.min_by("row", sort_key).alias("row"))
        .join(duplicate_keys.filter(~F.col("leads")), "key", "left_anti")
        .select("row.*")
        .union(unique_docs.select("row.*"))
        .union(docs.filter(~has_words))
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return jaccard_components(docs, count_links=False)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, along with its link count."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return jaccard_components(docs)
