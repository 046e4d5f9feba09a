"""Best-fit packing: pack whole documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so the packing plan is computed once for the whole corpus from a length
histogram, at a cost that depends only on the capacity. Spark then ranks the pieces of each length and maps each
rank to a sequence and offset. The result is as tight as single-machine packing, regardless of partitioning.
Full-length pieces need no rank, so most tokens of long documents are never shuffled.
"""

import math
import os
import re
import string
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from peakledger.llm.batches import (
    Columns,
    distinct,
    offsets,
    apply_text_udf,
    release_memory,
    strings_from_offsets,
)
from peakledger.operators.sieve import split_by_candidate_keys
from peakledger.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
# Start of the hash-derived ids for sequences of one full-length piece. All ids are exactly representable as doubles.
FIRST_HASHED_ID = 2**52

# Per-worker cache limits: entry count and bytes per chunk. Cached words take about 15 MB in Arrow arrays.
_REMEMBERED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 24
_CHUNKS_PER_CALL = 5_000
_ENCODED_SCHEMA = pa.schema(
    {"chunk": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)

# Byte lookup tables for ASCII letters and for punctuation that commonly ends a word.
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\n"))

# Pieces of each length are ranked in salt buckets (lanes): the minimum bucket count and the target rows per bucket.
_MIN_LANES = 64
_LANE_ROWS = 50_000

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


# Tokenization and splitting


def _can_encode_words_separately(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer uses only byte-level pre-tokenization and has no added tokens affected by splitting."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(token.rstrip or token.single_word for token in added_tokens)
    )


def _find_pre_token_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return offsets in concatenated texts where the byte-level pre-tokenizer splits regardless of wider context."""
    # A space after printable ASCII or after U+00C0 to U+07FF; neither range contains whitespace.
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev, lead = data[spaces - 1], data[spaces - 2]
    spaces = spaces[
        ((prev > ord(" ")) & (prev <= ord("~"))) | ((lead >= 0xC3) & (lead <= 0xDF))
    ]

    punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    punctuation = punctuation[_IS_LETTER[data[punctuation - 1]]]

    # A newline is its own pre-token when followed by a letter in the same text.
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    newlines = newlines[
        _IS_LETTER[data[newlines + 1]] & ~np.isin(newlines + 1, text_offsets)
    ]
    return np.concatenate([text_offsets, spaces, punctuation, newlines, newlines + 1])


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer encodes each word and its leading space independently of trailing punctuation, so texts
    are split into chunks at those boundaries and only cache misses are tokenized. For other tokenizers, each text
    is a single chunk.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _can_encode_words_separately(self._tokenizer)
        self._remembered = _ENCODED_SCHEMA.empty_table()
        release_memory()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text as a serialized ``TOKEN_ID`` array."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = offsets([len(text) for text in texts])
        chunk_offsets = distinct(
            _find_pre_token_boundaries(data, text_offsets)
            if self._cuts_words
            else text_offsets
        )
        chunks = strings_from_offsets(data, chunk_offsets).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        token_ids = encoded.values.to_numpy().astype(TOKEN_ID, copy=False)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return [
            token_ids[start:end].tobytes() for start, end in pairwise(token_offsets)
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct chunks, tokenizing only cache misses."""
        hits = self._remembered.filter(pc.is_in(self._remembered["chunk"], chunks))
        misses = self._tokenize(
            chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        )
        if free_entries := _REMEMBERED_CHUNKS - len(self._remembered):
            cacheable = misses.filter(
                pc.less_equal(
                    pc.binary_length(misses["chunk"]), _MAX_CACHED_CHUNK_BYTES
                )
            )
            self._remembered = pa.concat_tables(
                [self._remembered, cacheable[:free_entries]]
            ).combine_chunks()
        encoded = pa.concat_tables([hits, misses])
        return (
            encoded["ids"].combine_chunks().take(pc.index_in(chunks, encoded["chunk"]))
        )

    def _tokenize(self, chunks: pa.Array) -> pa.Table:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            chunk_batch = chunks.slice(start, _CHUNKS_PER_CALL)
            texts = (
                chunk_batch.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            batches.append(
                pa.record_batch(
                    [chunk_batch, [result.ids for result in results]],
                    schema=_ENCODED_SCHEMA,
                )
            )
        return pa.Table.from_batches(batches, _ENCODED_SCHEMA)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    eos_id: int = END_OF_DOCUMENT_ID,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the document's tokens,
    ``token_ids`` as little-endian unsigned 32-bit integers, and their checksum ``ids_crc32``. The tokenizer defaults
    to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    A null or empty text yields one piece containing only ``eos_id``. Rows are processed independently, including
    duplicates and rows with null ids. Empty input yields no pieces, and extra columns are ignored.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()
    width = TOKEN_ID.itemsize

    def split_into_pieces(ids: bytes) -> list[tuple[int, int, int, bytes]]:
        bounds = pairwise([0, *reversed(range(len(ids) // width, 0, -capacity))])
        return [
            (i, start, end - start, ids[start * width : end * width])
            for i, (start, end) in enumerate(bounds)
        ]

    def encode_and_split(texts: list[bytes]) -> Columns:
        return {
            "pieces": [
                split_into_pieces(ids + eos_bytes)
                for ids in encoder.value.encode(texts)
            ]
        }

    return (
        docs.select(
            "doc_id",
            apply_text_udf("text", encode_and_split, _PIECES_SCHEMA).alias("cut"),
        )
        .select("doc_id", F.inline("cut.pieces"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "token_ids",
        )
    )


# Bin packing on the length histogram


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``bins`` bins, with ``(length, count)`` pairs in ``contents`` and unused space in ``gap``."""

    contents: tuple[tuple[int, int], ...]
    gap: int
    bins: int


def _match_large_items(
    counts: dict[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily pair the longest remaining item with the longest other item that fits in the same bin, if any."""
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        n_candidates = len(lengths) if counts[longest] > 1 else len(lengths) - 1
        n_fitting = bisect_right(lengths, capacity - longest, hi=n_candidates)
        bin_lengths = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        bins = min(
            counts[length] // bin_lengths.count(length) for length in bin_lengths
        )
        yield PackingPattern(
            tuple((length, 1) for length in bin_lengths),
            capacity - sum(bin_lengths),
            bins,
        )
        for length in bin_lengths:
            counts[length] -= bins
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` items of each length into bins.

    At most two items longer than a third of the capacity fit in a bin, so those are paired first. The rest use
    best-fit decreasing: from longest to shortest, each goes into the smallest gap that fits, or into a new bin.
    Each length adds at most two patterns.
    """
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    large_counts = {
        length: count
        for length, count in counts.items()
        if count and 3 * length > capacity
    }
    by_gap = attrgetter("gap")
    patterns = sorted(_match_large_items(large_counts, capacity), key=by_gap)
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        remaining = counts[length]
        while remaining:
            index = bisect_left(patterns, length, key=by_gap)
            best = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern((), capacity, remaining)
            )
            # Adding an item makes a bin the tightest fit, so fill it as far as possible before moving to the next.
            per_bin = min(best.gap // length, remaining)
            bins = min(best.bins, remaining // per_bin)
            insort(
                patterns,
                PackingPattern(
                    (*best.contents, (length, per_bin)),
                    best.gap - per_bin * length,
                    bins,
                ),
                key=by_gap,
            )
            if best.contents and best.bins > bins:
                insort(patterns, replace(best, bins=best.bins - bins), key=by_gap)
            remaining -= bins * per_bin
    return patterns


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` tuple per pattern and length, with the range of piece ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_bin in pattern.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * pattern.bins, sequence_id, per_bin, offset
            next_rank[length] += per_bin * pattern.bins
            offset += per_bin * length
        sequence_id += pattern.bins


# Sequence assignment


def _place_by_rank(rows: DataFrame, capacity: int) -> DataFrame:
    """Plan the packing and assign each row a sequence and offset from its rank by hash (``draw``) within ``length``."""
    spark = rows.sparkSession
    histogram = dict(
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    # There are at most 2 * capacity patterns of about sqrt(2 * capacity) lengths each, regardless of corpus size.
    plan = np.array(
        list(_iter_slots(pack_histogram(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    # Use Arrow, since building this from Python rows would start a second worker pool on every executor.
    slots = spark.createDataFrame(pa.table(list(plan.T), names=_SLOT_COLUMNS))

    # Salt to avoid skew (one length may have a third of all pieces): rank per bucket, then add earlier buckets' counts.
    n_buckets = max(
        _MIN_LANES, math.ceil(max(histogram.values(), default=0) / _LANE_ROWS)
    )
    rows = rows.withColumn("lane", F.pmod("draw", F.lit(n_buckets)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        rows.groupBy("length", "lane")
        .count()
        .withColumn("lane_start", running_count - F.col("count"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    ranked = rows.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("lane_start") + rank_in_bucket
    )

    rank = F.col("rank")
    length = F.col("length")
    per_sequence = F.col("per_sequence")
    in_slot = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return ranked.join(F.broadcast(slots), in_slot).select(
        "row.*",
        (F.col("first_sequence") + F.floor(rank_in_slot / per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % per_sequence * length).alias("offset"),
    )


def _split_and_place(pieces: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Return the pieces placed by rank and the standalone pieces, which fill a sequence and need no shuffle."""
    row_hash = F.pmod(F.xxhash64("*"), F.lit(FIRST_HASHED_ID)).alias("draw")
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", row_hash
    )
    rows = materialize(rows, "pieces")

    is_full = F.col("length").eqNullSafe(capacity)
    collisions = materialize(
        rows.filter(is_full).groupBy("draw").count().filter(F.col("count") > 1),
        "shared-draws",
    )
    candidates, standalone = split_by_candidate_keys(
        rows.filter(is_full), collisions, ["draw"], wanted_rows=collisions.count()
    )
    placement = (F.col("draw") + FIRST_HASHED_ID).alias("sequence_id"), F.lit(0).cast(
        "long"
    ).alias("offset")
    return _place_by_rank(
        rows.filter(~is_full).union(candidates), capacity
    ), standalone.select("row.*", *placement)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are filled contiguously from offset 0. A full-length piece derives its sequence id from its row hash
    unless the hash collides, so duplicate rows are still placed separately. All other sequences are numbered from 0.
    Sequences with the same pattern get consecutive ids, so shuffle them before training. Placement is independent
    of partitioning, and extra columns are preserved. Raises ``ValueError`` for lengths outside 1 to ``capacity``.
    """
    ranked, standalone = _split_and_place(pieces, capacity)
    return ranked.union(standalone)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces like ``assemble_sequences(place_pieces(...))``, without shuffling standalone full-length pieces."""
    ranked, standalone = _split_and_place(pieces, capacity)
    standalone_sequences = standalone.select(
        "sequence_id", "token_ids", F.array("doc_id"), F.array("offset")
    )
    return assemble_sequences(ranked).union(standalone_sequences)


def packing_manifest(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return place_pieces(tokenize_and_split(docs, tokenizer_path).drop("token_ids"))


def training_sequences(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed sequences with their token ids and document start offsets."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return pack_pieces(tokenize_and_split(docs, tokenizer_path))
