"""Byte-level BPE: encode texts as token ids using a ranks file, and decode token ids back to bytes.

Merging byte pairs is the expensive step, and words repeat heavily within a corpus, so a global shuffle is used to
encode each distinct word only once:

1. Texts are split into pre-tokens (called words here) and hash-partitioned into shards of bounded size.
2. Each shard explodes its words with their positions and sends the distinct words to their hash buckets.
3. Each bucket encodes a word once, regardless of how many shards request it, and returns the token ids.
4. The responses are joined back to the shards, which reassemble each text's token ids by position.

One row per occurrence would shuffle over ten times the corpus size and skew hot keys such as " the" onto one task.
Instead, positions stay local to their shard, words are deduplicated per shard, and each shard sends one request row
per bucket.

Decoding explodes the token ids and joins them to a lookup table of token bytes, which has only one row per
vocabulary entry and is broadcast.
"""

import base64
import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from peakledger.llm.batches import (
    CHUNK_BYTES,
    SEPARATOR,
    offsets,
    pack_strings,
    chunk_slices,
    iter_row_chunks,
    split_on_separator,
    initialize_workers,
)
from peakledger.llm.texts import sanitize_text

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Standard byte-level pre-tokenization: contractions; letters, digits or symbols with an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID = np.dtype("<i4")


class Vocabulary:
    """A BPE vocabulary: token ``ranks`` (both token id and merge priority) and the pre-tokenization ``pattern``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "Every single byte needs a rank, and no two tokens may share one"
            )
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("The split pattern may not capture groups")

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        A heap of candidate merges keeps this O(n log n) for very long words.
        """
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # The part at byte i ends at ``ends[i]`` (0 once merged away); the previous part starts at ``prev_starts[i]``.
        ends = [*range(1, size + 1), 0]
        prev_starts = [*range(-1, size)]
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            if not (middle := ends[start]) or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]

    def token_table(self) -> pa.RecordBatch:
        """Return a lookup table with the ``id`` and ``bytes`` of every token."""
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = pa.array(list(self.ranks), pa.binary())
        return pa.record_batch({"id": ids, "bytes": tokens})


@dataclass(frozen=True)
class ShuffleSizes:
    """Shuffle sizing: about one shard per ``shard_bytes`` of text and one word bucket per ``bucket_bytes`` of text.

    These bound task memory and never affect the result. Larger shards shuffle fewer duplicate words.
    """

    shard_bytes: int = 8 << 20
    bucket_bytes: int = 32 << 20


def _split_texts(
    batches: Iterator[pa.RecordBatch], pattern: regex.Pattern
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize texts into compressed, separator-terminated words. Deduplicate and count rows within each chunk."""
    compressor = zstandard.ZstdCompressor(level=1)
    separator = SEPARATOR.decode(errors="surrogateescape")

    def pretokenize(text: bytes) -> bytes:
        words = separator.join([*pattern.findall(text.decode()), ""])
        return compressor.compress(words.encode(errors="surrogateescape"))

    for chunk, texts in iter_row_chunks(batches):
        table = pa.table(
            {
                "doc_id": chunk["doc_id"],
                "words": pa.array(map(pretokenize, texts), pa.binary()),
            }
        )
        deduplicated = table.group_by(["doc_id", "words"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from deduplicated.rename_columns({"count_all": "copies"}).to_batches()


class _ExplodedShard:
    """The flattened, dictionary-encoded words of a shard. Text ``t`` starts at position ``bounds[t]``.

    The word at position ``i`` is ``words[numbers[i]]``. The distinct ``words`` are sorted by ``buckets`` and then by
    their bytes, so their order is independent of the input row order.
    """

    def __init__(self, shard: pa.Table, n_buckets: int):
        texts = list(
            map(zstandard.ZstdDecompressor().decompress, shard["words"].to_pylist())
        )
        self.bounds = offsets([text.count(SEPARATOR) for text in texts])
        exploded = split_on_separator(b"".join(texts)).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, exploded.dictionary.to_numpy(False)),
            np.uint64,
        )
        bucketed = pa.record_batch(
            {
                "bucket": (hashes % n_buckets).astype(np.int32),
                "word": exploded.dictionary,
            }
        )
        order = pc.sort_indices(
            bucketed, [("bucket", "ascending"), ("word", "ascending")]
        ).to_numpy()
        self.words = bucketed["word"].take(order)
        self.buckets = bucketed["bucket"].to_numpy()[order]
        self.numbers = np.argsort(order).astype(np.int32)[exploded.indices.to_numpy()]


def _build_bucket_requests(shard: pa.Table, n_buckets: int) -> pa.Table:
    exploded = _ExplodedShard(shard, n_buckets)
    buckets, starts, sizes = np.unique(
        exploded.buckets, return_index=True, return_counts=True
    )
    packed_words = [
        pack_strings(exploded.words.slice(start, size))
        for start, size in zip(starts, sizes, strict=True)
    ]
    sender = pa.repeat(shard["shard"][0], len(buckets))
    return pa.table(
        {
            "sender": sender,
            "bucket": buckets,
            "words": pa.array(packed_words, pa.binary()),
        }
    )


def _pack_ids(encoded: Sequence[bytes]) -> bytes:
    """Serialize the word count, per-word token counts and token ids, byte-shuffled for better compression."""
    lengths = (
        np.fromiter(map(len, encoded), _TOKEN_ID, len(encoded)) // _TOKEN_ID.itemsize
    )
    payload = np.concatenate(
        [[len(encoded)], lengths, np.frombuffer(b"".join(encoded), _TOKEN_ID)],
        dtype=_TOKEN_ID,
    )
    return zstandard.compress(
        payload.view(np.uint8).reshape(-1, _TOKEN_ID.itemsize).T.tobytes(), 1
    )


def _unpack_ids(packed: bytes) -> pa.ListArray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _TOKEN_ID.itemsize, -1
    )
    payload = np.frombuffer(byte_planes.T.tobytes(), _TOKEN_ID)
    lengths, ids = np.split(payload[1:], payload[:1])
    return pa.ListArray.from_arrays(offsets(lengths), ids)


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's requests as a stream, keeping only a cache of its distinct words in memory."""
    cache: dict[bytes, bytes] = {}

    def encode_request(packed: bytes) -> bytes:
        words = zstandard.decompress(packed).split(SEPARATOR)[:-1]
        for word in set(words).difference(cache):
            cache[word] = np.array(vocabulary.encode_word(word), _TOKEN_ID).tobytes()
        return _pack_ids([cache[word] for word in words])

    for batch in requests:
        responses = pa.array(
            map(encode_request, batch["words"].to_pylist()), pa.binary()
        )
        yield pa.record_batch(
            {"sender": batch["sender"], "bucket": batch["bucket"], "ids": responses}
        )


def _reassemble_shard(shard: pa.Table, responses: pa.Table, n_buckets: int) -> pa.Table:
    exploded = _ExplodedShard(shard, n_buckets)
    ids_by_bucket = [
        _unpack_ids(packed) for packed in responses.sort_by("bucket")["ids"].to_pylist()
    ]
    ids_by_word = pa.chunked_array(ids_by_bucket, pa.list_(pa.int32())).combine_chunks()

    def gather_token_ids(bounds: np.ndarray) -> pa.ListArray:
        ids_by_position = ids_by_word.take(exploded.numbers[bounds[0] : bounds[-1]])
        return pa.ListArray.from_arrays(
            ids_by_position.offsets.take(bounds - bounds[0]), ids_by_position.values
        )

    chunks = chunk_slices(np.diff(exploded.bounds), CHUNK_BYTES // _TOKEN_ID.itemsize)
    ids = pa.chunked_array(
        [
            gather_token_ids(exploded.bounds[chunk.start : chunk.stop + 1])
            for chunk in chunks
        ]
    )
    return pa.table(
        {"doc_id": shard["doc_id"], "copies": shard["copies"], "token_ids": ids}
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, sizes: ShuffleSizes = ShuffleSizes()
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Special-token strings are encoded as ordinary text.

    Null or empty text yields an empty array. Texts and words are never truncated. Duplicate rows and rows with a
    null ``doc_id`` are preserved, empty input yields no rows, and other columns are ignored.

    Shard and bucket assignment depends only on content, so task retries produce the same requests and responses.
    """
    spark = docs.sparkSession
    initialize_workers(spark)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    pattern = vocabulary.pattern
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards, n_buckets = (
        max(math.ceil(total_bytes / size), spark.sparkContext.defaultParallelism)
        for size in (sizes.shard_bytes, sizes.bucket_bytes)
    )

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(requests, broadcast_vocabulary.value)

    split_schema = (
        docs.select("doc_id").schema.add("words", "binary").add("copies", "long")
    )
    encoded_schema = (
        docs.select("doc_id")
        .schema.add("copies", "long")
        .add("token_ids", ArrayType(IntegerType()))
    )
    shards = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(lambda batches: _split_texts(batches, pattern), split_schema)
        .withColumn("shard", F.pmod(F.hash("doc_id", "words"), F.lit(n_shards)))
        .repartition("shard")
        .groupBy("shard", "doc_id", "words")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("shard")
    )
    requests = shards.applyInArrow(
        lambda shard: _build_bucket_requests(shard, n_buckets),
        "sender int, bucket int, words binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        encode_bucket, "sender int, bucket int, ids binary"
    )
    return (
        shards.cogroup(responses.groupBy("sender"))
        .applyInArrow(
            lambda shard, shard_responses: _reassemble_shard(
                shard, shard_responses, n_buckets
            ),
            encoded_schema,
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "token_ids")
    )


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, which may be invalid UTF-8 if the ids are a slice of a longer text.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """
    spark = SparkSession.active()
    initialize_workers(spark)
    token_lookup = spark.sparkContext.broadcast(vocabulary.token_table())

    @F.arrow_udf("binary")
    def join_token_bytes(ids: pa.Array) -> pa.Array:
        token_bytes = token_lookup.value["bytes"].take(
            pc.index_in(ids.flatten(), token_lookup.value["id"])
        )
        bounds = offsets(ids.value_lengths().fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, token_bytes, mask=ids.is_null()), b""
        )

    return join_token_bytes(token_ids)


def encoded_documents(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Read the documents table and return each document's token ids."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return encode_texts(docs, Vocabulary.from_file(ranks_path))


def encoding_round_trip(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encoded_documents(spark, input_dir, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(
            decode_token_ids("token_ids", Vocabulary.from_file(ranks_path)), 256
        ).alias("decoded_sha256"),
    )
