import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peakledger.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return packing.Encoder(tokenizer_path)


def reference_bin_packing(lengths, capacity):
    """Pack items one at a time and return the filled length of each bin, sorted ascending."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if bins[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            bins[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (bin_length for bin_length in bins if bin_length + length <= capacity),
            default=0,
        ):
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


def get_validated_bin_lengths(placements):
    bin_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == bin_lengths[row.sequence_id]
        bin_lengths[row.sequence_id] += row.length
    return sorted(bin_lengths.values())


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    length_col = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") * 37 % 50 + 1)
    pieces_df = spark.range(900).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length_col.alias("length")
    )
    first, second = (
        sorted(
            packing.place_pieces(pieces_df.repartition(num_partitions), 50).collect()
        )
        for num_partitions in (1, 6)
    )
    assert first == second
    assert get_validated_bin_lengths(first) == reference_bin_packing(
        [row.length for row in first], 50
    )


def test_full_length_pieces_are_ranked_only_when_duplicated(spark):
    rows = [
        (1, 0, 4, b"a"),
        (1, 0, 4, b"a"),
        (2, 0, 4, b"b"),
        (None, 0, 4, b"c"),
        (3, 0, 3, b"d"),
        (4, 0, 1, b"e"),
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, token_ids binary"
    )
    placements_df = packing.place_pieces(
        pieces_df.withColumns({"draw": F.lit("x"), "row": F.lit(1)}), 4
    )
    assert get_validated_bin_lengths(placements_df.collect()) == [4] * 5
    assert {
        row.doc_id
        for row in placements_df.collect()
        if row.sequence_id >= packing.FIRST_HASHED_ID
    } == {2, None}
    expected_df = packing.assemble_sequences(packing.place_pieces(pieces_df, 4))
    assert sorted(packing.pack_pieces(pieces_df, 4).collect()) == sorted(
        expected_df.collect()
    )


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_histogram_packing_matches_per_item_packing(counts):
    patterns = packing.pack_histogram(counts, 30)
    bin_lengths = [
        30 - pattern.gap for pattern in patterns for _ in range(pattern.bins)
    ]
    assert sorted(bin_lengths) == reference_bin_packing(
        list(Counter(counts).elements()), 30
    )
    assert len(patterns) <= 2 * len(counts)


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        packing.pack_histogram({length: 1}, 30)


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(
        st.lists(st.sampled_from([*"ab1 \n\t.é  😀", "  ", "'s", "<|endoftext|>"])).map(
            "".join
        )
    )
)
def test_chunk_caching_preserves_token_ids(tokenizer, encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_chunking_around_punctuation_and_newlines_preserves_token_ids(
    tokenizer, encoder
):
    fragments = [
        "a",
        "é",
        "7",
        ".",
        "'s",
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "<|endoftext|>",
    ]
    texts = [
        "".join(parts)
        for length in range(6)
        for parts in product(fragments, repeat=length)
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encoding.ids for encoding in expected
    ]


def test_full_chunk_cache_preserves_token_ids(tokenizer, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_CHUNKS", 5)
    monkeypatch.setattr(packing, "_CHUNKS_PER_CALL", 3)
    encoder = packing.Encoder(tokenizer_path)
    for text in [
        "one two three",
        "",
        "two three four five six seven eight " + "long" * 20,
        "eight two nine one",
    ]:
        [ids] = encoder.encode([text.encode()])
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
