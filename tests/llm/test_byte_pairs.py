import hashlib
import random

import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st

from peakledger.llm import byte_pairs
from peakledger.llm.byte_pairs import SPLIT_PATTERN, ShuffleSizes, Vocabulary

SINGLE_BYTES = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file()


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_matches_tiktoken_with_special_characters_small_shards_and_string_ids(
    spark, vocabulary
):
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\ufeff\0'aZé9½٣日😀\u0301ÿ.",
        "'s",
        "'LL",
        "'re",
        "  ",
        "the",
    ]
    rng = random.Random(0)
    rows = [
        (f"doc {i}", "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for i in range(400)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id string, text string")
    encoded_df = byte_pairs.encode_texts(
        docs_df, vocabulary, ShuffleSizes(shard_bytes=700, bucket_bytes=1_500)
    )
    encode = build_tiktoken_encoder(vocabulary.ranks)
    assert dict(encoded_df.collect()) == {doc_id: encode(text) for doc_id, text in rows}


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    st.text("ab", min_size=1),
)
def test_merges_follow_rank_order_with_leftmost_tie_break(tokens, word):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert Vocabulary(ranks).encode_word(word.encode()) == build_tiktoken_encoder(
        ranks, r"\w+"
    )(word)


def test_decoding_preserves_invalid_utf8_and_returns_null_for_unknown_ids(spark):
    rows = [
        (0, [104, 105]),
        (1, []),
        (2, None),
        (3, [195]),
        (4, [104, 999]),
        (5, [None]),
        (6, [195, 169]),
    ]
    decoded_col = byte_pairs.decode_token_ids("ids", Vocabulary(SINGLE_BYTES))
    decoded_df = (
        spark.createDataFrame(rows, "key int, ids array<int>")
        .coalesce(1)
        .select("key", decoded_col)
    )
    assert dict(decoded_df.collect()) == {
        0: b"hi",
        1: b"",
        2: None,
        3: b"\xc3",
        4: None,
        5: None,
        6: "é".encode(),
    }


@pytest.mark.parametrize(
    ("ranks", "pattern"),
    [({b"a": 0}, "."), (SINGLE_BYTES | {b"ab": 0}, "."), (SINGLE_BYTES, "(.)")],
)
def test_rejects_lossy_vocabulary(ranks, pattern):
    with pytest.raises(ValueError):
        Vocabulary(ranks, pattern)
