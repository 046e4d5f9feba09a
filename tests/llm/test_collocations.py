import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st

from peakledger.llm import collocations
from peakledger.llm.collocations import MiningSettings, PhraseTrie, Run, TrieNode

DOCUMENT_SCHEMA = "lang string, text string"


def collect_collocations(spark, rows, **settings):
    result_df = collocations.mine_collocations(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), MiningSettings(**settings)
    )
    return sorted(map(tuple, result_df.collect()))


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 4 * 10**12 + 1
    left_count = 5 * 10**12 + 3
    right_count = 9 * 10**12 + 7
    phrases_df = spark.createDataFrame(
        [("en", "x y", phrase_count, ["x", "y"])], ["lang", "phrase", "a", "words"]
    )
    counts_df = spark.createDataFrame(
        [("en", "x", left_count), ("en", "y", right_count)], ["lang", "part", "f"]
    )
    [row] = collocations._score_weakest_splits(
        phrases_df, counts_df, MiningSettings()
    ).collect()
    assert (row.l, row.r, row.score) == (
        left_count,
        right_count,
        10**6 * phrase_count * phrase_count // (left_count * right_count),
    )


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.lists(st.integers(1, 511), max_size=40), max_size=8))
def test_trie_counts_match_counter(batches):
    root = TrieNode(shift=6, word_bits=3, container_bits=2)
    for batch in batches:
        root.add(*np.unique(np.array(batch, np.int64), return_counts=True))
    expected = Counter(key for batch in batches for key in batch)
    assert sorted(zip(*root.items())) == sorted(expected.items())
    assert root.size == len(expected)


def test_hot_prefix_bursts_and_spills_to_all_partitions():
    words = pa.array([b"en of", b"en the", *(b"en w%d" % i for i in range(4_000))])
    trie = PhraseTrie(MiningSettings(container_bits=8))
    trie.add(words, np.array([(1, 2, 3 + i) for i in range(4_000)]).T)
    [first_word_node] = trie.root.children
    [second_word_node] = first_word_node.children
    assert len(second_word_node.children) > 30

    runs = trie.sorted_run().spill(
        np.sort(collocations._hash_words(words[:2])), partitions=20
    )
    run_sizes = [len(Run.merged(runs.slice(i, 1)).counts) for i in range(len(runs))]
    assert sum(run_sizes) == 4_000 and max(run_sizes) < 260


@pytest.mark.parametrize(
    "wrong", [{"max_words": 1}, {"max_words": 6}, {"fan_out": 1}, {"min_count": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        MiningSettings(**wrong)
