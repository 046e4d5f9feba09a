import os
import re

import pytest
import sentencepiece

from peakledger.llm import token_counts
from peakledger.llm.token_counts import PrefixTrie


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def scores(model_path):
    return token_counts.load_piece_scores(model_path)


def test_shared_prefixes_reuse_trie_nodes():
    trie = PrefixTrie({" ab": -1.0, " a": -1.0, "bc": -1.5, "c": -1.0, "d": -1.0})
    token_stats = trie.count([b"abc abd", b"ab abc"])
    assert token_stats["n_tokens"].tolist() == [4, 3] and token_stats[
        "log_probability"
    ].tolist() == [-4, -3]
    assert len(trie) == len({" ", " a", " ab", " abc", " abd"})


def test_score_ties_prefer_longer_final_piece():
    assert PrefixTrie({" a": -1.0, "b": -1.0, " ab": -2.0}).count([b"ab"])[
        "n_tokens"
    ].tolist() == [1]
