import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st

from peakledger.llm import jaccard_join
from peakledger.llm.jaccard_join import JoinSettings, OrderedSets


def count_groups_without_links(groups):
    return Counter(row[:3] for row in groups.elements())


def build_ordered_sets(sets):
    counts = Counter(token for token_set in sets for token in token_set)
    tokens = [
        token
        for token_set in sets
        for token in sorted(token_set, key=lambda token: (counts[token], token))
    ]
    sizes = np.array([len(token_set) for token_set in sets])
    return OrderedSets(
        sizes, sizes, np.array(tokens), np.array([counts[token] for token in tokens])
    )


def test_sets_without_cross_block_matches_are_not_relinked():
    shared_fields = {
        "size": 2,
        "copies": 1,
        "shingles": [5, 6],
        "counts": [2, 2],
        "block": 1,
        "low": 1,
        "high": 2,
    }
    sets = pa.Table.from_pylist(
        [{"set_id": set_id, **shared_fields} for set_id in range(2)]
    )
    assert jaccard_join._link_blocks(sets, Fraction(4, 5), [])["links"].to_pylist() == [
        0,
        0,
    ]


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(2, 3), Fraction(4, 5), Fraction(1)]),
)
def test_similar_pairs_match_brute_force(sets, threshold):
    all_sets_mask = np.ones(len(sets), bool)
    pairs = combinations(range(len(sets)), 2)
    expected = [
        (x, y)
        for x, y in pairs
        if len(sets[x] & sets[y]) >= threshold * len(sets[x] | sets[y])
    ]
    assert (
        list(
            zip(
                *build_ordered_sets(sets).similar_pairs(
                    all_sets_mask, all_sets_mask, threshold
                )
            )
        )
        == expected
    )


def test_filters_prune_most_candidate_pairs():
    rng = random.Random(0)
    sets = [set(rng.sample(range(100), rng.randint(10, 60))) for _ in range(100)]
    all_sets_mask = np.ones(len(sets), bool)
    assert (
        len(
            build_ordered_sets(sets).candidates(
                all_sets_mask, all_sets_mask, Fraction(4, 5)
            )[0]
        )
        < 0.1 * 4950
    )


@pytest.mark.parametrize(
    "wrong", [{"similarity": 0}, {"similarity": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)
