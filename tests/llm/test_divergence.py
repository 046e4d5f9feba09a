import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakledger.llm import divergence
from peakledger.llm.divergence import AuditSettings, RunColumns
from peakledger.llm.word_counts import floor_ratio

DOCUMENT_SCHEMA = "lang string, source string, text string"


@examples(max_examples=200, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(
        st.tuples(st.integers(1, 4), *[st.integers(0, 2)] * 3), min_size=1, max_size=12
    )
)
def test_run_length_encoded_divergences_match_per_term_sums(runs):
    run_lengths, *counts = np.array(runs).T
    columns = RunColumns.encode(np.array(counts), run_lengths)
    shares = 1 + 1000 * np.repeat(counts, run_lengths, axis=1)
    expected = [[((p - q) ** 2 // q).sum() for q in shares] for p in shares]
    assert (
        np.array(list(columns.divergences(1 + 1000 * columns.counts))).tolist()
        == expected
    )


def test_reordering_terms_reduces_run_count():
    counts = np.random.default_rng(0).integers(0, 3, size=(3, 5_000))
    assert len(RunColumns.encode(counts, np.ones(5_000, np.int64)).starts) == 3 + 9 + 27


def test_large_counts_do_not_lose_precision(spark):
    count, mass = 3 * 10**12 + 7, 7 * 10**12 + 1
    [(share,)] = (
        spark.range(1)
        .select(floor_ratio([F.lit(10**9), F.lit(count + 1)], [F.lit(mass)]))
        .collect()
    )
    assert share == 10**9 * (count + 1) // mass

    stripe = pa.table({"profile": [[{"source": "a", "count": count}]], "width": [2]})
    groups = pa.table(
        {"lang": ["en"] * 2, "source": ["a", "b"], "mass": [mass, 10**10]}
    )
    assert (
        divergence._compute_stripe_divergences(stripe, groups, smoothing=1)["value"][
            0
        ].as_py()
        == 2 * share**2
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        AuditSettings(smoothing=0)
