"""Key-based prefiltering that drops non-matching rows before they reach a shuffle."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakledger.functions.columns import all_not_null, null_to_false
from peakledger.operators.keyed import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    salted_join,
    skew_join,
)
from peakledger.sources.scratch import materialize

# The Bloom filter is stored as a table of pages of 64-bit words. Each key sets a few bits in a single word. At 16 bits
# per key, the false positive rate is about 0.5%. The filter is capped at 128 MB, enough for 64 million keys.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 128 << 20
_NUM_HASHES = 5
_WORDS_PER_PAGE = 32


def _locate_bloom_bits(key: Column, num_pages: int) -> dict[str, Column]:
    """Return the page index, word index and bit mask for a hashed key."""
    probe_hash = F.xxhash64(key)
    positions = (
        F.shiftright(probe_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_HASHES)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return {
        "_page": F.pmod(F.shiftright(key, 8), F.lit(num_pages)),
        "_word": F.pmod(key, F.lit(_WORDS_PER_PAGE)).cast("int"),
        "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
    }


def _split_by_bloom_filter(
    rows: DataFrame, hashes_df: DataFrame, key: Column, wanted_rows: int
) -> tuple[DataFrame, DataFrame]:
    num_pages = math.ceil(
        min(wanted_rows * BITS_PER_KEY / 8, MAX_FILTER_BYTES) / (8 * _WORDS_PER_PAGE)
    )
    word_aggs = (
        F.bit_or(F.when(F.col("_word") == i, F.col("_bits")).otherwise(0))
        for i in range(_WORDS_PER_PAGE)
    )
    bloom_df = (
        hashes_df.withColumns(_locate_bloom_bits(F.col("_key"), num_pages))
        .groupBy("_page")
        .agg(F.array(*word_aggs).alias("_words"))
    )
    probed_df = rows.withColumns(_locate_bloom_bits(key, num_pages)).join(
        F.broadcast(bloom_df), "_page", "left"
    )
    may_match = F.get("_words", F.col("_word")).bitwiseAND(F.col("_bits")) == F.col(
        "_bits"
    )
    return probed_df.filter(may_match).select(*rows.columns), probed_df.filter(
        ~null_to_false(may_match)
    ).select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    wanted_rows: int,
    exact_up_to: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df``, plus possible false positives that a later join must drop.

    ``wanted_rows`` is the row count of ``keys_df``. Up to ``exact_up_to`` rows, its 64-bit key hashes are
    broadcast for a semi-join. Above that threshold, a size-capped Bloom filter is broadcast instead.
    """
    return split_by_candidate_keys(rows, keys_df, keys, wanted_rows, exact_up_to)[0]


def split_by_candidate_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    wanted_rows: int,
    exact_up_to: int = MAX_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the candidates that :func:`prefilter_by_keys` keeps and the definite non-matches.

    Null keys are hashed like any other value, so rows with null keys may end up in either output.
    """
    key = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    hashes_df = keys_df.select(key.alias("_key"))
    if wanted_rows <= exact_up_to:
        candidates_df, unmatched_df = (
            rows.join(F.broadcast(hashes_df), key == F.col("_key"), how)
            for how in ("left_semi", "left_anti")
        )
        return candidates_df, unmatched_df
    return _split_by_bloom_filter(rows, hashes_df, key, wanted_rows)


def semi_join_on_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return exactly the rows whose keys occur in ``keys_df``, which should be materialized. Null keys never match.

    Distinct keys are shuffled to find the false positives from :func:`prefilter_by_keys`. These are written to scratch
    storage and broadcast, which avoids shuffling ``rows``. Only rows with hot keys are repartitioned by ``spread_by``.
    Falls back to a salted join if there are more than ``max_broadcast_rows`` false positive keys.
    """
    keys = keys_df.columns
    candidates_df = prefilter_by_keys(
        rows.filter(all_not_null(*keys)),
        keys_df,
        keys,
        keys_df.count(),
        max_broadcast_rows,
    )
    false_positives_df = materialize(
        candidates_df.select(*keys).distinct().join(keys_df, keys, "left_anti"),
        "stray-keys",
    )
    if false_positives_df.count() > max_broadcast_rows:
        return salted_join(
            candidates_df, keys_df, keys, "left_semi", spread_by=spread_by
        )
    matched_df = skew_join(
        candidates_df, F.broadcast(false_positives_df), keys, "left_anti"
    )
    hot_keys = HotKeys.of(matched_df, *keys)
    if not hot_keys.lanes:
        return matched_df
    is_hot = hot_keys.is_hot(matched_df)
    return matched_df.filter(~is_hot).unionByName(
        matched_df.filter(is_hot).repartition(*spread_by)
    )
