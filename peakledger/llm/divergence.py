"""Source divergence audit: compare term distributions across a language's sources and find the terms that differ.

Each source assigns a smoothed probability to every term in its language, and sources are compared pairwise by
chi-square divergence. The divergence is computed on run-length encoded columns:

1. Terms with the same profile (identical counts in every source) are grouped together.
2. Profiles are hash-partitioned into stripes of bounded size, then sorted within each stripe to cluster equal counts.
3. Each source's counts in a stripe are run-length encoded. Consecutive missing terms take up a single run.
4. Run boundaries are merged for each pair of sources. Both probabilities are constant between adjacent boundaries,
   so the difference is computed once per interval and multiplied by its length.

Spark sums the per-stripe results. No step holds an entire source or language, so skewed inputs stay distributed.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakledger.llm.batches import distinct, offsets, parent_indices
from peakledger.llm.texts import sanitize_text
from peakledger.llm.word_counts import count_words, floor_ratio
from peakledger.operators.keyed import lookup_join
from peakledger.sources.scratch import materialize

# Probabilities are fixed-point integers, in parts per billion.
SCALE = 1_000_000_000

# A term is a run of lowercased ASCII letters and non-ASCII characters.
_NOT_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
LETTERS_TRANSLATION = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS)).lower()

_GROUP_KEYS = ("lang", "source")
_PAIRS_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the source divergence audit.

    A term must occur in at least ``min_documents`` documents of its language, and ``smoothing`` is added to each
    count. The ``top_terms`` most over-represented terms are reported per source. ``stripe_cells`` is the target
    stripe size (profiles times sources), which bounds task memory without affecting the result.
    """

    min_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    stripe_cells: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.min_documents, self.smoothing, self.top_terms, self.stripe_cells)
            < 1
        ):
            raise ValueError("All settings must be positive")


@dataclass(frozen=True)
class RunColumns:
    """Concatenated run-length encoded columns of ``height`` terms each. Each run ends where the next one starts."""

    height: int
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def encode(cls, counts: np.ndarray, widths: np.ndarray) -> "RunColumns":
        """Run-length encode ``counts[source, profile]``, where each profile represents ``widths[profile]`` terms.

        Sources with the most terms would produce the most runs, so they are the leading sort keys for the profiles.
        """
        order = np.lexsort(counts[np.argsort(np.count_nonzero(counts, axis=1))])
        counts = counts[:, order]
        bounds = offsets(widths[order])
        source_idx, profile_idx = np.nonzero(np.diff(counts, axis=1, prepend=-1))
        return cls(
            int(bounds[-1]),
            source_idx * bounds[-1] + bounds[profile_idx],
            counts[source_idx, profile_idx],
        )

    @property
    def sources(self) -> np.ndarray:
        """The source (column) index of each run."""
        return self.starts // self.height

    def divergences(self, probs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each column's sums of ``(p - q) ** 2 // q`` against all columns, given per-run probabilities."""
        sources = self.sources
        col_offsets = np.arange(sources[-1] + 1) * self.height
        for source, offset in enumerate(col_offsets):
            source_starts = self.starts[sources == source] - offset
            source_probs = probs[sources == source]
            bounds = distinct(
                np.concatenate(
                    [self.starts, np.add.outer(col_offsets, source_starts).ravel()]
                )
            )
            p = source_probs[
                np.searchsorted(source_starts, bounds % self.height, "right") - 1
            ]
            q = probs[np.searchsorted(self.starts, bounds, "right") - 1]
            lengths = np.diff(bounds, append=len(col_offsets) * self.height)
            yield np.add.reduceat(
                (p - q) ** 2 // q * lengths, np.searchsorted(bounds, col_offsets)
            )


def _compute_stripe_divergences(
    stripe: pa.Table, groups: pa.Table, smoothing: int
) -> pa.Table:
    """Compute one stripe's partial divergence for each ordered pair of sources. An empty stripe contributes zero."""
    source_names = groups["source"].combine_chunks()
    sums = np.zeros((len(source_names), len(source_names)), np.int64)
    if len(stripe):
        profiles = stripe["profile"].combine_chunks()
        entries = profiles.flatten()
        counts = np.zeros((len(source_names), len(stripe)), np.int64)
        source_idx = pc.index_in(entries.field("source"), source_names).to_numpy()
        counts[source_idx, parent_indices(profiles.value_lengths().to_numpy())] = (
            entries.field("count").to_numpy()
        )
        columns = RunColumns.encode(counts, stripe["width"].to_numpy())
        # Use Python integers to avoid int64 overflow for counts above nine billion.
        probs = (
            1
            + SCALE
            * (columns.counts + smoothing).astype(object)
            // groups["mass"].to_numpy()[columns.sources]
        )
        sums[:] = list(columns.divergences(probs.astype(np.int64)))
    left, right = np.nonzero(~np.eye(len(source_names), dtype=bool))
    pairs = {
        "source": source_names.take(left),
        "item": source_names.take(right),
        "value": sums[left, right],
    }
    return pa.table({"lang": groups["lang"].take(left), **pairs})


def build_term_profiles(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``total`` and per-source counts (``profile``) for each ``(lang, word)`` meeting ``min_documents``."""
    return (
        count_words(docs, _GROUP_KEYS, LETTERS_TRANSLATION)
        .groupBy("lang", "word")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list(F.struct("source", "count"))).alias("profile"),
        )
        .filter(F.col("documents") >= min_documents)
    )


def _compute_group_sizes(
    docs: DataFrame, terms: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute each group's smoothed token count (``mass``), plus ``lang_mass`` and ``stripes`` for its language."""
    term_counts = terms.select("lang", F.inline("profile")).union(
        docs.select(*_GROUP_KEYS, F.lit(0))
    )
    lang_stats = terms.groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("total").alias("total")
    )
    vocab_size = F.coalesce("vocabulary", F.lit(0))
    n_cells = vocab_size * F.count("*").over(Window.partitionBy("lang"))
    return (
        term_counts.groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("count"))
        .join(lang_stats, "lang", "left")
        .select(
            *_GROUP_KEYS,
            (F.col("count") + settings.smoothing * vocab_size).alias("mass"),
            (F.col("total") + settings.smoothing * vocab_size).alias("lang_mass"),
            (F.floor(n_cells / settings.stripe_cells) + 1).alias("stripes"),
        )
    )


def _compute_pairwise_divergences(
    terms: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    stripe_counts = groups.select("lang", "stripes").distinct()
    profiles = (
        lookup_join(terms, stripe_counts, ["lang"], "inner", spread_by=["word"])
        .groupBy(
            "lang", F.pmod(F.xxhash64("profile"), "stripes").alias("stripe"), "profile"
        )
        .agg(F.count("*").alias("width"))
        .withColumnRenamed("lang", "term_lang")
    )
    stripe_sources = groups.select(
        *_GROUP_KEYS,
        "mass",
        F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("stripe"),
    )
    return (
        profiles.groupBy("term_lang", "stripe")
        .cogroup(stripe_sources.groupBy("lang", "stripe"))
        .applyInArrow(
            lambda stripe, sources: _compute_stripe_divergences(
                stripe, sources, settings.smoothing
            ),
            _PAIRS_SCHEMA,
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _find_overrepresented_terms(
    terms: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    def estimate_prob(count_col: str, mass_col: str) -> Column:
        return 1 + floor_ratio(
            [F.lit(SCALE), F.col(count_col) + settings.smoothing], [F.col(mass_col)]
        )

    term_counts = terms.select("lang", "word", "total", F.inline("profile"))
    p = F.col("p")
    q = F.col("q")
    return (
        lookup_join(term_counts, groups, _GROUP_KEYS, "inner", spread_by=["word"])
        .withColumns(
            {
                "p": estimate_prob("count", "mass"),
                "q": estimate_prob("total", "lang_mass"),
            }
        )
        .filter(p > q)
        .select(
            *_GROUP_KEYS,
            F.col("word").alias("item"),
            floor_ratio([p - q, p - q], [q]).alias("value"),
        )
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compute ``(lang, source, part, item, value, rank)`` from ``(text, lang, source)`` rows using exact integer math.

    For a source or language with N tokens over a filtered vocabulary of V terms, a term's smoothed probability is
    ``p = 1 + SCALE * (count + smoothing) // (N + smoothing * V)``. Its divergence from q is ``(p - q) ** 2 // q``.

    - Part ``pair``: the item is another source in the language, and the value is the divergence summed over all terms.
    - Part ``term``: the item is a term that occurs in the source with a higher probability than in the language.

    Ranks start at 1 per source and part, ordered by descending value with ties broken by the item's UTF-8 bytes.
    Filtering on rank lets each task keep only its local top terms before the shuffle.

    A null text, language or source is treated as an empty string. Sources without terms are still compared, and all
    pairs have value 0 if the language's vocabulary is empty. Texts are not truncated, and duplicate rows count as
    separate documents. Empty input returns no rows, and extra columns are ignored.
    """
    docs = docs.select(
        "text", *(sanitize_text(name).alias(name) for name in _GROUP_KEYS)
    )
    terms = materialize(
        build_term_profiles(docs, settings.min_documents), "term-profiles"
    )
    groups = materialize(_compute_group_sizes(docs, terms, settings), "source-sizes")
    top_terms = _rank_values(
        _find_overrepresented_terms(terms, groups, settings), "term"
    ).filter(F.col("rank") <= settings.top_terms)
    return _rank_values(
        _compute_pairwise_divergences(terms, groups, settings), "pair"
    ).union(top_terms)


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's divergence from the others in its language, and its 200 most over-represented terms."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return audit_sources(docs)
