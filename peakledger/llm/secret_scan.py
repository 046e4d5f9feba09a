"""Secret scanning: detect and redact passwords, keys and tokens using only built-in Spark expressions.

Each rule's regex is converted to a Boolean trigram query that every matching text satisfies. The query is evaluated
against an inverted index, and the regex runs only on the resulting candidates. A rule with no required trigrams runs
on every document. See Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

import operator
import re
import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.texts import sanitize_text, replace_spans, prefix_scan
from peakledger.sources.scratch import new_scratch_path

# Subpatterns that can match more strings than this are not expanded into an exact set.
MAX_EXACT_STRINGS = 32
# Posting lists are split into bitmaps of 64 consecutive keys, so no trigram becomes a hot key.
_BITMAP_SHIFT = 6
_BITMAP_KEYS = 1 << _BITMAP_SHIFT


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that never matches the empty string. ``group`` captures the secret and must end the match.

    Matches are found left to right without overlap. Secrets shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "bearer",
        r"(?i)authorization[\"']?:\x20*[\"']?bearer\x20+([A-Za-z0-9+/_.~=-]{16,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([\w.~%!$&*+=-]+)(?=@)", group=1),
    # A key may have encryption headers. If the END line is missing, the match extends through the last base64 line.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:\s|\\[rn])++(?:Proc-Type|DEK-Info): *[A-Za-z0-9,-]++)*+"
        r"(?:[A-Za-z0-9+/=\\\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
        r"|(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{16,}+)++(?:\r?\n[A-Za-z0-9+/=]++(?![^\r\n]))?)",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


# Regex to trigram query conversion


@dataclass(frozen=True)
class AllOf:
    """Logical AND of the terms. With no terms, it matches any text."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of the terms."""

    terms: frozenset["Query"]


# A string query is a single trigram that the lowercased text must contain.
Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(terms: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(term.terms if isinstance(term, AllOf) else {term} for term in terms)
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = frozenset(terms)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's exact set of matching strings to a trigram query. Queries are returned unchanged."""
    if not isinstance(known, set):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal_strings
    )


def _concat_parts(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    exact_set, completed = {""}, []
    for part in parts:
        if isinstance(part, set) and len(exact_set) * len(part) <= MAX_EXACT_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
        elif isinstance(part, set):
            completed, exact_set = [*completed, exact_set], part
        else:
            completed, exact_set = [*completed, exact_set, part], {""}
    return _all_of(map(_as_query, [*completed, exact_set])) if completed else exact_set


def _expand_character_class(members: Sequence[tuple]) -> set[str] | Query:
    if (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java reads this as a class within a class")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if any(low < ord(" ") or high > ord("~") for low, high in ranges):
        return MATCH_ALL
    return {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}


def _analyze_nodes(nodes: Iterable[tuple]) -> set[str] | Query:
    return _concat_parts([_analyze_node(node) for node in nodes])


def _analyze_node(node: tuple) -> set[str] | Query:
    match node:
        case syntax.LITERAL, code:
            return {chr(code).lower()} if ord(" ") <= code <= ord("~") else MATCH_ALL
        case syntax.IN, members:
            return _expand_character_class(members)
        case (syntax.SUBPATTERN, (_, _, _, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _analyze_nodes(inner)
        case syntax.BRANCH, (_, branches):
            results = [_analyze_nodes(branch) for branch in branches]
            all_exact = all(isinstance(branch, set) for branch in results)
            return (
                set().union(*results) if all_exact else _any_of(map(_as_query, results))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            inner_result = _analyze_nodes(inner)
            if (min_count, max_count) == (0, 1) and isinstance(inner_result, set):
                return inner_result | {""}
            unroll_count = min(min_count, 3)
            return _concat_parts(
                [inner_result] * unroll_count + [MATCH_ALL] * (max_count > unroll_count)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match of the Java regex.

    Returns ``MATCH_ALL`` if no trigram is required, or if the regex uses syntax that Java and Python do not share.
    """
    with warnings.catch_warnings(action="error", category=FutureWarning):
        try:
            return _as_query(_analyze_nodes(syntax.parse(pattern)))
        except (re.error, FutureWarning):
            return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


# Inverted index


def build_trigram_index(
    texts: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists ``(trigram, block, bitmap)`` from rows with an integer ``key`` and a ``text``.

    Bit ``i`` is set if the lowercased text with key ``64 * block + i`` contains the three-byte trigram. Store the
    full index to support arbitrary queries, or pass ``only`` to index just the trigrams that will be queried.
    """
    data = F.col("data")
    trigram = F.substr(data, F.col("position"), F.lit(3)).alias("trigram")
    postings = (
        texts.select(
            F.col("key").cast("long"), F.lower("text").cast("binary").alias("data")
        )
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)))),
        )
        .select("key", trigram)
    )
    predicate = (
        F.length("trigram") == 3
        if only is None
        else F.col("trigram").cast("string").isin(sorted(only))
    )
    key_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("key", F.lit(_BITMAP_KEYS)).cast("int"),
    )
    return (
        postings.filter(predicate)
        .groupBy("trigram", F.shiftright("key", _BITMAP_SHIFT).alias("block"))
        .agg(F.bit_or(key_bit).alias("bitmap"))
    )


def _evaluate_query(query: Query, bitmaps: Column) -> Column:
    """Return the bitmap of keys that satisfy a query by combining its trigram bitmaps with bitwise AND and OR."""
    if isinstance(query, str):
        return F.coalesce(bitmaps[query], F.lit(0))
    term_bitmaps = [_evaluate_query(term, bitmaps) for term in query.terms]
    if isinstance(query, AllOf):
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), term_bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), term_bitmaps)


def candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``key`` matching any query, with one ``satisfies`` flag per query. No query may be ``MATCH_ALL``."""
    trigram = F.col("trigram").cast("string")
    blocks = (
        index.filter(trigram.isin(sorted(set().union(*map(trigrams_of, queries)))))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(trigram, "bitmap"))).alias(
                "bitmaps"
            )
        )
    )
    query_bitmaps = F.array(
        *(_evaluate_query(query, F.col("bitmaps")) for query in queries)
    ).cast("array<long>")
    return (
        blocks.select("block", query_bitmaps.alias("answers"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BITMAP_KEYS - 1))))
        .select(
            (F.col("block") * _BITMAP_KEYS + F.col("bit")).alias("key"),
            F.transform("answers", lambda bitmap: F.bit_get(bitmap, "bit") == 1).alias(
                "satisfies"
            ),
        )
        .filter(F.array_contains("satisfies", True))
    )


# Verification


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans. Spark exposes no match offsets, so they are prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_span(secret: Column, end: Column) -> Column:
        start = end - F.length(secret)
        return F.struct(
            start.alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    ends = prefix_scan(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        operator.add,
    )
    spans = F.zip_with(
        F.regexp_extract_all(text, pattern, rule.group), ends, build_span
    )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _scan_documents(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each input row as a ``row`` struct, along with the ``spans`` of its secrets."""
    # Rows with the same key share postings. This can add candidates but never causes a false negative.
    key = F.coalesce(F.col("doc_id").try_cast("long"), F.octet_length("text")).alias(
        "key"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), key, sanitize_text("text").alias("text")
    )
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed_queries = [query for query in queries if query != MATCH_ALL]
    index = build_trigram_index(
        keyed_docs, only=set().union(*map(trigrams_of, indexed_queries))
    )

    # Materialize the candidates so Spark knows their size and can broadcast them if they are small enough.
    candidates_path = new_scratch_path(docs.sparkSession, "secret-candidates")
    candidates(index, indexed_queries).write.parquet(candidates_path)
    candidate_keys = docs.sparkSession.read.parquet(candidates_path)

    text, spans = F.col("text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        is_candidate = (
            F.lit(True)
            if query == MATCH_ALL
            else F.col("satisfies")[indexed_queries.index(query)]
        )
        rule_spans = F.when(
            is_candidate,
            F.when(text.rlike(rule.pattern), _find_rule_spans(text, rule, rule_index)),
        )
        spans.append(F.coalesce(rule_spans, F.array()))
    return keyed_docs.join(candidate_keys, "key", "left").select(
        "row", F.sort_array(F.concat(*spans)).alias("spans")
    )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, a sorted array of ``(start, rule, end, kind)`` structs.

    ``rule`` is an index into ``rules``, which must not be empty. Offsets are in code points, and ``end`` is
    exclusive. Spans from different rules may overlap. Null or empty text has no spans. Each row's full text is
    scanned independently, even if its id is null or duplicated. Empty input returns no rows, and other columns are
    ignored.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping all rows and columns. Rows without secrets are unchanged."""
    return replace_spans(_scan_documents(docs, rules), placeholder)


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' spans."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES])
    )
    return find_secrets(docs).select(
        "doc_id",
        F.size(F.filter("spans", lambda span: span["kind"] == "assign"))
        .cast("long")
        .alias("n_assign"),
        F.size(F.filter("spans", lambda span: span["kind"] == "access"))
        .cast("long")
        .alias("n_access"),
        F.size(F.filter("spans", lambda span: span["kind"] == "hex"))
        .cast("long")
        .alias("n_hex"),
        F.sha2(F.array_join(F.transform(base_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
    )
