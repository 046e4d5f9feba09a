"""Column expressions for text and text spans. A span has a ``start`` and an exclusive ``end``, in code points."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Each step combines every element with the one a stride earlier, and the stride doubles between steps. This is
    O(n log n), whereas appending to an array one element at a time would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )


def replace_spans(scanned_docs: DataFrame, replacement: str) -> DataFrame:
    """Replace the ``spans`` in each document's text with ``replacement`` and flatten the ``row`` struct.

    Spans must be sorted by start; overlapping spans get a single replacement. An integer ``n_chars`` column, if
    present, is updated when the text changes. Documents without spans are unchanged, including those with null text.
    """
    full_text = sanitize_text("row.text")
    has_spans = F.size("spans") > 0

    def rewrite_text(arrays: Column) -> Column:
        characters = arrays["characters"]
        running_max_ends = arrays["reached"]

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            gap_text = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end, F.concat(gap_text, F.lit(replacement))
            )

        return F.concat(
            F.array_join(F.transform("spans", build_segment), ""),
            F.substr(full_text, F.array_max(running_max_ends) + 1),
        )

    # A substring scans code points from the start of the text, whereas an array slice is linear in its own length.
    # Wrapping both arrays in a one-element array makes Spark evaluate them once instead of once per span.
    arrays = F.struct(
        F.split(full_text, "").alias("characters"),
        prefix_scan(F.col("spans.end"), F.greatest).alias("reached"),
    )
    text = F.when(has_spans, F.transform(F.array(arrays), rewrite_text)[0]).otherwise(
        F.col("row.text")
    )
    # Spark cannot plan these lambdas between two Python UDFs. It never moves partition-dependent expressions, so
    # this always-true condition stops them from being inlined into the arguments of a downstream UDF.
    rewritten = scanned_docs.select(
        "row", "spans", F.when(F.spark_partition_id() >= 0, text).alias("text")
    )

    row = F.col("row").withField("text", F.col("text"))
    for field in scanned_docs.schema["row"].dataType:
        if field.name == "n_chars" and isinstance(field.dataType, IntegralType):
            row = row.withField(
                "n_chars",
                F.when(has_spans, F.length("text")).otherwise(F.col("row.n_chars")),
            )
    return rewritten.select(row.alias("row")).select("row.*")
