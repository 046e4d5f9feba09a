import random
import re

import pytest

from peakledger.llm import license_scan

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_tied_templates_are_all_flagged_as_best_match(spark):
    docs_df = spark.createDataFrame([(1, "free to use")], "doc_id long, text string")
    [row] = license_scan.find_licenses(
        docs_df, [("a", "free to use"), ("b", "Free, to use"), ("c", "free to")]
    ).collect()
    assert {match.label: match.best for match in row.matches} == {
        "a": True,
        "b": True,
        "c": False,
    }
