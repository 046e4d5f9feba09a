import hashlib
import random
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings as examples
from hypothesis import strategies as st
from peakledger.llm.decontamination import SuffixAutomaton


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=20))
def test_suffix_automaton_finds_longest_match_at_every_position(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in item for item in [*items, ""])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, _, length in automaton.longest_matches(text.encode(), 0)
    ] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1
