import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trialtide.llm.token_bytes import TokenBytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("a/09:é\0", min_size=1, max_size=30)), st.integers(0, 3))
def test_hash_and_digit_flag_are_independent_of_array_offset(tokens, offset):
    token_bytes = TokenBytes.of(pa.array(tokens, pa.string())[offset:])
    individual_hashes = [
        TokenBytes.of(pa.array([token])).hashes()[0] for token in tokens[offset:]
    ]
    assert token_bytes.hashes().tolist() == individual_hashes
    assert len(set(individual_hashes)) == len(set(tokens[offset:]))
    assert token_bytes.has_digit().tolist() == [
        bool(re.search("[0-9]", token)) for token in tokens[offset:]
    ]


def test_hash_depends_on_every_byte_and_its_position():
    tokens = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "\0bA"
    ]
    assert len(set(TokenBytes.of(pa.array(tokens)).hashes())) == len(tokens)
