"""Vectorized operations must give each text the same result in any batch, including a batch of empty texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillhouse.llm.anchors import segment_by_anchor
from tillhouse.llm.html_text import main_text
from tillhouse.llm.linear import ngram_counts
from tillhouse.llm.pii_entities import DETECTORS, find_mentions
from tillhouse.llm.pii_surrogates import apply_original_format, surrogate
from tillhouse.llm.quality_classifier import build_passage_bags
from tillhouse.llm.shingle_sets import shingle_sets
from tillhouse.llm.text_arrays import (
    TextBuffer,
    decode_code_points,
    hash_ngrams,
    expand_ranges,
)


def text_strategy(*parts):
    return st.lists(st.sampled_from(parts), max_size=40).map("".join)


BLOCKS = st.lists(
    text_strategy("a", "B", "é", "\0", " ", " ", "\n", "a long word"),
    min_size=1,
    max_size=5,
)
fast_settings = settings(deadline=None, database=None, derandomize=True)


def describe_block(texts):
    array = pa.array(texts)
    shingles, bounds = shingle_sets(array, 3)
    bags, _ = build_passage_bags(TextBuffer.of(array))
    return list(
        zip(
            (shingles[start:end].tolist() for start, end in pairwise(bounds)),
            (
                bags.instances[start:end].tolist()
                for start, end in pairwise(bags.bounds)
            ),
            (
                (columns.tolist(), counts.tolist())
                for columns, counts in ngram_counts(*decode_code_points(array), 4)
            ),
            strict=True,
        )
    )


@fast_settings
@given(BLOCKS)
@example([""])
def test_features_are_independent_of_other_texts_in_batch(texts):
    assert describe_block(texts) == [describe_block([text])[0] for text in texts]


@fast_settings
@given(BLOCKS)
@example([""])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(texts):
    words = TextBuffer.of(pa.array(texts)).words()
    expected_words = [word for text in texts for word in text.encode().split()]
    assert [
        bytes(words.data[start:end]) for start, end in zip(words.starts, words.ends)
    ] == expected_words
    segments = segment_by_anchor(hash_ngrams(words.hashes(), 2), words.bounds, 2, 4)
    window_starts = expand_ranges(segments.starts, segments.ends).tolist()
    assert window_starts == [
        position
        for start, end in pairwise(words.bounds)
        for position in range(start, end - 3)
    ]
    anchor_by_window = {}
    for position, anchor in zip(
        window_starts, np.repeat(segments.anchors, segments.ends - segments.starts)
    ):
        assert (
            anchor_by_window.setdefault(
                tuple(expected_words[position : position + 4]), anchor
            )
            == anchor
        )


# The malformed markup and PII fragments below are synthetic test data.
@fast_settings
@given(
    text_strategy(
        *"<p> </p> <li> <td> <a href=x> <nav> <h1> <article> </div> <script> <!-- <![ <? < & &#x; x".split()
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(html):
    assert all(
        block == " ".join(block.split()) for block in main_text(html).split("\n")
    )


@fast_settings
@given(
    text_strategy(
        "İ",
        "ß",
        "語",
        "²",
        "_",
        "a",
        "@b.cc",
        "Dr ",
        "Ив",
        "ова",
        "Mary ",
        "+1 555 ",
        "0143",
        "pwd=",
        '"',
    )
)
def test_every_pii_mention_has_a_surrogate(text):
    for start, end, entity_type, value in find_mentions(text, DETECTORS):
        assert apply_original_format(
            text[start:end],
            entity_type,
            surrogate(b"made-up key", entity_type, value, attempt=20),
        )
