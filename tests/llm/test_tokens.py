"""Tests for tokenization and token attribution to sections and fields."""

import os
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streakline.llm.queries import line_token_counts
from streakline.llm.token_counts import count_field_tokens, count_section_tokens
from streakline.llm.tokenizer import ByteLevelEncoder, load_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    stored,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

_SNIPPETS = [" ", " ", "\n", " ", " ", "　", "'s", "x", "y", "é", "<|endoftext|>"]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_SNIPPETS) | st.text(max_size=3), max_size=30
).map("".join)


def attribute_tokens_to_parts(
    tokenizer: Tokenizer, parts: list[str], rule: str = "majority"
) -> list[tuple]:
    """Attribute tokens to parts using a per-character reference implementation.

    Return (index, start, end, token count, boundary-crossing token count, total tokens) for each part.
    """
    char_to_part = [index for index, part in enumerate(parts) for _ in part]
    spans = tokenizer.encode("".join(parts), add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in spans:
        part_ids = char_to_part[start:end]
        part_id = {
            "first": part_ids[0],
            "last": part_ids[-1],
            "majority": max(part_ids, key=part_ids.count),
        }[rule]
        token_counts[part_id] += 1
        crossing_counts[part_id] += part_ids[0] != part_ids[-1]
    bounds = [0, *accumulate(map(len, parts))]
    return [
        (n, *bounds[n : n + 2], token_counts[n], crossing_counts[n], len(spans))
        for n in range(len(parts))
    ]


def count_tokens_per_line(tokenizer: Tokenizer, docs: list[tuple]) -> list[tuple]:
    return [
        (doc_id, *counts)
        for doc_id, text in docs
        for counts in attribute_tokens_to_parts(
            tokenizer, re.findall(r"[^\n]*\n+|[^\n]+", text or "") or [""]
        )
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(st.none() | _TEXT_STRATEGY, min_size=1, max_size=4))
def test_byte_level_encoder_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert isinstance(encoder, ByteLevelEncoder)
    assert [ids.tolist() for ids in encoder.encode(column)] == [
        encoding.ids for encoding in expected
    ]
    spans = [[*map(tuple, spans.tolist())] for spans in encoder.spans(column)]
    assert spans == [encoding.offsets for encoding in expected]


def test_encodes_over_a_million_consecutive_spaces(spark, encoder):
    counts_df = count_section_tokens(
        table(spark, [(1, f"a{' ' * 1_100_000}b")]), encoder
    )
    assert counts_df.first().n_tokens == 1_100_001


def test_counts_edge_case_and_duplicate_rows_without_shuffle(spark, encoder, tokenizer):
    long_text = prose(random.Random(1), 60_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (50, long_text)]
    docs_df = add_conflicting_columns(
        table(spark, rows), "section start n_tokens sizes"
    )
    counts_df = count_section_tokens(docs_df, encoder)
    assert_same_rows(counts_df, count_tokens_per_line(tokenizer, rows))
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_tokens_spanning_fields_follow_attribution_rule(
    spark, encoder, tokenizer, rule
):
    rows = [
        (1, "inter", "nat", "ional"),
        (2, "t", None, "he end"),
        (3, "th", "", "is 😀"),
        (4,),
    ]
    docs_df = table(
        spark, rows, "doc_id bigint, title string, text string, sizes string"
    )
    fields = ["title", "text", "sizes"]
    expected = [
        (id_, fields[index], *counts)
        for id_, *parts in rows
        for index, *counts in attribute_tokens_to_parts(
            tokenizer, [p or "" for p in parts or [""] * 3], rule
        )
    ]
    assert any(crossing_count for *_, crossing_count, _ in expected)
    assert_same_rows(
        count_field_tokens(docs_df, encoder, fields, separator="", rule=rule), expected
    )


def test_whitespace_dropping_tokenizer_bypasses_byte_level_encoder(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoder = load_encoder(path)
    tokenizer = Tokenizer.from_file(path)
    assert not isinstance(encoder, ByteLevelEncoder)
    rows = [*enumerate(EDGE_CASE_TEXTS)]
    counts_df = count_section_tokens(table(spark, rows), encoder)
    assert_same_rows(counts_df, count_tokens_per_line(tokenizer, rows))
    expected = tokenizer.encode(EDGE_CASE_TEXTS[5], add_special_tokens=False).ids
    assert (
        encoder.encode(pa.array([None, EDGE_CASE_TEXTS[5]])).values.tolist() == expected
    )


def test_handles_empty_input_and_rejects_unknown_rule(spark, encoder):
    assert count_section_tokens(table(spark, []), encoder).isEmpty()
    with pytest.raises(ValueError, match="must be one of"):
        count_section_tokens(table(spark, []), encoder, rule="nearest")


def test_line_token_counts_match_reference_on_sample_data(spark, sample_dir, tokenizer):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        line_token_counts(spark, sample_dir), count_tokens_per_line(tokenizer, docs)
    )
