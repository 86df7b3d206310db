import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from aeroclime.llm import bpe, queries
from aeroclime.llm.tokens import ID_DTYPE, TextEncoder, tokenize, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [*" \n\xa0 aé́'.,!<", "  ", "The", "'s", "12", "<|endoftext|>"]


def apply_merges_naively(symbols, merges):
    while candidates := [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        (_, merged), pos = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True),
)
def test_merge_symbols_matches_naive_implementation(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    assert bpe.merge_symbols(symbols, merges) == apply_merges_naively(symbols, merges)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, name):
    path = tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    tokenizer = Tokenizer.from_file(path)
    bpe_rows = collect_by_id(
        bpe.decode(bpe.encode(documents(spark, texts), path), path)
    )
    tokenized_rows = collect_by_id(tokenize(documents(spark, texts), path, end_id=7))
    for doc_id, text in enumerate(texts):
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bpe_rows[doc_id].ids, ID_DTYPE).tolist() == expected_ids
        assert bpe_rows[doc_id].text == tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )
        assert np.frombuffer(tokenized_rows[doc_id].ids, ID_DTYPE).tolist() == [
            *expected_ids,
            7,
        ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer)
    assert encoder.follows_space.any()

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_encodes_full_text_when_tokenizer_does_not_support_chunking():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "Well, well. What now?"
    assert (
        TextEncoder(tokenizer).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_handles_null_ids_duplicate_rows_unknown_tokens_and_empty_input(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, ["a b", "a b", "c"], [1, 1, None]), path), path
    )
    assert [(row.doc_id, row.text) for row in round_trip_df.collect()] == [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
    ]
    ids_with_unknown = np.array([64, 2**32 - 1, 127], ID_DTYPE).tobytes()
    tokens_df = spark.createDataFrame(
        [(1, None), (2, ids_with_unknown)], "doc_id long, ids binary"
    )
    assert [row.text for row in bpe.decode(tokens_df, path).collect()] == [
        "",
        "a\ufffd",
    ]
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0


def test_round_trip_query_matches_tokenizers_library_on_sample_data(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    actual = collect_by_id(queries.bpe_round_trip(spark, data_dir))
    for document in read_sample_table(data_dir, "documents"):
        ids = tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
        expected = (
            np.array(ids, ID_DTYPE).tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual[document["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in expected),
        )
