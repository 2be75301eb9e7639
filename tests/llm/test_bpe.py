"""Test pre-tokenisation against the reference regex, and BPE encoding against tiktoken."""

import itertools
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallymesh.llm.bpe import decode_tokens, encode_texts
from tallymesh.llm.merging import build_merge_tables, merge_pairs, merge_pairs_batch
from tallymesh.llm.pretokenizer import build_tables, piece_bounds
from tallymesh.llm.queries import load_multilingual_ranks
from tallymesh.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
)
from tests.support.rows import create_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return load_multilingual_ranks()


@pytest.fixture(scope="module")
def tables():
    return build_tables()


def pretokenize(tables, texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    bounds = piece_bounds(tables, batch).tolist()
    return [batch.raw[start:end].decode() for start, end in itertools.pairwise(bounds)]


def test_pretokenizer_matches_regex_on_all_short_texts(tables):
    alphabet = "!1 \n'ésrel"
    texts = [
        "".join(t) for n in range(6) for t in itertools.product(alphabet, repeat=n)
    ]
    texts.append(
        "".join(random.Random(6).choices(alphabet + "tmdvS\u00a0٣", k=100_000))
    )
    findall = regex.compile(PATTERN).findall
    assert pretokenize(tables, texts) == [
        piece for text in texts for piece in findall(text)
    ]


@pytest.mark.parametrize(
    ("kind", "samples"), [(r"\pL", "asrel"), (r"\pN", "1"), (r"\s", " \n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(tables, kind, samples):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    matched = bytes(
        build_tiktoken_encoding(BYTE_RANKS, kind).encode_ordinary(
            "".join(map(chr, code_points))
        )
    ).decode()
    functions = tables.functions.tolist()
    sample_functions = {functions[ord(sample)] for sample in samples}
    assert [cp for cp in code_points if functions[cp] in sample_functions] == list(
        map(ord, matched)
    )


@settings(deadline=None)
@given(
    st.permutations(["aa", "ab", "ba", "aab", "aaaa", "bab", "abab"]),
    st.text("ab", min_size=1),
)
def test_merge_pairs_matches_tiktoken_for_any_rank_order(tokens, piece):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert merge_pairs(piece.encode(), ranks) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece)


@settings(deadline=None)
@given(
    st.permutations(["aa", "ab", "ba", "aab", "aaaa", "bab", "abab", "cab"]),
    st.lists(st.text("abc", min_size=1)),
)
def test_batched_pieces_are_merged_independently(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts = [text for text in texts if text not in tokens]
    ids, bounds = merge_pairs_batch(
        Texts.of(pa.array(texts, pa.string())), build_merge_tables(ranks)
    )
    merged = [ids[start:end].tolist() for start, end in itertools.pairwise(bounds)]
    assert merged == list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_piece_in_vocabulary_is_encoded_without_intermediate_merges(spark):
    encoded = encode_texts(
        create_documents_df(spark, [(1, "abc\nabcd")]), BYTE_RANKS | {b"abc": 256}
    )
    assert collect_and_check_passthrough(encoded, "token_ids") == [([256, *b"\nabcd"],)]


def test_token_ids_offsets_and_round_trip(cramped, ranks):
    rng = random.Random(7)
    rows = [
        (i, generate_text(rng, 50) + " we'll  <|endoftext|> 12,5 ") for i in range(100)
    ]
    rows += [*EDGE_CASE_ROWS, (200, generate_text(rng, 250_000)), (201, " " * 5000)]
    result = decode_tokens(
        encode_texts(create_documents_df(cramped, rows), ranks), ranks
    )
    actual = collect_and_check_passthrough(
        result, "text", "token_ids", "token_offsets", "decoded"
    )
    assert len(actual) == len(rows)
    reference = build_tiktoken_encoding(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    for text, ids, offsets, decoded in actual:
        assert ids == reference.encode_ordinary(text or "")
        assert [*offsets, len(decoded)] == [
            0,
            *itertools.accumulate(map(token_lengths.get, ids)),
        ]
        assert decoded == (text or "").encode()


def test_null_and_empty_texts_produce_no_tokens(spark, ranks):
    result = decode_tokens(
        encode_texts(create_documents_df(spark, [(1, None), (2, "")]), ranks), ranks
    )
    assert (
        collect_and_check_passthrough(result, "token_ids", "decoded") == [([], b"")] * 2
    )


def test_decode_skips_null_ids_and_raises_on_unknown_ids(spark):
    def decode(*id_lists):
        encoded = create_df(spark, "token_ids ARRAY<INT>", zip(id_lists))
        return [
            row.decoded
            for row in decode_tokens(encoded, BYTE_RANKS | {b"ab": 300}).collect()
        ]

    assert decode(None, [300, None, 255]) == [b"", b"ab\xff"]
    for unknown_id in (-1, 299, 301):
        with pytest.raises(PythonException, match="IndexError"):
            decode([unknown_id])


def test_rejects_ranks_with_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 single bytes"):
        encode_texts(create_documents_df(spark, []), {b"a": 0})
