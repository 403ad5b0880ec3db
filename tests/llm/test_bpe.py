import codecs
import os
import random
import sys
import unicodedata
from array import array
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plyworks.llm import bpe, queries
from plyworks.llm.transducer import END, StreamDecoder, Transducer
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    sha256,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}
ALL_UNICODE_CHARS = "".join(
    map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
)


@cache
def vocabulary(name=queries.VOCABULARY_FILE):
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def create_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_query_matches_tiktoken(spark, server_logs, table):
    def build_expected_row(doc):
        ids = encoder.encode_ordinary(doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(doc["text"]),
        )

    encoder = create_tiktoken_encoder(vocabulary())
    actual = queries.token_digests(spark, server_logs).collect()
    assert sort_rows(actual) == sort_rows(map(build_expected_row, table("documents")))


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    unicode_text = "".join(
        f"a{c}1 {c} "
        for c in ALL_UNICODE_CHARS[:0x3100] + ALL_UNICODE_CHARS[0x3100::37]
    )
    rows = edge_case_rows() + [
        (20, unicode_text),
        (21, "<|endoftext|> it's   we'LL \n\n x"),
        (22, "-" * 999),
    ]
    tokenizer = bpe.Tokenizer(spark, vocabulary(name))
    encoded_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    encoder = create_tiktoken_encoder(vocabulary(name))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == encoder.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_newly_assigned_unicode_letters_and_numbers_match_tiktoken(spark):
    letters_and_numbers = regex.findall(r"[\p{L}\p{N}]", ALL_UNICODE_CHARS)
    texts = [f"{c}'s" for c in letters_and_numbers if unicodedata.category(c) == "Cn"]
    encoder = create_tiktoken_encoder(vocabulary())
    actual = (
        queries.tokenize_documents(create_documents_df(spark, texts))
        .select("doc_id", "token_ids")
        .collect()
    )
    assert len(actual) == len(texts)
    assert (
        sum(ids != encoder.encode_ordinary(texts[doc_id]) for doc_id, ids in actual)
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.tokenize_documents(create_documents_df(spark, [])).count() == 0


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks_and_small_cache(tokens, piece):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    expected = create_tiktoken_encoder(ranks, ".+").encode_ordinary(piece)
    for max_arcs in (3, 1000):
        transducer = Transducer(ranks, max_arcs)
        _, ids, _ = transducer.encode(pa.array(["ab" * 20, piece, "ba"])).to_pylist()
        assert array("i", ids).tolist() == expected
        assert piece in tokens or transducer.feed([*piece.encode(), END]) == (0, ids)


def test_tokens_are_emitted_with_bounded_lookahead():
    transducer = Transducer(vocabulary())
    rng = random.Random(1)
    token_lengths = {rank: len(token) for token, rank in vocabulary().items()}
    state = buffered_bytes = 0
    for byte in b"a" * 2000 + b"=" * 2000 + bytes(rng.choices(b"etaoinshr", k=5000)):
        state, emitted = transducer.feed(bytes([byte]), state)
        buffered_bytes += 1 - sum(token_lengths[token] for token in array("i", emitted))
        assert buffered_bytes <= 2 * max(token_lengths.values())


@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)).map(b"".join)
)
def test_streaming_decode_matches_batch_decode(data):
    decoder = StreamDecoder(BYTE_RANKS)
    streamed = "".join(decoder.feed([byte]) for byte in data) + decoder.finish()
    assert streamed == codecs.decode(data, errors="replace")


def test_multibyte_character_is_emitted_on_last_byte():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "é😀".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
    ]
    with pytest.raises(IndexError):
        decoder.feed([256])
