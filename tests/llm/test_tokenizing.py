"""Test token counts and BPE IDs, using the ``tokenizers`` library as the reference."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bpe import ID_TYPE, Codec, decode_documents, encode_documents
from starloom.llm.pretokens import PreTokenizer, resolve_tokenizer_path
from starloom.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from starloom.llm.token_counts import count_tokens
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_text
from tests.support.plans import count_shuffles
from tests.support.rows import row_multiset, create_df

# Synthetic texts with special tokens, unusual characters and words far over the short-word limit.
TEXTS = [
    *ODD_TEXTS,
    "It's   they'll\n\n 'S x'd!'s 12 3,4  ",
    "a<|endoftext|> b <|startoftext|><|endoftext|><|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ ﬁ 각 ạ᷸̇́ Ɤ\U000323b0",
    "</w> the</w>",
    "a" * 5_000 + " " + "=" * 777 + " " * 300 + "x",
    generate_text(1, 3_000).replace(" ", ""),
    " ".join("international"[:n] * 5 for n in range(1, 14)),
    generate_text(2, 200_000),
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def definition(path):
    return Path(path.removeprefix("file://")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return Codec(definition)


@pytest.fixture(scope="module")
def encoded_rows(library):
    return [(doc_id, get_reference_token_ids(library, text)) for doc_id, text in ROWS]


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("table_size", [0, 1_000])
def test_token_counts_match_reference_with_and_without_lookup_table(
    spark, path, encoded_rows, table_size
):
    counts_df = count_tokens(
        create_documents_df(spark, ROWS), path, table_size=table_size
    )
    assert count_shuffles(counts_df) == 0
    assert row_multiset(counts_df, "doc_id", "n_tokens") == row_multiset(
        (n, len(ids)) for n, ids in encoded_rows
    )


def test_token_ids_and_decoded_texts_match_reference(
    spark, path, library, encoded_rows
):
    encoded_df = encode_documents(create_documents_df(spark, ROWS), path, decode=True)
    assert count_shuffles(encoded_df) == 0
    assert row_multiset(
        encoded_df, "doc_id", "n_tokens", "token_ids", "decoded"
    ) == row_multiset(
        (n, len(ids), np.array(ids, ID_TYPE).tobytes(), library.decode(ids, False))
        for n, ids in encoded_rows
    )


def test_byte_level_ids_decode_to_the_original_text(spark):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, ROWS), path), path
    )
    assert row_multiset(decoded_df, "doc_id", "decoded") == row_multiset(
        (n, text or "") for n, text in ROWS
    )


def test_decoding_null_unknown_and_partial_ids_matches_reference(spark, path, library):
    ids = [158, 999_999, 64, 2**32 - 1]
    input_df = create_df(
        spark, {"token_ids": "binary"}, [(None,), (np.array(ids, ID_TYPE).tobytes(),)]
    )
    assert row_multiset(decode_documents(input_df, path), "decoded") == row_multiset(
        [("",), (library.decode(ids),)]
    )


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()
    assert encode_documents(create_documents_df(spark, []), path).isEmpty()


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | st.text("the 's\n.1É"), max_size=4))
def test_encoding_arbitrary_texts_matches_reference(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [get_reference_token_ids(library, text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encoding_sampled_unicode_characters_matches_reference(codec, library):
    code_points = random.Random(0).sample(
        [*range(0xD800), *range(0xE000, 0x20000)], 8_000
    )
    texts = [
        f"A{chr(code_point)} {chr(code_point)}1'{chr(code_point)}́"
        for code_point in code_points
    ]
    expected = [
        token_id
        for text in texts
        for token_id in get_reference_token_ids(library, text)
    ]
    assert codec.encode(pa.array(texts))[0].tolist() == expected


def test_rejects_unsupported_tokenizer_config(definition):
    config = json.loads(definition)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        PreTokenizer(json.dumps(config))
