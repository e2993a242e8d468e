import base64
import hashlib
import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from halfstar.llm import bpe
from halfstar.llm.jobs import RANK_FILE, TOKENIZER_FILE, token_digests
from halfstar.llm.merges import NO_TOKEN, PairRanks, merge_single_word, merge_word_batch
from halfstar.llm.vocabulary import Vocabulary
from tests.llm.support import DOCUMENTS_SCHEMA, read
from tests.support import get_query_plan, rows

TEXT_FRAGMENTS = [
    *"aBz19.,'’-_é中🙂\x00\x1c\x85\xa0 　́ \t\n\r\v",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
RNG = random.Random(0)
EDGE_CASE_TEXTS = [
    "".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randrange(25))) for _ in range(4000)
]
EDGE_CASE_TEXTS += [
    "a" * 20_001,
    " " * 3000 + "x",
    "".join(RNG.choices("etaoinshr", k=30_000)),
    "=" * 5000,
]


def load_tiktoken_encoder(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(texts: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    return pa.chunked_array(
        bpe.encode_texts([pa.array(texts, pa.string())], vocabulary)
    ).to_pylist()


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_rank_file(f"{tokenizer_dir}/{RANK_FILE}")


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    toy_vocabulary = Vocabulary.from_ranks(
        {bytes([byte]): byte for byte in range(256)}
        | {b"bc": 256, b"aa": 257, b"ab": 258}
    )
    ranks = PairRanks(toy_vocabulary.pair_keys, toy_vocabulary.pair_ranks)
    pad = NO_TOKEN
    words = [[*b"aaa", pad], [*b"abc", pad]]
    expected = [[257, pad, 97, pad], [97, 256, pad, pad]]
    assert merge_word_batch(np.array(words), ranks).tolist() == expected
    assert [merge_single_word(word, ranks) for word in words] == expected


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_rank_file_encoding_matches_tiktoken(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    expected = load_tiktoken_encoder(path).encode_ordinary_batch(EDGE_CASE_TEXTS)
    assert encode_to_lists(EDGE_CASE_TEXTS, Vocabulary.from_rank_file(path)) == expected


def test_tokenizer_file_encoding_matches_tokenizers(tokenizer_dir):
    tokenizer = Tokenizer.from_file(path := f"{tokenizer_dir}/{TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            EDGE_CASE_TEXTS, add_special_tokens=False
        )
    ]
    assert (
        encode_to_lists(EDGE_CASE_TEXTS, Vocabulary.from_tokenizer_file(path))
        == expected
    )
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_tokenizer_file(f"{tokenizer_dir}/word_bpe_49k.json")


def test_pre_tokenization_matches_reference_libraries_for_all_code_points(
    tokenizer_dir, vocabulary
):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    tokenizer = Tokenizer.from_file(path := f"{tokenizer_dir}/{TOKENIZER_FILE}")
    spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(all_chars)]
    assert list(map(len, bpe.find_words(all_chars))) == [
        end - start for start, end in spans
    ]

    version_dependent_chars = (
        char
        for char in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(char) == "Cn"
    )
    boundary_chars = (
        all_chars[index] for start, end in spans for index in (start, end - 1)
    )
    text = "".join(
        f"a{char}'s 1{char}'s " for char in (*version_dependent_chars, *boundary_chars)
    )
    assert encode_to_lists([text], vocabulary) == [
        load_tiktoken_encoder(f"{tokenizer_dir}/{RANK_FILE}").encode_ordinary(text)
    ]
    assert encode_to_lists([text], Vocabulary.from_tokenizer_file(path)) == [
        tokenizer.encode(text).ids
    ]


def test_null_and_empty_texts_encode_to_empty_lists(vocabulary):
    assert encode_to_lists([None, ""], vocabulary) == [[], []]


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(frame, vocabulary, in_one_pass):
    texts = [None, "", "same", "same", "word, " * 400_000, *EDGE_CASE_TEXTS[:200]]
    documents = frame(DOCUMENTS_SCHEMA, [(None, text) for text in texts]).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    two_pass_result = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    result = (
        bpe.encode_and_decode(documents, vocabulary) if in_one_pass else two_pass_result
    )
    assert rows(result.select("decoded")) == sorted(
        ((text or "").encode(),) for text in texts
    )
    assert result.columns == documents.columns and "Exchange" not in get_query_plan(
        result
    )
    assert (bpe.encode_and_decode if in_one_pass else bpe.encode)(
        frame(DOCUMENTS_SCHEMA, []), vocabulary
    ).collect() == []


def test_invalid_token_ids_decode_to_null(frame, vocabulary):
    token_ids = frame(
        "n int, ids array<int>",
        list(enumerate([None, [0, None], [-1], [10**6], [], [0]])),
    )
    assert [row[2] for row in rows(bpe.decode(token_ids, vocabulary))] == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_token_digests_job_matches_tiktoken(spark, corpus, tokenizer_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    documents = read(corpus, "documents").sort_values("doc_id")
    documents["ids"] = load_tiktoken_encoder(
        f"{tokenizer_dir}/{RANK_FILE}"
    ).encode_ordinary_batch(documents.text.tolist())
    expected = [
        (
            document.doc_id,
            len(document.ids),
            sha256_hex(" ".join(map(str, document.ids))),
            sha256_hex(document.text),
        )
        for document in documents.itertuples()
    ]
    assert rows(token_digests(spark, corpus, tokenizer_dir)) == expected
