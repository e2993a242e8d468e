"""Byte-level BPE encoding and decoding. Neither needs a shuffle; the vocabulary is serialized in the task closure."""

import itertools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.llm.merges import NO_TOKEN, PairRanks, merge_words
from halfstar.llm.texts import (
    binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    list_array,
    release_memory,
    iter_slices,
)
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.arrays import flat, list_lengths

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added in Unicode 15.1 and 16.0. The tokenizer libraries use the character classes of 16.0, which
# is newer than Python's Unicode database and older than that of the regex package.
ADDED_BY_UNICODE_16 = regex.compile(
    r"[\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D65\U00010D6F-\U00010D85"
    r"\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E\U00011390-\U000113B5\U000113B7\U000113D1"
    r"\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BE0\U00011BF0-\U00011BF9\U00013460-\U000143FA"
    r"\U00016100-\U0001611D\U00016130-\U00016139\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF"
    r"\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED\U0001E5F0-\U0001E5FA\U0002EBF0-\U0002EE5D]"
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Fragments are deduplicated across this many text slices, so each is encoded only once per group.
SLICES_PER_GROUP = 32
FRAGMENT_BATCH_SIZE = 1 << 16
DECODE_BATCH_SIZE = 512

_WORD_REGEX = regex.compile(WORD_PATTERN)
_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, UNICODE_SPACE_LEAD_BYTES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add a column of token ids, without truncation or special tokens. Null or empty text yields an empty array."""

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_texts(batches, vocabulary)

    return documents.withColumn(output, encode_udf(text))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes, which is null if the id array is null or contains a null or unknown id.

    The result is binary because a truncated array may end in the middle of a multi-byte character.
    """
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
                yield _decode_lists(id_lists.slice(start, DECODE_BATCH_SIZE), tokens)

    return df.withColumn(output, decode_udf(ids_column))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``ids`` and their ``decoded`` bytes in a single UDF pass, for verifying a lossless round trip.

    Null or empty text yields no ids and no bytes.
    """

    @arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in encode_texts(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode_lists(id_lists, vocabulary.tokens)],
                ["ids", "decoded"],
            )

    result = round_trip_udf(text)
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    token_lists = list_array(
        tokens.take(valid_ids),
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def encode_texts(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Yield each text's token ids in input order, one slice at a time. Invalid UTF-8 is replaced with U+FFFD."""
    ranks = PairRanks(vocabulary.pair_keys, vocabulary.pair_ranks)
    slices = (text_slice for batch in batches for text_slice in iter_slices(batch))
    while group := list(itertools.islice(slices, SLICES_PER_GROUP)):
        yield from _encode_slice_group(group, vocabulary, ranks)
        release_memory()


def _encode_slice_group(
    slices: list[pa.Array], vocabulary: Vocabulary, ranks: PairRanks
) -> Iterator[pa.Array]:
    """Encode a group of text slices. Clears ``slices`` once the fragments are extracted, to free memory early."""
    fragments, offsets = zip(*map(_split_into_fragments, slices), strict=True)
    slices.clear()
    fragments = pa.chunked_array(fragments).dictionary_encode().chunks
    release_memory()
    distinct = fragments[-1].dictionary
    batches = (
        distinct.slice(start, FRAGMENT_BATCH_SIZE)
        for start in range(0, len(distinct), FRAGMENT_BATCH_SIZE)
    )
    encoded = pa.concat_arrays(
        [_encode_fragments(batch, vocabulary, ranks) for batch in batches]
    )
    for chunk, text_offsets in zip(fragments, offsets, strict=True):
        ids = encoded.take(chunk.indices)
        yield list_array(flat(ids), sizes_to_offsets(list_lengths(ids))[text_offsets])


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions where a ``WORD_PATTERN`` match always ends, which is far cheaper than running the regex.

    Splits before the last character of a whitespace run, also after it unless it is a space, and between an ASCII
    letter and an ASCII non-letter. Returns the fragments, with a trailing empty one, and each text's offset into them.
    """
    data, offsets = to_byte_buffer(texts)
    is_letter = _IS_LETTER.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_space_end = (
        _IS_SPACE.take(data[:-1])
        & _IS_NON_SPACE_START.take(data[1:])
        & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (is_space_end & (data[:-1] != 0x20)) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[:-2] |= is_space_end
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, np.append(boundaries, len(data))), np.searchsorted(
        boundaries, offsets
    )


def find_words(text: str) -> list[str]:
    """Return the ``WORD_PATTERN`` matches. Characters added after Unicode 16.0 do not count as letters or numbers."""
    if text.isprintable() or text.isascii():
        return _WORD_REGEX.findall(text)
    masked = (
        (
            char
            if unicodedata.category(char) != "Cn" or ADDED_BY_UNICODE_16.match(char)
            else "?"
        )
        for char in text
    )
    return [
        text[match.start() : match.end()]
        for match in _WORD_REGEX.finditer("".join(masked))
    ]


def _encode_fragments(
    fragments: pa.Array, vocabulary: Vocabulary, ranks: PairRanks
) -> pa.Array:
    matches = [
        find_words(fragment.decode(errors="replace")) for fragment in flat(fragments)
    ]
    words = pa.array(list(itertools.chain.from_iterable(matches)), pa.string()).cast(
        pa.binary()
    )
    data, offsets = to_byte_buffer(words)
    tokens = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    if vocabulary.whole_words:
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
        in_vocabulary = word_ids != NO_TOKEN
        tokens[np.repeat(in_vocabulary, sizes)] = NO_TOKEN
        tokens[starts[in_vocabulary]] = word_ids[in_vocabulary]
        starts = starts[~in_vocabulary]
        sizes = sizes[~in_vocabulary]
    merge_words(tokens, starts, sizes, ranks)
    has_token = tokens != NO_TOKEN
    fragment_offsets = offsets[
        sizes_to_offsets(np.fromiter(map(len, matches), np.int64))
    ]
    return list_array(tokens[has_token], sizes_to_offsets(has_token)[fragment_offsets])
