"""Load byte-level BPE vocabularies from rank files or Hugging Face ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from halfstar.llm.merges import pair_key

# Bytes that map to their own code point in a tokenizer file; the others map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """``tokens`` maps each token id to its bytes. With ``whole_words``, a word that is already a token skips merging."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    whole_words: bool

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary in which any two tokens merge if their concatenation is a token, as in ``tiktoken``."""
        candidate_pairs = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        return cls._build(
            ranks,
            (pair for pair in candidate_pairs if pair[0] in ranks and pair[1] in ranks),
            whole_words=True,
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Vocabulary:
        """Read a plain byte-level BPE. Only its listed pairs merge, and special tokens' names are ordinary text."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported_options += [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        if (
            "merges" not in model
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + i): byte
            for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
        }
        token_bytes = {
            token: bytes(char_to_byte[char] for char in token)
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        vocabulary = cls._build(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            ((token_bytes[left], token_bytes[right]) for left, right in merges),
            whole_words=model.get("ignore_merges", False),
        )
        if np.any(np.diff(vocabulary.pair_ranks) <= 0):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        return vocabulary

    @classmethod
    def _build(
        cls,
        token_to_id: Mapping[bytes, int],
        pairs: Iterable[tuple[bytes, bytes]],
        whole_words: bool,
    ) -> Vocabulary:
        if missing := [byte for byte in range(256) if bytes([byte]) not in token_to_id]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        merge_ranks = {
            pair_key(token_to_id[left], token_to_id[right]): token_to_id[left + right]
            for left, right in pairs
        }
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [token_to_id[bytes([byte])] for byte in range(256)], np.int32
            ),
            pair_keys=np.fromiter(merge_ranks.keys(), np.int64),
            pair_ranks=np.fromiter(merge_ranks.values(), np.int64),
            whole_words=whole_words,
        )
