"""Byte-pair encoding and decoding that matches the ids of the ``tokenizers`` library for the same tokenizer file.

Texts are split into chunks at guaranteed word boundaries, and only chunks missing from the worker's cache are encoded.
Chunks other than a single plain word are normalized and pre-tokenized by the library, so that its Unicode tables apply.
All merges are applied in this module, in rounds vectorized across many words.
"""

import json
import os
import re
from collections.abc import Collection
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from wagescope.llm.tasks import (
    WorkerBroadcast,
    as_binaries,
    as_lists,
    from_binaries,
    from_lists,
    map_texts,
    lengths_to_offsets,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Each worker caches the token ids of the first chunks it sees, which include all the frequent ones.
CACHED_CHUNKS = 300_000
CACHED_BYTES = 8 * 2**20

NO_MERGE = np.iinfo(np.int32).max

_UNSURE, _SPACE, _LINE_FEED, _VISIBLE, _LETTER, _STOP = range(6)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
# Bytes that map to their own code point in byte-level vocabularies. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PUNCTUATION = b"!,.:;?"
_LATIN_LETTERS = [char for char in map(chr, range(0x250)) if char.isalpha()]
# Probe text for detecting tokenizers whose words span chunk boundaries.
_PROBE = "It's  two words,\n 12 34 . ; é\t x!!y.\nEnd"


class MergeTable:
    """BPE merge rules, indexed by sorted symbol-pair keys."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._keys(left, right)
        order = np.argsort(keys, kind="stable")
        self._sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)
        self._merged = merged

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words concatenated in a flat symbol array. Return the flat tokens and per-word lengths.

        Each round merges all occurrences of each word's lowest-ranked pair. Fully merged words leave the working array.
        """
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        symbols = symbols.astype(np.int32)
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        stale = np.arange(len(symbols) - 1)
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            rank[stale] = np.where(
                word_ids[stale] == word_ids[stale + 1],
                self._rank(symbols, stale),
                NO_MERGE,
            )
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word_ids))
            )
            is_active = min_rank != NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            pairs = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (rank == min_rank))
            )
            symbols[pairs] = self._merged[rank[pairs]]
            is_active[pairs + 1] = False
            rank[pairs] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            rank = rank[is_active]
            changed = rank == -1
            rank[changed] = NO_MERGE
            stale = np.flatnonzero(changed[:-1] | changed[1:])
        word_ids = np.concatenate(finished_word_ids)
        tokens = np.concatenate(finished_symbols)[np.argsort(word_ids, kind="stable")]
        return tokens, np.bincount(word_ids, minlength=len(lengths))

    def _rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position, using binary search."""
        keys = self._keys(symbols[positions], symbols[positions + 1])
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(
            self._sorted_keys[indices] == keys, self._ranks[indices], NO_MERGE
        )

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class Codec:
    """Encoder and decoder for a parsed ``tokenizer.json`` with a byte-level BPE model.

    Special tokens are never inserted, but those present in the text get their ids. No truncation or padding is applied.
    Raises ``ValueError`` if the tokenizer's ids cannot be reproduced exactly.
    """

    def __init__(self, config: dict):
        _require_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        alphabet = _byte_alphabet()
        self._letter_bytes = str.maketrans(alphabet)
        self._inner_ids = _byte_ids(alphabet, vocabulary, "")
        self._final_ids = _byte_ids(
            alphabet, vocabulary, model.get("end_of_word_suffix") or ""
        )

        self._byte_kinds = _byte_kinds(self._added)
        unchanged = (
            letter
            for letter in _LATIN_LETTERS
            if self._words(f"a{letter}a") == [f"a{letter}a".encode()]
        )
        self._plain_word = f"^ ?[{''.join(unchanged)}]+$"
        self._drops_spaces = self._words(" a") == [b"a"]

        has_byte_decoder = config["decoder"] is not None
        self._separator = b"" if has_byte_decoder else b" "
        self._spellings = _spellings(
            vocabulary | self._added, alphabet if has_byte_decoder else {}
        )
        self.id_type = np.dtype("<u2" if len(self._spellings) <= 2**16 else "<u4")

        self._known_chunks = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        if self.encode(pa.array([_PROBE])) != self._encode_by_rules(pa.array([_PROBE])):
            raise ValueError(
                "The tokenizer's words reach across spaces or punctuation."
            )

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Self:
        """Load a tokenizer file from ``directory`` (default: TOKENIZER_DIR). Executors do not need access to it."""
        return cls(
            json.loads(
                Path(directory or os.environ[FOLDER_VARIABLE], name).read_text(
                    encoding="utf-8"
                )
            )
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode texts as token ids. Texts must be non-null."""
        text_offsets, data = from_binaries(texts)
        is_chunk_start = _word_boundaries(self._byte_kinds[data])
        is_chunk_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        id_offsets, ids = from_lists(self._recall(as_binaries(chunk_offsets, data)))
        return as_lists(id_offsets[np.searchsorted(chunk_offsets, text_offsets)], ids)

    def encode_documents(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, appending ``end_id`` to each. Return offsets and a flat id array of dtype ``id_type``."""
        offsets, ids = from_lists(self.encode(texts))
        return offsets + np.arange(len(offsets)), np.insert(
            ids.astype(self.id_type), offsets[1:], end_id
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        if not is_valid.all():
            offsets = lengths_to_offsets(is_valid)[offsets]
            flat_ids = flat_ids[is_valid]
        text_bytes = pc.binary_join(
            as_lists(offsets, self._spellings.take(flat_ids)), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _recall(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return each chunk's token ids. Dictionary-encoding with the cached chunks first identifies cache misses."""
        num_cached = len(self._known_chunks)
        coded = pa.concat_arrays([self._known_chunks, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_chunks(coded.dictionary[num_cached:].cast(pa.string())),
            ]
        )
        ends = from_binaries(coded.dictionary)[0][1:]
        cache_size = min(CACHED_CHUNKS, np.searchsorted(ends, CACHED_BYTES))
        self._known_chunks, self._known_ids = (
            coded.dictionary[:cache_size],
            ids[:cache_size],
        )
        return ids.take(coded.indices[num_cached:])

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        words = (
            pc.ascii_ltrim_whitespace(chunks.filter(is_plain))
            if self._drops_spaces
            else chunks.filter(is_plain)
        )
        ids = pa.concat_arrays(
            [
                as_lists(*self._merge(words, {})),
                self._encode_by_rules(chunks.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )

    def _encode_by_rules(self, chunks: pa.StringArray) -> pa.ListArray:
        chunk_words = [self._words(chunk) for chunk in chunks.to_pylist()]
        words = list(chain.from_iterable(chunk_words))
        added = {
            position: word
            for position, word in enumerate(words)
            if isinstance(word, int)
        }
        word_bytes = pa.array(
            [b"?" if isinstance(word, int) else word for word in words], pa.binary()
        )
        offsets, tokens = self._merge(word_bytes, added)
        return as_lists(
            offsets[lengths_to_offsets(list(map(len, chunk_words)))], tokens
        )

    def _merge(
        self, words: pa.Array, added: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as offsets and tokens. ``added`` maps positions of one-byte placeholders to added-token ids."""
        offsets, data = from_binaries(words)
        last = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last] = self._final_ids[data[last]]
        symbols[last[list(added)]] = list(added.values())
        tokens, lengths = self._merges.apply(symbols, np.diff(offsets))
        return lengths_to_offsets(lengths), tokens

    def _words(self, chunk: str) -> list[bytes | int]:
        """Normalize and pre-tokenize a chunk into words, interleaved with the ids of any added tokens."""
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                words.append(self._added[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                words.append(word.translate(self._letter_bytes).encode("latin-1"))
        return words


def encode_texts(
    df: DataFrame, codec: Codec, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add or replace column ``output`` with each text's untruncated token ids. Null and empty texts give no ids."""
    broadcast = WorkerBroadcast(df.sparkSession, codec)
    return df.withColumn(
        output,
        map_texts(lambda texts: broadcast.get().encode(texts), col(text), "array<int>"),
    )


def decode_ids(
    df: DataFrame, codec: Codec, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace column ``output`` with the text decoded from ``ids``. A null list decodes to an empty string."""
    broadcast = WorkerBroadcast(df.sparkSession, codec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast.get().decode(id_lists)

    return df.withColumn(output, arrow_udf(decode, "string")(ids))


def ids_to_bytes(ids: Column | str) -> Column:
    """Serialize lists of ids as little-endian unsigned 32-bit integers. The input must not contain nulls."""

    def pack(id_lists: pa.Array) -> pa.Array:
        offsets, values = from_lists(id_lists)
        return as_binaries(offsets, values.astype("<u4"))

    return arrow_udf(pack, "binary")(ids)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte value."""
    others = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(others)
    }


def _byte_ids(
    alphabet: dict[str, int], vocabulary: dict[str, int], suffix: str
) -> np.ndarray:
    """Return the token id of each single byte with ``suffix`` appended."""
    if any(char + suffix not in vocabulary for char in alphabet):
        raise ValueError("The vocabulary has no token for some bytes.")
    return np.array(
        [vocabulary[char + suffix] for char in sorted(alphabet, key=alphabet.get)],
        np.int32,
    )


def _byte_kinds(added: Collection[str]) -> np.ndarray:
    """Classify bytes for word boundary detection. Added tokens are never split or separated from a preceding space."""
    kinds = np.full(256, _UNSURE, np.uint8)
    kinds[0x21:0x7F] = kinds[0xC0:] = _VISIBLE
    kinds[list(ascii_letters.encode())] = _LETTER
    kinds[list(set(_PUNCTUATION) - set("".join(added).encode()))] = _STOP
    kinds[[*_WHITE_SPACE_LEADS, *(token.encode()[0] for token in added)]] = _UNSURE
    kinds[[0x20, 0x0A]] = _SPACE, _LINE_FEED
    return kinds


def _word_boundaries(kinds: np.ndarray) -> np.ndarray:
    """Mark safe split points: before a word's leading space or trailing punctuation, and after a single line feed."""
    is_visible = kinds >= _VISIBLE
    is_boundary = np.zeros(len(kinds) + 1, bool)
    is_boundary[:-2] = (kinds[:-1] == _SPACE) & is_visible[1:]
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _STOP)
    is_boundary[2:-1] |= is_visible[:-2] & (kinds[1:-1] == _LINE_FEED) & is_visible[2:]
    return is_boundary


def _spellings(tokens: dict[str, int], alphabet: dict[str, int]) -> pa.BinaryArray:
    """Build the id-to-bytes lookup table. Tokens with characters outside the alphabet are encoded as plain UTF-8."""
    token_bytes = [b""] * (max(tokens.values()) + 1)
    for token, token_id in tokens.items():
        token_bytes[token_id] = (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    added_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "dropout, prefixes or ignored merges": any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "words that are not plain bytes": last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"],
        "a decoder other than ByteLevel": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        != "ByteLevel",
        "added tokens with spaces or matching options": any(
            re.search(r"\s", token["content"]) or any(map(token.get, added_options))
            for token in config["added_tokens"]
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"The tokenizer has {'; '.join(feature for feature, found in unsupported.items() if found)}."
        )
