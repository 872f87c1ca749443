"""A serializable ``tokenizers`` tokenizer that is shipped with tasks, so executors do not need a copy of its file."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from fairlot.llm.batches import to_binary_array, from_binary_array, lengths_to_offsets

# Size limit of an encoder's token id cache. It holds the first words seen, which tend to be the most frequent.
REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer's JSON file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read the tokenizer file on the machine that submits the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def highest_id(self) -> int:
        """Return the maximum token id, including special tokens."""
        return max(self.tokenizer().get_vocab().values())


def _build_utf8_suffix_mask(characters: list[str]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end UTF-8 text whose last character is in ``characters``."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


class _ByteLevelSplitPoints:
    """Finds positions where byte-level pre-tokenization starts a new word regardless of the wider context.

    Split points occur before a space or line feed that does not follow whitespace, and before a period or comma that
    follows a Latin letter.
    """

    def __init__(self) -> None:
        # Older versions of Unicode classify U+180E as whitespace.
        whitespace = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e"]
        letters = [*filter(str.isalpha, map(chr, range(0x100)))]
        self._allowed_after = np.stack(
            [~_build_utf8_suffix_mask(whitespace), _build_utf8_suffix_mask(letters)]
        )

    def among(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return a mask of which ``positions`` in UTF-8 ``data`` are split points."""
        current = data[positions]
        preceding = (data.take(positions - lag, mode="clip") for lag in (2, 1))
        return (
            self._opens(current)
            & self._allowed_after[(current > ord(" ")).view(np.uint8), *preceding]
        )

    def mask(self, data: np.ndarray) -> np.ndarray:
        """Return a split point mask over all positions in UTF-8 ``data``, including the end position."""
        candidates = np.flatnonzero(self._opens(data))
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[candidates] = self.among(data, candidates)
        return split_mask

    @staticmethod
    def _opens(data: np.ndarray) -> np.ndarray:
        return (
            (data == ord(" "))
            | (data == ord("\n"))
            | (data == ord("."))
            | (data == ord(","))
        )


class TextEncoder:
    """Batch encoder whose output exactly matches the tokenizer's with ``add_special_tokens=False``.

    For a plain byte-level tokenizer, only distinct uncached words are tokenized, which is many times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        self._cuts = _ByteLevelSplitPoints()
        token_to_id = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._dtype = np.min_scalar_type(max(token_to_id.values()))
        # A byte-level token has one character per byte of text.
        self._n_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._n_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._n_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._by_word = self._is_plain_byte_level()
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if not self._by_word:
            ids_per_text = [self._ids([[text.as_py()]]) for text in texts]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                np.array(list(map(len, ids_per_text)))
            )
        data, text_offsets = from_binary_array(texts, np.uint8)
        split_mask = self._cuts.mask(data)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._ids_by_word(words.dictionary).take(words.indices), self._dtype
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_by_word(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        if (
            self._known_words.nbytes + uncached_words.nbytes + ids.nbytes
            <= REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words separated by a split point as one string, then recover each word's ids from byte offsets."""
        data, offsets = from_binary_array(words, np.uint8)
        is_string_boundary = np.append(~self._cuts.among(data, offsets[:-1]), True)
        is_string_boundary[::_PIECES_PER_CALL] = True
        strings = (
            to_binary_array(data, offsets[is_string_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids = self._ids(batched(strings, _PIECES_PER_CALL))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets)
        )

    def _ids(self, batches: Iterable[Sequence[str]]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids_per_batch = (
            encode([strings], is_pretokenized=True, add_special_tokens=False)[0].ids
            for strings in batches
        )
        return np.fromiter(chain.from_iterable(ids_per_batch), self._dtype)

    def _is_plain_byte_level(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and isinstance(tokenizer.model, BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(set(token.content) & set(" \n.,") for token in added_tokens)
        )
