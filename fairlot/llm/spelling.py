"""Common interface for byte-level BPE and SentencePiece: encode space-prefixed text and expose each token's bytes."""

import json
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from fairlot.llm.batches import to_binary_array, from_binary_array
from fairlot.llm.vocabulary import TextEncoder, Vocabulary

# Size limit of an encoder's token cache. It keeps the first words it sees, which tend to be the frequent ones.
REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_SPACE_MARKER = "▁"


class LoadedTokenizer(NamedTuple):
    """A loaded tokenizer. ``encode`` takes texts that are empty or start with a space, and returns ids and offsets."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    token_bytes: pa.BinaryArray


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the ``tokenizers`` library that treats special token strings as plain text."""

    vocabulary: Vocabulary

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read the JSON file on the machine that submits the job."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        return cls(Vocabulary(json.dumps(config)))

    def speller(self) -> LoadedTokenizer:
        """Load the tokenizer. Printable bytes map to themselves; the rest map to code points starting at U+0100."""
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        unprintable = sorted(set(range(256)).difference(alphabet))
        char_to_byte = dict(
            zip(alphabet[-len(unprintable) :], unprintable, strict=True)
        )
        tokenizer = self.vocabulary.tokenizer()
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        token_bytes = pa.array(
            (
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ),
            pa.binary(),
        )
        return LoadedTokenizer(TextEncoder(self.vocabulary).encode, token_bytes)


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model that prepends a space to each text."""

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read the model file on the machine that submits the job."""
        return cls(Path(path).read_bytes())

    def speller(self) -> LoadedTokenizer:
        """Load the tokenizer. A byte-fallback piece such as ``<0x0A>`` maps to that byte, and U+2581 to a space."""
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        token_bytes = (
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )
        split_into_words = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        return LoadedTokenizer(
            _SentencePieceEncoder(processor, split_into_words).encode,
            pa.array(token_bytes, pa.binary()),
        )


class _SentencePieceEncoder:
    """A caching encoder. If no piece spans a word boundary, only distinct uncached words are passed to the model."""

    def __init__(self, processor: SentencePieceProcessor, split_into_words: bool):
        self._processor = processor
        self._within_words = split_into_words
        self._known: dict[bytes, bytes] = {}
        self._room = REMEMBERED_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._within_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Keep a trailing space attached to its word, because the model returns no tokens for an empty string.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._ids_by_word(words.dictionary).take(words.indices), np.intc
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_by_word(self, distinct: pa.BinaryArray) -> pa.BinaryArray:
        words = distinct.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = self._processor.encode(
            [word[1:].decode() for word in words[miss_indices]], num_threads=1
        )
        for index, ids in zip(miss_indices, encoded, strict=True):
            packed_ids[index] = array("i", ids).tobytes()
            if self._room > 0:
                self._known[words[index]] = packed_ids[index]
                self._room -= (
                    len(words[index]) + len(packed_ids[index]) + _BYTES_PER_ENTRY
                )
        return pa.array(packed_ids, pa.binary())
