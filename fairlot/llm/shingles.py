"""Word shingles for a batch of texts, either hashed for sketching or given collision-free ids for exact comparison.

ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than the shingle size yields one
shingle containing all its words; a text without words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fairlot.llm.batches import list_lengths, lengths_to_offsets, concat_ranges

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BITS = 64


class Shingles:
    """All shingles in a batch of texts, including duplicates; ``counts`` holds the number of shingles per text."""

    def __init__(self, texts: pa.Array, size: int):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        n_words = list_lengths(word_lists)
        words = word_lists.flatten().dictionary_encode()
        self._size = size
        self._vocabulary = words.dictionary
        # Pad short texts to the shingle size with an out-of-vocabulary id.
        offsets = lengths_to_offsets(np.maximum(n_words, size))
        self._words = np.full(offsets[-1], len(self._vocabulary))
        self._words[concat_ranges(offsets[:-1], n_words)] = words.indices.to_numpy()
        self.counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        self._starts = concat_ranges(offsets[:-1], self.counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        vocab_bytes = self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, vocab_bytes), 0], np.uint64
        )[self._words]
        hashes = np.zeros(len(word_hashes) - self._size + 1, np.uint64)
        for offset in range(self._size):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes[self._starts]

    def numbers(self) -> np.ndarray:
        """Return a compact integer id for each shingle. Within a batch, ids match if and only if shingles match."""
        shingle_ids = self._words[self._starts]
        for offset in range(1, self._size):
            prefix_keys = (
                shingle_ids * (len(self._vocabulary) + 1)
                + self._words[self._starts + offset]
            )
            shingle_ids = (
                pa.array(prefix_keys)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return shingle_ids


class ShingleSets:
    """Exact shingle sets for a batch of texts, indexed for one-to-many intersections.

    Frequent shingles are stored in bitsets and the rest in an inverted index. Neither representation
    uses more memory than the sets themselves.
    """

    def __init__(self, texts: pa.Array, size: int):
        shingles = Shingles(texts, size)
        n_texts = len(texts)
        pair_keys = np.sort(shingles.numbers() * n_texts + shingles.owners())
        shingle_ids, self._holders = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts
        )
        self.sizes = np.bincount(self._holders, minlength=n_texts)
        self._n_holders = np.bincount(shingle_ids)
        self._first_holder = lengths_to_offsets(self._n_holders)

        is_frequent = self._n_holders > max(1, n_texts // _WORD_BITS)
        frequent_mask = is_frequent[shingle_ids]
        word_index, bit_index = np.divmod(
            (np.cumsum(is_frequent) - 1)[shingle_ids[frequent_mask]], _WORD_BITS
        )
        self._bits = np.zeros((n_texts, is_frequent.sum() // _WORD_BITS + 1), np.uint64)
        np.add.at(
            self._bits,
            (self._holders[frequent_mask], word_index),
            np.uint64(1) << bit_index.astype(np.uint64),
        )

        rare_mask = ~frequent_mask & (self._n_holders[shingle_ids] > 1)
        self._rare = shingle_ids[rare_mask][np.argsort(self._holders[rare_mask])]
        self._first_rare = lengths_to_offsets(
            np.bincount(self._holders[rare_mask], minlength=n_texts)
        )

    def intersections(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Count the shingles that the text at ``text_index`` shares with each text in ``other_indices``."""
        rare_ids = self._rare[
            self._first_rare[text_index] : self._first_rare[text_index + 1]
        ]
        postings = self._holders[
            concat_ranges(self._first_holder[rare_ids], self._n_holders[rare_ids])
        ]
        frequent_overlap = np.bitwise_count(
            self._bits[other_indices] & self._bits[text_index]
        ).sum(axis=1, dtype=np.int64)
        return (
            frequent_overlap
            + np.bincount(postings, minlength=len(self.sizes))[other_indices]
        )
