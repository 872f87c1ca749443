"""Alignment of two tokenizations of the same texts, for distillation and vocabulary transfer between models.

Each tokenization is a sparse token-by-byte matrix. Multiplying one by the transpose of the other gives an entry for
every pair of overlapping tokens. Token boundaries shared by both tokenizations split a text into groups, and the
product of the two token-by-group matrices pairs the tokens within each group. Texts are processed one chunk at a time
within their input partition, so no text is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_validate_utf8,
)

from fairlot.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    chunk_by_size,
)
from fairlot.llm.incidence import SparseRows
from fairlot.llm.spelling import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    LoadedTokenizer,
)
from fairlot.operators.keys import join_lookup
from fairlot.workspace import stage_as_parquet

# Link kinds: two tokens share a byte, end at the same byte, or belong to the same group.
OVERLAP = "overlap"
SAME_END = "same_end"
SAME_GROUP = "same_group"
# Bytes of text per chunk. Only one chunk's matrices are held in memory at a time.
PORTION_BYTES = 1 << 19
# Encode several chunks per call, since tokenizers process each distinct word only once.
_CHUNKS_PER_ENCODE_CALL = 8
_SEPARATORS = (",", "|", ";", "")

Tokenizer = ByteLevelTokenizer | SentencePieceTokenizer


class _Tokens(NamedTuple):
    """Flattened tokens of several texts: token ``ids``, byte ``lengths`` and per-text offsets in ``starts``."""

    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray

    def of_texts(self, text_slice: slice) -> "_Tokens":
        token_slice = slice(self.starts[text_slice.start], self.starts[text_slice.stop])
        return _Tokens(
            self.ids[token_slice],
            self.lengths[token_slice],
            self.starts[text_slice.start : text_slice.stop + 1] - token_slice.start,
        )

    def only(self, text_mask: np.ndarray) -> "_Tokens":
        counts = np.diff(self.starts)
        token_mask = np.repeat(text_mask, counts)
        return _Tokens(
            self.ids[token_mask],
            self.lengths[token_mask],
            lengths_to_offsets(counts * text_mask),
        )

    def spans(self) -> pa.Array:
        offsets = lengths_to_offsets(self.lengths)
        ends = offsets[1:] - np.repeat(offsets[self.starts[:-1]], np.diff(self.starts))
        return _to_struct_lists(
            self.starts, id=self.ids, start=ends - self.lengths, end=ends
        )


def _tokenize_lossless(
    texts: pa.Array, tokenizers: Sequence[LoadedTokenizer]
) -> list[_Tokens]:
    """Encode with each tokenizer, keeping tokens only for texts that round-trip byte for byte in all of them."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    tokenizations, is_lossless = [], np.ones(len(texts), bool)
    for encode, token_bytes in tokenizers:
        ids, starts = encode(prefixed)
        data, offsets = from_binary_array(token_bytes.take(ids), np.uint8)
        matches_input = pc.equal(
            to_binary_array(data, offsets[starts]), prefixed.cast(pa.binary())
        )
        is_lossless &= matches_input.to_numpy(zero_copy_only=False)
        tokenizations.append(_Tokens(ids.astype(np.int32), np.diff(offsets), starts))
    return (
        tokenizations
        if is_lossless.all()
        else [tokens.only(is_lossless) for tokens in tokenizations]
    )


def _to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    columns = [values.astype(np.int32) for values in fields.values()]
    return to_list_array(pa.StructArray.from_arrays(columns, list(fields)), offsets)


class _Alignment:
    """Alignment of two tokenizations of a chunk of texts. Tokens never span texts, so neither do links or groups."""

    def __init__(self, a: _Tokens, b: _Tokens, kind: str, id_strings: pa.Array):
        self.a = a
        self.b = b
        self._kind = kind
        self._numerals = id_strings
        a_bytes, b_bytes = (
            SparseRows.of_runs(lengths_to_offsets(tokens.lengths)) for tokens in (a, b)
        )
        self._overlaps = a_bytes @ b_bytes.transposed()
        rows = self._overlaps.rows()
        columns = self._overlaps.columns
        self._closing = np.flatnonzero(
            a_bytes.offsets[1:][rows] == b_bytes.offsets[1:][columns]
        )
        # Each pair of tokens with the same end offset marks the end of a group.
        self._a_groups = SparseRows.of_runs(np.append(0, rows[self._closing] + 1))
        self._b_groups = SparseRows.of_runs(np.append(0, columns[self._closing] + 1))

    @cached_property
    def _links(self) -> SparseRows:
        if self._kind == SAME_GROUP:
            return self._a_groups.transposed() @ self._b_groups
        if self._kind == OVERLAP:
            return self._overlaps
        a_last, b_last = (
            groups.offsets[1:] - 1 for groups in (self._a_groups, self._b_groups)
        )
        offsets = lengths_to_offsets(np.bincount(a_last, minlength=len(self.a.ids)))
        return SparseRows(
            offsets, b_last, self._overlaps.values[self._closing], len(self.b.ids)
        )

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._a_groups.offsets, self.a.starts))

    def n_links(self) -> np.ndarray:
        return np.diff(self._links.offsets[self.a.starts])

    def links(self) -> pa.Array:
        counts, links = self.n_links(), self._links
        a_first, b_first = (
            np.repeat(tokens.starts[:-1], counts) for tokens in (self.a, self.b)
        )
        return _to_struct_lists(
            lengths_to_offsets(counts),
            a=links.rows() - a_first,
            b=links.columns - b_first,
            weight=links.values,
        )

    def id_pairs(self) -> pa.Array:
        counts = self.n_links()
        id_bits = int(
            max(self.a.ids.max(initial=0), self.b.ids.max(initial=0))
        ).bit_length()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        packed_keys = (
            text_indices << id_bits | self.a.ids[self._links.rows()]
        ) << id_bits | self.b.ids[self._links.columns]
        (pairs, pair_counts), mask = (
            np.unique(packed_keys, return_counts=True),
            (1 << id_bits) - 1,
        )
        offsets = np.searchsorted(pairs, np.arange(len(counts) + 1) << 2 * id_bits)
        return _to_struct_lists(
            offsets, a_id=pairs >> id_bits & mask, b_id=pairs & mask, n=pair_counts
        )

    def groups(self) -> pa.Array:
        a_groups = self._a_groups
        b_groups = self._b_groups
        interleaved_ids = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        interleaved_ids[a_groups.columns + b_groups.offsets[a_groups.rows()]] = (
            self.a.ids
        )
        interleaved_ids[b_groups.columns + a_groups.offsets[1:][b_groups.rows()]] = (
            self.b.ids
        )
        separators = np.zeros(len(interleaved_ids), np.int32)
        starts = self.a.starts + self.b.starts
        separators[a_groups.offsets[1:] + b_groups.offsets[:-1] - 1] = (
            _SEPARATORS.index("|")
        )
        separators[a_groups.offsets[1:] + b_groups.offsets[1:] - 1] = _SEPARATORS.index(
            ";"
        )
        separators[starts[starts > 0] - 1] = _SEPARATORS.index("")
        data, offsets = from_binary_array(
            self._numerals.take(interleaved_ids * len(_SEPARATORS) + separators),
            np.uint8,
        )
        return to_binary_array(data, offsets[starts]).view(pa.string())


_TOKEN_SPANS_TYPE = "array<struct<id: int, start: int, end: int>>"
OUTPUTS: dict[str, tuple[str, Callable[[_Alignment], pa.Array | np.ndarray]]] = {
    "n_a": ("long", lambda alignment: np.diff(alignment.a.starts).astype(np.int64)),
    "n_b": ("long", lambda alignment: np.diff(alignment.b.starts).astype(np.int64)),
    "n_groups": ("long", _Alignment.n_groups),
    "n_links": ("long", _Alignment.n_links),
    "a_tokens": (_TOKEN_SPANS_TYPE, lambda alignment: alignment.a.spans()),
    "b_tokens": (_TOKEN_SPANS_TYPE, lambda alignment: alignment.b.spans()),
    "groups": ("string", _Alignment.groups),
    "links": ("array<struct<a: int, b: int, weight: int>>", _Alignment.links),
    "id_pairs": ("array<struct<a_id: int, b_id: int, n: int>>", _Alignment.id_pairs),
}


def align(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    kind: str = OVERLAP,
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Tokenize each text, prefixed with a space, using ``a`` and ``b`` and align the tokens.

    Returns ``doc_id`` and the columns selected by ``outputs``:

    - ``a_tokens``, ``b_tokens``: each token's id and byte range, where the prefix space is byte 0.
    - ``groups``: the ids between shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the positions of tokens linked according to ``kind``, with the number of shared bytes as ``weight``.
      For ``SAME_GROUP`` the weight is 1, and a group's link count is the product of its two token counts.
    - ``id_pairs``: the distinct pairs of linked ids, each with its link count.
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: token, group and link counts.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip it byte for
    byte. Texts are never split; a long text gets its own chunk and needs about 100 times its size in memory. Each input
    row produces one output row, including duplicates and null ids. Other columns are ignored. Empty input produces an
    empty result.
    """
    if kind not in (OVERLAP, SAME_END, SAME_GROUP):
        raise ValueError(
            f"tokens are linked by {OVERLAP}, {SAME_END} or {SAME_GROUP}, not by {kind!r}"
        )
    selected_outputs = {name: OUTPUTS[name] for name in outputs}

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = a.speller(), b.speller()
        vocab_size = max(len(tokenizer.token_bytes) for tokenizer in tokenizers)
        id_strings = pa.array(
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in _SEPARATORS
        )
        for batch in batches:
            for encode_slice in _chunk_batch(
                batch, PORTION_BYTES * _CHUNKS_PER_ENCODE_CALL
            ):
                tokenizations = _tokenize_lossless(
                    batch[encode_slice]["text"].cast(pa.string()), tokenizers
                )
                for text_slice in _chunk_batch(batch[encode_slice], PORTION_BYTES):
                    alignment = _Alignment(
                        *(tokens.of_texts(text_slice) for tokens in tokenizations),
                        kind,
                        id_strings,
                    )
                    results = {
                        name: compute(alignment)
                        for name, (_, compute) in selected_outputs.items()
                    }
                    yield pa.record_batch(
                        {"doc_id": batch[encode_slice][text_slice]["doc_id"], **results}
                    )

    texts_df = docs.select(
        "doc_id", coalesce(try_validate_utf8("text"), lit("")).alias("text")
    )
    column_types = {"doc_id": texts_df.dtypes[0][1]} | {
        name: dtype for name, (dtype, _) in selected_outputs.items()
    }
    return texts_df.mapInArrow(
        align_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _chunk_batch(batch: pa.RecordBatch, n_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(batch["text"]).to_numpy() + 1, n_bytes)


def count_token_links(aligned_df: DataFrame) -> DataFrame:
    """Return the corpus-wide link ``count`` and a ``best`` flag for each linked (``a_id``, ``b_id``) pair.

    ``best`` marks the most frequent pairs for each ``b_id``, including ties; these map one vocabulary onto the other.
    Each window partition holds at most one row per ``a_id``.
    """
    counts_df = (
        aligned_df.select(inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("n").alias("count"))
    )
    return counts_df.withColumn(
        "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(aligned_df: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with corpus frequency metrics for each text's links; see ``count_token_links``.

    ``n_best`` is the number of the text's links whose pair is flagged ``best``, and ``count_sum`` is the sum of the
    corpus-wide counts over all its links. Both are 0 for texts without links.
    """
    passthrough = struct(
        *aligned_df.drop("id_pairs", "n_best", "count_sum").columns
    ).alias("others")
    staged_df = stage_as_parquet(
        aligned_df.select(
            monotonically_increasing_id().alias("row_no"), passthrough, "id_pairs"
        )
    )
    pairs_df = join_lookup(
        staged_df.select("row_no", inline("id_pairs")),
        count_token_links(staged_df),
        ["a_id", "b_id"],
    )
    agg_exprs = expr("sum(if(best, n, 0)) AS n_best"), expr(
        "sum(n * count) AS count_sum"
    )
    support_df = pairs_df.groupBy("row_no").agg(*agg_exprs)
    joined_df = (
        staged_df.select("row_no", "others")
        .join(support_df, "row_no", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    return joined_df.select("others.*", "n_best", "count_sum")
