"""Vocabulary for the toxicity models: expressions (whole words or stems) that discriminate between the classes.

All neutral words share one out-of-vocabulary (OOV) token, since noise in their counts would outweigh the few
discriminative words. Frequencies are Kneser-Ney continuation counts (the number of distinct preceding words), so
duplicate texts add no weight. The vocabulary size is uncapped: every expression that meets the thresholds gets a token.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from fairlot.llm.batches import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    chunk_by_size,
    limit_arrow_batch_size,
)
from fairlot.llm.columns import digest
from fairlot.llm.kneser_ney import CLASSES
from fairlot.operators.keys import Lookup, fits_broadcast, join_lookup
from fairlot.operators.ordering import with_row_number
from fairlot.workspace import (
    materialize,
    materialize_with_metrics,
    short_lived_shuffles,
    stage_as_parquet,
)

STEM_LENGTHS = range(4, 9)
# Minimum frequency ratio between the classes, and minimum G-test statistic, for an expression to be discriminative.
MIN_RATIO = 3
MIN_EVIDENCE = 15

_OOV_TOKEN = 0
_WORDS_PER_CHUNK = 1 << 20


def sums_by_class(value: Column) -> list[Column]:
    """Return one sum of ``value`` per ``label``, aliased to the class name."""
    class_values = {
        name: when(col("label") == label, value).otherwise(0)
        for label, name in enumerate(CLASSES)
    }
    return [
        F.sum(class_value).alias(name) for name, class_value in class_values.items()
    ]


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_word_pairs(df: DataFrame, keep_col: str) -> DataFrame:
    """Explode ``text`` into one row per ``word``, with the previous word in ``before`` (empty for the first word)."""
    pairs = arrays_zip(
        col("words").alias("word"), array_prepend("words", "").alias("before")
    )
    return (
        df.select(keep_col, _words("text").alias("words"))
        .select(keep_col, inline(pairs))
        .filter("word IS NOT NULL")
    )


def _with_expressions(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per matching ``expression``: the word itself and its stems ending in ``*``."""
    stems = (
        expr(f"if(length(word) > {n}, concat(left(word, {n}), '*'), NULL)")
        for n in STEM_LENGTHS
    )
    return words.withColumn("expression", explode(array("word", *stems))).filter(
        "expression IS NOT NULL"
    )


def _select_discriminative_expressions(examples: DataFrame) -> DataFrame:
    """Return each discriminative ``expression`` with its ``lean``, the absolute log ratio of its class frequencies."""
    word_contexts = (
        _explode_word_pairs(examples, "label")
        .select("label", "word", F.hash("before"))
        .distinct()
    )
    with short_lived_shuffles(examples.sparkSession):
        word_counts = word_contexts.groupBy("word").agg(*sums_by_class(lit(1)))
        word_counts, totals = materialize_with_metrics(
            word_counts, **{name: F.sum(name) for name in CLASSES}
        )
    if not all(totals.get(name) for name in CLASSES):
        return word_counts.selectExpr("word AS expression", "0D AS lean").limit(0)

    counts = (
        _with_expressions(word_counts)
        .groupBy("expression")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    pooled_rate = expr("ordinary + toxic") / sum(totals.values())
    g_statistic = 2 * sum(
        col(name) * log(greatest(name, lit(1)) / totals[name] / pooled_rate)
        for name in CLASSES
    )
    # Smooth with two pseudocounts, split in proportion to class size, to keep the ratio finite.
    ordinary_rate, toxic_rate = (
        col(name) / totals[name] + 2 / sum(totals.values()) for name in CLASSES
    )
    significant = counts.filter(g_statistic >= MIN_EVIDENCE).select(
        "expression", F.abs(log(toxic_rate / ordinary_rate)).alias("lean")
    )
    return significant.filter(col("lean") >= math.log(MIN_RATIO))


def _words_to_tokens(words: pa.Array, expressions: pa.Array) -> np.ndarray:
    """Map each word to the 1-based index of its first matching expression, or ``_OOV_TOKEN`` if none matches."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    positions = [pc.index_in(distinct_words, expressions)]
    for n in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, n), "*", ""
        )
        positions.append(
            pc.if_else(pc.greater(lengths, n), pc.index_in(stems, expressions), None)
        )
    tokens = pc.add(pc.min_element_wise(*positions), 1).fill_null(_OOV_TOKEN)
    return tokens.to_numpy()[encoded.indices.to_numpy()]


def _count_bigrams(texts: pa.ListArray, expressions: pa.Array) -> pa.ListArray:
    """Return the distinct bigrams and their counts for each list of words."""
    n_tokens, chunks = len(expressions) + 1, []
    for rows in chunk_by_size(list_lengths(texts) + 1, _WORDS_PER_CHUNK):
        lengths = list_lengths(texts[rows])
        tokens = _words_to_tokens(texts[rows].flatten(), expressions)
        histories = np.roll(tokens, 1)
        histories[lengths_to_offsets(lengths)[:-1][lengths > 0]] = _OOV_TOKEN
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        keys, counts = np.unique(
            (text_indices * n_tokens + histories) * n_tokens + tokens,
            return_counts=True,
        )
        text_indices, bigrams = np.divmod(keys, n_tokens**2)
        bigram_counts = pa.StructArray.from_arrays(
            [pa.array(bigrams), pa.array(counts)], ["bigram", "n"]
        )
        chunks.append(
            to_list_array(
                bigram_counts,
                np.searchsorted(text_indices, np.arange(len(lengths) + 1)),
            )
        )
    return pa.concat_arrays(chunks)


@dataclass(frozen=True)
class Lexicon:
    """Maps each ``expression`` to a ``token`` ID, from 1 for the most discriminative. Words take the lowest matching ID."""

    expressions: Lookup
    n_tokens: int

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the lexicon on examples with a ``text`` and a ``label`` of 0 or 1."""
        discriminative = materialize(_select_discriminative_expressions(examples))
        ranked = with_row_number(
            discriminative, [], [desc("lean"), "expression"], "token"
        ).drop("lean")
        ranked, metrics = materialize_with_metrics(
            ranked, n=count("*"), small=fits_broadcast(ranked)
        )
        return cls(Lookup(ranked, metrics["small"]), metrics["n"] + 1)

    def with_bigrams(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``bigrams``, an array of each distinct token ``bigram`` and its count ``n``.

        The first word uses the OOV token as its history. A small lexicon is shipped to the executors in a UDF; a
        larger one is joined to the words of the deduplicated texts.
        """
        if not self.expressions.small:
            return self._joined_bigrams(df)
        limit_arrow_batch_size(df.sparkSession)
        expressions = (
            self.expressions.entries.toArrow()
            .sort_by("token")["expression"]
            .cast(pa.string())
        )

        @arrow_udf("array<struct<bigram: long, n: long>>")
        def count_bigrams(texts: pa.Array) -> pa.Array:
            return _count_bigrams(texts, expressions.combine_chunks())

        return df.withColumn("bigrams", count_bigrams(_words("text"))).drop("text")

    def _joined_bigrams(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("digest", digest(col("text")))
        pairs = _explode_word_pairs(
            df.select("digest", "text").dropDuplicates(["digest"]), "digest"
        )
        pairs = stage_as_parquet(
            pairs.groupBy("digest", "before", "word").agg(count("*").alias("n"))
        )
        candidates = self.expressions.attach(
            _with_expressions(stage_as_parquet(pairs.select("word").distinct())),
            ["expression"],
        )
        tokens = Lookup.measured(
            candidates.dropna().groupBy("word").agg(F.min("token").alias("token"))
        )
        histories = Lookup(tokens.entries.toDF("before", "history"), tokens.small)
        pairs = histories.attach(
            stage_as_parquet(tokens.attach(pairs, ["word"]).drop("word")), ["before"]
        ).fillna(_OOV_TOKEN)
        bigram = (col("history") * self.n_tokens + col("token")).alias("bigram")
        counts = pairs.groupBy("digest", bigram).agg(F.sum("n").alias("n"))
        # The collected list is bounded by the text's word count.
        bigram_lists = counts.groupBy("digest").agg(
            collect_list(struct("bigram", "n")).alias("bigrams")
        )
        joined = join_lookup(df.drop("text"), bigram_lists, ["digest"]).drop("digest")
        return joined.withColumn("bigrams", coalesce("bigrams", array()))
