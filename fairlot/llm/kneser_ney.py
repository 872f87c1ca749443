"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

    P_c(w | h) = max(count_c(h, w) - D, 0) / count_c(h)           + rest_c(h) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / sum of contexts_c    + rest_c * P(w)
    P(w)       = (contexts_0(w) + contexts_1(w) + 1) / their sum

``contexts_c(w)`` is the continuation count: the number of distinct tokens that precede ``w`` in class ``c``. Each
``rest`` is a backoff weight: the probability mass freed by discounting. A token that is rare or unseen in one class
therefore gets its probability from the shared counts.

The models are stored as tables of all observed bigrams. Small tables are shipped to the executors in the scoring
UDF, while larger ones are joined. Both strategies produce the same scores.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    to_json,
    try_divide,
)

from fairlot.llm.batches import list_lengths
from fairlot.llm.columns import digest
from fairlot.operators.keys import Lookup, join_lookup
from fairlot.workspace import materialize_with_metrics, stage_as_parquet

DISCOUNT = 0.75
CLASSES = ("ordinary", "toxic")


def _class_column_names(prefix: str) -> list[str]:
    return [prefix + name for name in CLASSES]


def _discounted_probability(count: Column, total: Column) -> Column:
    return greatest(count - DISCOUNT, lit(0)) / greatest(total, lit(1))


def _backoff_weight(n_discounts: Column, total: Column) -> Column:
    return coalesce(try_divide(DISCOUNT * n_discounts, total), lit(1.0))


def _build_token_stats(counts: DataFrame, n_tokens: int) -> DataFrame:
    """Compute the history count (``total_``), backoff weight (``rest_``) and ``unigram_`` probability per token and class."""
    seen_flags = [(col(name) > 0).cast("long") for name in CLASSES]
    history_counts = counts.select(
        expr(f"bigram div {n_tokens}"), *CLASSES, *seen_flags
    )
    continuation_counts = counts.select(col("bigram") % n_tokens, *seen_flags)
    combined_counts = (
        counts.sparkSession.range(n_tokens)
        .toDF("token")
        .unionByName(
            history_counts.toDF(
                "token",
                *_class_column_names("total_"),
                *_class_column_names("followers_"),
            ),
            True,
        )
        .unionByName(
            continuation_counts.toDF("token", *_class_column_names("contexts_")), True
        )
    )
    token_counts, totals = materialize_with_metrics(
        combined_counts.fillna(0)
        .groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in combined_counts.columns[1:])),
        **{f"contexts_{name}": F.sum(f"contexts_{name}") for name in CLASSES},
        **{f"tokens_{name}": count_if(col(f"contexts_{name}") > 0) for name in CLASSES},
    )
    context_cols = _class_column_names("contexts_")
    shared_probability = (sum(map(col, context_cols)) + 1) / (
        sum(totals[name] for name in context_cols) + n_tokens
    )
    stat_cols = []
    for name in CLASSES:
        n_contexts = lit(totals[f"contexts_{name}"])
        n_seen = lit(totals[f"tokens_{name}"])
        unigram = (
            _discounted_probability(col(f"contexts_{name}"), n_contexts)
            + _backoff_weight(n_seen, n_contexts) * shared_probability
        )
        backoff_weight = _backoff_weight(col(f"followers_{name}"), col(f"total_{name}"))
        stat_cols += [
            f"total_{name}",
            backoff_weight.alias(f"rest_{name}"),
            unigram.alias(f"unigram_{name}"),
        ]
    return token_counts.select("token", *stat_cols)


@dataclass(frozen=True)
class ClassModels:
    """Per-class models over token IDs 0 to ``n_tokens - 1``. Bigrams are encoded as ``history * n_tokens + token``."""

    n_tokens: int
    bigrams: Lookup
    tokens: Lookup

    @classmethod
    def fit(cls, counts: DataFrame, n_tokens: int) -> Self:
        """Fit both models from one row per ``bigram`` with its ``ordinary`` and ``toxic`` counts."""
        bigrams = Lookup.measured(counts)
        return cls(
            n_tokens,
            bigrams,
            Lookup.measured(_build_token_stats(bigrams.entries, n_tokens)),
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``ordinary`` and ``toxic`` columns with each model's P(token | history) for the row's ``bigram``."""
        history_stats = self.tokens.entries.select(
            "token", *_class_column_names("total_"), *_class_column_names("rest_")
        )
        unigram_stats = self.tokens.entries.select(
            "token", *_class_column_names("unigram_")
        )
        joined = self.bigrams.attach(df, ["bigram"])
        for entries, operator in ((history_stats, "div"), (unigram_stats, "%")):
            joined = stage_as_parquet(
                joined.withColumn("token", expr(f"bigram {operator} {self.n_tokens}"))
            )
            joined = Lookup(entries, self.tokens.small).attach(joined, ["token"])

        def compute_probability(name: str) -> Column:
            backoff = col(f"rest_{name}") * col(f"unigram_{name}")
            return (
                _discounted_probability(col(name), col(f"total_{name}")) + backoff
            ).alias(name)

        return joined.select(*df.columns, *map(compute_probability, CLASSES))

    def with_log_ratio(self, texts: DataFrame) -> DataFrame:
        """Replace the ``bigrams`` counts with a ``log_ratio`` column, which is null for texts with no words.

        The log ratio is the toxic log-likelihood minus the ordinary log-likelihood, divided by the word count.
        """
        if self.bigrams.small and self.tokens.small:
            return texts.withColumn(
                "log_ratio", self._log_ratio_in_tasks()("bigrams")
            ).drop("bigrams")
        texts = stage_as_parquet(
            texts.withColumn("profile", digest(to_json(sort_array("bigrams"))))
        )
        bigram_counts = stage_as_parquet(
            texts.dropDuplicates(["profile"]).select("profile", inline("bigrams"))
        )
        log_ratio = expr("sum(n * ln(toxic / ordinary)) / sum(n) AS log_ratio")
        ratios = (
            self.with_probabilities(bigram_counts).groupBy("profile").agg(log_ratio)
        )
        return join_lookup(texts.drop("bigrams"), ratios, ["profile"]).drop("profile")

    def _log_ratio_in_tasks(self) -> Callable[[str], Column]:
        def stack_class_columns(table: pa.Table, prefix: str = "") -> np.ndarray:
            return np.array(
                [table[name].to_numpy() for name in _class_column_names(prefix)]
            )

        bigram_table, token_table = (
            self.bigrams.entries.toArrow().sort_by("bigram"),
            self.tokens.entries.toArrow(),
        )
        token_table, known_bigrams, n_tokens = (
            token_table.sort_by("token"),
            bigram_table["bigram"].to_numpy(),
            self.n_tokens,
        )
        totals, backoff_weights, unigrams = (
            stack_class_columns(token_table, prefix)
            for prefix in ("total_", "rest_", "unigram_")
        )
        discounted = np.maximum(
            stack_class_columns(bigram_table) - DISCOUNT, 0
        ) / np.maximum(totals[:, known_bigrams // n_tokens], 1)

        @arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            bigrams, counts = (field.to_numpy() for field in texts.flatten().flatten())
            histories, tokens = np.divmod(bigrams, n_tokens)
            probabilities = backoff_weights[:, histories] * unigrams[:, tokens]
            positions = np.searchsorted(known_bigrams, bigrams)
            is_known = positions < np.searchsorted(known_bigrams, bigrams, "right")
            probabilities[:, is_known] += discounted[:, positions[is_known]]
            ordinary, toxic = probabilities
            text_indices = np.repeat(np.arange(len(texts)), list_lengths(texts))
            n_words = np.bincount(text_indices, counts, len(texts))
            sums = np.bincount(
                text_indices, counts * np.log(toxic / ordinary), len(texts)
            )
            return pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)

        # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
        return log_ratio.asNondeterministic()
