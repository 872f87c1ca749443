"""Sessionize the fetch log. A session is one crawler run over a segment, ending when a stop rule triggers.

Each session boundary depends on the previous one, so the rules are modeled as a small state machine. The log is sorted
into blocks, and a long segment may span several. A first pass computes each block's end state for every possible start
state. Chaining these summaries, one per block, gives each block's actual start state, and a second pass labels the
fetches of all blocks in parallel. The state space grows with the page budget, which the site's page cap keeps small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from fairlot.operators.crawls import BLOCKED, NOT_FOUND, PAGE_CAP, READ, SEGMENT_KEY
from fairlot.operators.ordering import SortedBlocks
from fairlot.schemas import INT, TEXT, make_schema

_EVENTS = _CARDS, _NO_CARDS, _PAST_END, _PAST_CAP, _NO_ANSWER, _BLOCK, _ERROR = range(7)
# The only fetch outcome that does not close the session.
_PAUSE = "pause"


class _State(NamedTuple):
    pages: int = 0
    last_page_empty: bool = False
    refusals: int = 0
    pauses: int = 0


@dataclass(frozen=True)
class CrawlRules:
    """The crawler's stop conditions and retry policy. A ``page_budget`` of 0 means unlimited.

    A failed request is retried up to ``retries`` times. If it is still blocked, the crawler takes a long pause and
    resets its retry count, up to ``pauses`` times. For any other error, it gives up once retries are exhausted.
    """

    page_budget: int = 0
    retries: int = 5
    pauses: int = 2

    def __post_init__(self) -> None:
        if min(self.page_budget, self.retries, self.pauses) < 0:
            raise ValueError("page_budget, retries and pauses must not be negative")

    def _after(self, state: _State, event: int) -> tuple[_State, str | None]:
        """Return the next state and the outcome (a session end reason, a pause or None) for a fetch event."""
        if event in (_PAST_END, _PAST_CAP):
            return _State(), "not_found" if event == _PAST_END else "page_cap"
        if event == _NO_ANSWER:
            return state, None
        if event in (_CARDS, _NO_CARDS):
            if event == _NO_CARDS and state.last_page_empty:
                return _State(), "empty_pages"
            if state.pages + 1 == self.page_budget:
                return _State(), "budget_used"
            return (
                _State(
                    state.pages + 1 if self.page_budget else 0,
                    event == _NO_CARDS,
                    0,
                    state.pauses,
                ),
                None,
            )
        if state.refusals < self.retries:
            return state._replace(refusals=state.refusals + 1), None
        if event == _BLOCK and state.pauses < self.pauses:
            return state._replace(refusals=0, pauses=state.pauses + 1), _PAUSE
        return _State(), "gave_up_blocked" if event == _BLOCK else "gave_up_error"

    def moves(self) -> list[list[tuple[int, bool, str | None]]]:
        """Build the transition table ``[event][state] -> (next state, closes session, outcome)``. State 0 is initial."""
        ranges = (
            range(max(self.page_budget, 1)),
            (False, True),
            range(self.retries + 1),
            range(self.pauses + 1),
        )
        state_ids = {
            _State(*state): index for index, state in enumerate(product(*ranges))
        }
        results = (
            [self._after(state, event) for state in state_ids] for event in _EVENTS
        )
        return [
            [
                (state_ids[state], outcome not in (None, _PAUSE), outcome)
                for state, outcome in row
            ]
            for row in results
        ]


class _Progress(NamedTuple):
    """The latest fetch's segment, the state id after that fetch, and the number of closed sessions in the segment."""

    segment: str | None = None
    state: int = 0
    n_closed: int = 0


def sessionize_fetches(fetch_log_df: DataFrame, *rule_sets: CrawlRules) -> DataFrame:
    """Return the sessions of every crawl and segment under each rule set, with ``ending``, counts and timestamps.

    A session that is still open is "interrupted" if its last request read a page, and "still_retrying" otherwise.
    Duplicate rows are counted once.
    """
    status = col("http_status")
    event = (
        when(status == READ, when(col("n_cards") > 0, _CARDS).otherwise(_NO_CARDS))
        .when(
            status == BLOCKED,
            when(col("page_no") >= PAGE_CAP, _PAST_CAP).otherwise(_BLOCK),
        )
        .when(status == NOT_FOUND, _PAST_END)
        .when(status.isNull(), _NO_ANSWER)
        .otherwise(_ERROR)
    )
    fetches_df = fetch_log_df.select(
        *SEGMENT_KEY, "fetch_id", "ts", event.alias("event")
    )
    blocks_df = SortedBlocks.sort(
        fetches_df, SEGMENT_KEY, ["fetch_id"], distinct=True
    ).rows.drop("_place")
    blocks_df = blocks_df.withColumn("_segment", to_json(struct(*SEGMENT_KEY)))
    return reduce(
        DataFrame.union,
        (
            _aggregate_sessions(_label_fetches(blocks_df, rules), rules.page_budget)
            for rules in rule_sets
        ),
    )


def _compute_block_start_states(
    blocks_df: DataFrame, rules: CrawlRules
) -> dict[int, _Progress]:
    """Compute the progress at the start of each block. Only a block's last segment affects the next block."""
    transitions = np.array(
        [[transition[:2] for transition in row] for row in rules.moves()], np.int32
    )

    def summarize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = None
        states = np.arange(transitions.shape[1])
        n_closed = 0
        for batch in batches:
            segments = batch["_segment"].to_pylist()
            if segments[-1] != (segment or segments[0]):
                states, n_closed = np.zeros(1, int), 0
            block_id = batch["_block"][0].as_py()
            segment = segments[-1]
            for event in batch["event"].to_numpy()[segments.index(segment) :]:
                states, closes_session = transitions[event, states].T
                n_closed = n_closed + closes_session
        if segment:
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "segment": [segment],
                    "states": [states],
                    "n_closed": [n_closed],
                }
            )

    schema = "block long, segment string, states array<int>, n_closed array<int>"
    start_states, progress = {}, _Progress()
    for summary in sorted(
        blocks_df.select("_block", "_segment", "event")
        .mapInArrow(summarize_block, schema)
        .collect()
    ):
        start_states[summary.block] = progress
        _, state, n_closed = (
            progress if progress.segment == summary.segment else _Progress()
        )
        progress = _Progress(
            summary.segment, summary.states[state], n_closed + summary.n_closed[state]
        )
    return start_states


def _label_fetches(blocks_df: DataFrame, rules: CrawlRules) -> DataFrame:
    """Add each fetch's ``session_no`` and ``outcome``."""
    start_states = _compute_block_start_states(blocks_df, rules)
    transitions = rules.moves()

    def label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        progress = None
        for batch in batches:
            current_segment, state, n_closed = (
                progress or start_states[batch["_block"][0].as_py()]
            )
            session_numbers, outcomes = [], []
            for segment, event in zip(
                batch["_segment"].to_pylist(), batch["event"].to_pylist(), strict=True
            ):
                if segment != current_segment:
                    current_segment, state, n_closed = _Progress(segment)
                state, closes_session, outcome = transitions[event][state]
                session_numbers.append(n_closed + 1)
                outcomes.append(outcome)
                n_closed += closes_session
            progress = _Progress(current_segment, state, n_closed)
            batch = batch.append_column(
                "session_no", pa.array(session_numbers, pa.int32())
            )
            yield batch.append_column("outcome", pa.array(outcomes, pa.string()))

    return blocks_df.mapInArrow(
        label_block,
        StructType([*blocks_df.schema, *make_schema(session_no=INT, outcome=TEXT)]),
    )


def _aggregate_sessions(labeled_df: DataFrame, page_budget: int) -> DataFrame:
    is_page_read = col("event").isin(_CARDS, _NO_CARDS)
    outcome = col("outcome")

    def get_latest(column: Column | str) -> Column:
        return max_by(column, "fetch_id")

    open_status = when(is_page_read, "interrupted").otherwise("still_retrying")
    labeled_df = labeled_df.withColumn("page_budget", lit(page_budget))
    return labeled_df.groupBy("page_budget", *SEGMENT_KEY, "session_no").agg(
        get_latest(coalesce(nullif(outcome, lit(_PAUSE)), open_status)).alias("ending"),
        count("*").alias("n_fetches"),
        count_if(is_page_read).alias("n_pages"),
        count_if(outcome.isin(_PAUSE, "gave_up_blocked")).cast("int").alias("n_pauses"),
        min_by("ts", "fetch_id").alias("started_at"),
        get_latest("ts").alias("ended_at"),
    )
