"""Find minimum-cost repairs of conversation signatures using an automaton that merges common suffixes.

A signature has one symbol per turn: the role's initial (``s``, ``u`` or ``a``, or ``o`` for any other role), uppercased
if the text is truncated, or ``UNUSABLE`` if the turn must be deleted. A well-formed conversation is either empty or an
optional system turn followed by user/assistant turn pairs.

The automaton is the acyclic word graph of the signatures, minimized by suffix: each node is a symbol followed by
another node. The remaining cost depends only on the node and the grammar state, so it is computed once per node and
state, along with the optimal remaining edit sequence (the audit), which is shared by all signatures reaching the node.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from os.path import commonprefix
from typing import NamedTuple, Optional

UNUSABLE = "-"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# Grammar states and their transitions, keyed by role.
_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_FINAL_STATES = (_START, _AFTER_ASSISTANT)
# The role given to an inserted or reassigned turn in each state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for keeping a truncated turn. Keeping a valid turn costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Step(NamedTuple):
    """The first edit of an optimal repair, the ``role`` it assigns, and the total ``cost`` including ``rest``."""

    cost: float
    edit: str = ""
    role: str | None = None
    rest: Optional["Step"] = None

    def onwards(self) -> Iterator["Step"]:
        """Yield this step and all subsequent steps."""
        step = self
        while step.rest is not None:
            yield step
            step = step.rest


def _cheapest_step(*steps: Step) -> Step:
    """Return the lowest-cost step. Candidates have distinct edits, so the first edit code is enough to break ties."""
    return min(steps, key=lambda step: (step.cost, step.edit))


class SuffixAutomaton:
    """Builds nodes incrementally as signatures arrive; each node holds the optimal ``Step`` for every state.

    If signatures are sorted by their reversed text, all those that share a node are consecutive. Each node is then
    built only once, even though only the latest signature's path is kept in memory.
    """

    def __init__(self, costs: EditCosts):
        self._costs, self._backwards = costs, ""
        self._path = [
            self._with_insertions(
                [Step(0 if state in _FINAL_STATES else math.inf) for state in _STATES]
            )
        ]
        self.n_nodes = 1

    def repair(self, signature: str) -> Step:
        """Return the first step of the minimum-cost repair, breaking ties by the audit's lexicographic order."""
        reversed_signature = signature[::-1]
        common_suffix_length = len(commonprefix([reversed_signature, self._backwards]))
        del self._path[common_suffix_length + 1 :]
        for symbol in reversed_signature[common_suffix_length:]:
            self._path.append(
                self._with_insertions(
                    [self._consume(symbol, state) for state in _STATES]
                )
            )
        self._backwards = reversed_signature
        self.n_nodes += len(signature) - common_suffix_length
        return self._path[-1][_START]

    def _consume(self, symbol: str, state: int) -> Step:
        suffix_node, costs = self._path[-1], self._costs

        def make_step(
            cost: int, edit: str, next_state: int, role: str | None = None
        ) -> Step:
            return Step(
                cost + suffix_node[next_state].cost, edit, role, suffix_node[next_state]
            )

        candidates = [make_step(costs.delete, DELETE, state)]
        if symbol != UNUSABLE:
            penalty = costs.truncated * symbol.isupper()
            transitions = _TRANSITIONS[state]
            candidates.append(
                make_step(
                    penalty + costs.rerole,
                    REROLE,
                    transitions[_EXPECTED_ROLES[state][0]],
                    _EXPECTED_ROLES[state],
                )
            )
            if symbol.lower() in transitions:
                candidates.append(make_step(penalty, KEEP, transitions[symbol.lower()]))
        return _cheapest_step(*candidates)

    def _with_insertions(self, base_steps: list[Step]) -> list[Step]:
        """Allow up to two consecutive insertions, which consume no input. A third would only revisit a state."""
        best_steps = base_steps
        for _ in range(2):
            next_steps = [
                best_steps[_TRANSITIONS[state][_EXPECTED_ROLES[state][0]]]
                for state in _STATES
            ]
            best_steps = [
                _cheapest_step(
                    base_steps[state],
                    Step(
                        self._costs.insert + next_steps[state].cost,
                        INSERT,
                        _EXPECTED_ROLES[state],
                        next_steps[state],
                    ),
                )
                for state in _STATES
            ]
        return best_steps
