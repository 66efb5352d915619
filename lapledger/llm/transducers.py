"""Weighted finite-state transducers that emit one output symbol per input symbol.

Arcs reference weights by name, so a transducer can be reused while its weights are fitted. A path's
score is the product of its weights, and an input's score is that of its best path.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from math import prod
from typing import NamedTuple, Self

Weights = tuple[str, ...]


class Arc(NamedTuple):
    """A transition to state ``target`` that emits the symbol ``writes``."""

    target: Hashable
    writes: str
    weights: Weights = ()


class Transducer:
    """A transducer over all states reachable from ``start`` via ``get_arcs(state, symbol)``.

    ``get_final_weights`` returns a state's final weights, or None for a non-accepting state.
    """

    def __init__(
        self,
        alphabet: Sequence[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_weights: Callable[[Hashable], Weights | None] = lambda state: (),
    ):
        self.alphabet = alphabet
        self.arcs = []
        self.finals = []
        states, state_ids = [start], {start: 0}

        def assign_target_id(arc: Arc) -> Arc:
            if state_ids.setdefault(arc.target, len(states)) == len(states):
                states.append(arc.target)
            return Arc(state_ids[arc.target], arc.writes, arc.weights)

        for state in states:
            self.arcs.append(
                {
                    symbol: list(map(assign_target_id, get_arcs(state, symbol)))
                    for symbol in alphabet
                }
            )
            self.finals.append(get_final_weights(state))

    def compose(self, other: Self) -> Self:
        """Return a transducer that applies ``other`` to this transducer's output."""

        def get_arcs(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left in self.arcs[states[0]][symbol]:
                for right in other.arcs[states[1]][left.writes]:
                    yield Arc(
                        (left.target, right.target),
                        right.writes,
                        left.weights + right.weights,
                    )

        def get_final_weights(states: tuple[int, int]) -> Weights | None:
            left = self.finals[states[0]]
            right = other.finals[states[1]]
            return None if left is None or right is None else left + right

        return type(self)(self.alphabet, (0, 0), get_arcs, get_final_weights)

    def best_path(
        self, inputs: Iterable[tuple[str, Weights]], weight_values: Mapping[str, float]
    ) -> Weights | None:
        """Return the weight names on the Viterbi path, if any. Input weights apply only on weighted arcs."""
        paths = {0: (1.0, ())}
        for symbol, input_weights in inputs:
            next_paths = {}
            for state, (score, weights) in paths.items():
                for target, _, arc_weights in self.arcs[state][symbol]:
                    arc_weights = arc_weights and input_weights + arc_weights
                    path = (
                        (
                            score * prod(map(weight_values.get, arc_weights)),
                            weights + arc_weights,
                        )
                        if arc_weights
                        else (score, weights)
                    )
                    if target not in next_paths or path > next_paths[target]:
                        next_paths[target] = path
            paths = next_paths
        accepting_paths = [
            weights + self.finals[state]
            for state, (_, weights) in paths.items()
            if self.finals[state] is not None
        ]
        return max(
            accepting_paths,
            key=lambda weights: prod(map(weight_values.get, weights)),
            default=None,
        )
