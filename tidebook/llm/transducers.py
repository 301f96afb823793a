"""Build and compose deterministic weighted finite-state transducers over a small shared alphabet."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

# Transition function: (state, input symbol) -> (next state, output symbol, arc weight).
Rule = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """A transition table: ``arcs[state][symbol]`` is (next state, output symbol, weight). The start state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    def run(self, symbols: Sequence[int]) -> list[tuple[int, float]]:
        """Return the output symbol and arc weight for each input symbol."""
        state, path = 0, []
        for symbol in symbols:
            state, output_symbol, weight = self.arcs[state][symbol]
            path.append((output_symbol, weight))
        return path


def compile_rule(rule: Rule, start_state: Hashable, alphabet_size: int) -> Transducer:
    """Compile ``rule`` into a transition table covering the states reachable from ``start_state``."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    for state in states:
        arcs.append([])
        for symbol in range(alphabet_size):
            next_state, output_symbol, weight = rule(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1].append((state_ids[next_state], int(output_symbol), weight))
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first``, multiplying their weights."""

    def composed_rule(state, symbol):
        first_state, intermediate_symbol, first_weight = first.arcs[state[0]][symbol]
        second_state, output_symbol, second_weight = second.arcs[state[1]][
            intermediate_symbol
        ]
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return compile_rule(composed_rule, (0, 0), len(first.arcs[0]))
