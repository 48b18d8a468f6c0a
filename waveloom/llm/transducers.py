"""Compose deterministic weighted finite-state transducers and compile them to transition tables."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its target ``state``, ``output`` symbol and multiplicative ``weight``."""

    state: Hashable
    output: int
    weight: float = 1.0


class Transducer(NamedTuple):
    """A finite-state transducer that emits one output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose ``transducers`` so that each consumes the output of the previous one. Weights are multiplied."""

    def step(states: tuple, symbol: int) -> Arc:
        next_states, weight = [], 1.0
        for transducer, state in zip(transducers, states):
            state, symbol, arc_weight = transducer.step(state, symbol)
            next_states.append(state)
            weight *= arc_weight
        return Arc(tuple(next_states), symbol, weight)

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[int]
) -> list[dict[int, tuple[int, int, float]]]:
    """Return the arcs of every reachable state, keyed by input symbol. States are numbered from 0, the start state."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = {}
        for symbol in alphabet:
            next_state, output, weight = transducer.step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[int(symbol)] = state_ids[next_state], int(output), weight
        table.append(arcs)
    return table
