"""Probabilistic automata over character classes, inferred by merging the states of a prefix tree.

Implements ALERGIA: Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging Method"
(1994). A fixed prefix remains a chain of states, while the random body of a credential collapses into a loop.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

# A value's shape is formed by replacing each character with the first character of its class.
CHAR_CLASSES = (
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    *"+/_.=-",
)
END_SYMBOL = "$"
SYMBOLS = (*(members[0] for members in CHAR_CLASSES), END_SYMBOL)
# Pseudocount added to every symbol in each state, so that no shape has zero probability.
SMOOTHING = 0.01

_SHAPE_TRANSLATION = {
    ord(member): members[0] for members in CHAR_CLASSES for member in members
}


def shape_of(value: str) -> str:
    return value.translate(_SHAPE_TRANSLATION)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton where ``moves[state][symbol]`` is the next state and the transition's log probability.

    State 0 is the start state. Loops cannot enforce a length, so ``length`` is stored separately when all training
    examples have the same length.
    """

    moves: list[dict[str, tuple[int, float]]]
    length: int | None

    def log_likelihood(self, shape: str) -> float:
        if self.length not in (None, len(shape)):
            return -math.inf
        state, total = 0, 0.0
        for symbol in shape + END_SYMBOL:
            state, log_probability = self.moves[state][symbol]
            total += log_probability
        return total


@dataclass(eq=False)
class _State:
    uses: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(shape_counts: Mapping[str, int], alpha: float = 0.001) -> Automaton:
    """Infer an automaton from shape frequencies, merging states unless they differ at significance level ``alpha``."""
    state_ids = {_build_prefix_tree(shape_counts): 0}
    while frontier := [
        (state, symbol)
        for state in state_ids
        for symbol, child in state.children.items()
        if child not in state_ids
    ]:
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].uses[transition[1]]
        )
        candidate = parent.children[symbol]
        compatible_states = [
            state for state in state_ids if _are_compatible(state, candidate, alpha)
        ]
        if compatible_states:
            parent.children[symbol] = max(
                compatible_states,
                key=lambda state: _subtree_log_likelihood(state, candidate),
            )
            _merge_subtree(parent.children[symbol], candidate)
        else:
            state_ids[candidate] = len(state_ids)

    # Unseen transitions fall back to the most visited state, which is the loop state if there is one.
    fallback_state = max(state_ids, key=lambda state: state.uses.total())
    transitions = [
        {
            symbol: (
                state_ids[state.children.get(symbol, fallback_state)],
                _log_probability(state, symbol),
            )
            for symbol in SYMBOLS
        }
        for state in state_ids
    ]
    lengths = set(map(len, shape_counts))
    return Automaton(transitions, lengths.pop() if len(lengths) == 1 else None)


def _build_prefix_tree(shape_counts: Mapping[str, int]) -> _State:
    root = _State()
    for shape, count in sorted(shape_counts.items()):
        state = root
        for symbol in shape:
            state.uses[symbol] += count
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.uses[END_SYMBOL] += count
    return root


def _are_compatible(state: _State, candidate: _State, alpha: float) -> bool:
    """Check whether two states' next-symbol distributions agree within the Hoeffding bound along every shared path."""
    stack = [(state, candidate)]
    scale = math.sqrt(math.log(2 / alpha) / 2)
    while stack:
        target, source = stack.pop()
        n_target, n_source = target.uses.total(), source.uses.total()
        bound = scale * (n_target**-0.5 + n_source**-0.5)
        if any(
            abs(target.uses[symbol] / n_target - source.uses[symbol] / n_source) > bound
            for symbol in SYMBOLS
        ):
            return False
        if (
            n_source > scale**2
        ):  # With fewer observations, no descendant can exceed the bound.
            stack += [
                (target.children[symbol], child)
                for symbol, child in source.children.items()
                if symbol in target.children
            ]
    return True


def _merge_subtree(state: _State, candidate: _State) -> None:
    """Merge the candidate's subtree into the automaton at ``state``, preserving determinism."""
    stack = [(state, candidate)]
    while stack:
        target, source = stack.pop()
        target.uses += source.uses
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _subtree_log_likelihood(state: _State, candidate: _State) -> float:
    """Return the log-likelihood of the candidate's entire subtree, starting from ``state``."""
    stack, total = [(state, candidate)], 0.0
    while stack:
        target, source = stack.pop()
        total += sum(
            count * _log_probability(target, symbol)
            for symbol, count in source.uses.items()
        )
        stack += [
            (target.children.get(symbol, target), child)
            for symbol, child in source.children.items()
        ]
    return total


def _log_probability(state: _State, symbol: str) -> float:
    return math.log(
        (state.uses[symbol] + SMOOTHING)
        / (state.uses.total() + SMOOTHING * len(SYMBOLS))
    )
