"""String formats learned from examples, as probabilistic automata.

All examples form a prefix tree that counts how often each state is visited, left by each character and
stopped at.  States whose counts could come from the same distribution are merged, best known ones first.
Fixed beginnings so keep states of their own, while random characters become loops.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

CONFIDENCE = 1e-3  # chance of keeping two states of the same distribution apart
UNSEEN = math.log(1e-4)  # log probability of a character that no example has there


class _State:
    __slots__ = ("ends", "next", "seen", "visits")

    def __init__(self) -> None:
        self.visits = self.ends = 0
        self.seen: dict[str, int] = {}
        self.next: dict[str, _State] = {}


def _prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for text in examples:
        state = root
        for c in text:
            state.visits += 1
            state.seen[c] = state.seen.get(c, 0) + 1
            state = state.next.setdefault(c, _State())
        state.visits += 1
        state.ends += 1
    return root


def _surprise(state: _State, tree: _State) -> float:
    """How unlikely ``state`` makes the first steps after ``tree``."""
    def cost(n: int) -> float:
        return -math.log(n / state.visits) if n else -UNSEEN

    return tree.ends * cost(state.ends) + sum(n * cost(state.seen.get(c, 0)) for c, n in tree.seen.items())


def _compatible(a: _State, b: _State) -> bool:
    """Whether Hoeffding's bound allows the same shares for two states and for all that follow both."""
    pairs, width = [(a, b)], math.sqrt(0.5 * math.log(2 / CONFIDENCE))
    while pairs:
        a, b = pairs.pop()
        bound = width * (a.visits**-0.5 + b.visits**-0.5)
        if abs(a.ends / a.visits - b.ends / b.visits) > bound:
            return False
        if any(abs(a.seen.get(c, 0) / a.visits - b.seen.get(c, 0) / b.visits) > bound for c in a.seen.keys() | b.seen.keys()):
            return False
        pairs += [(a.next[c], b.next[c]) for c in b.next if c in a.next]
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a part of the prefix tree to a state and those that follow it."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.ends += b.ends
        for c, after in b.next.items():
            a.seen[c] = a.seen.get(c, 0) + b.seen[c]
            if c in a.next:
                pairs.append((a.next[c], after))
            else:
                a.next[c] = after


def infer_automaton(examples: Iterable[str]) -> list[tuple[float, dict[str, tuple[float, int]]]]:
    """States of the automaton of all examples, the first one first.

    A state is the log probability to stop there and, for each character, its log probability and the next
    state.  No examples give no states.
    """
    root = _prefix_tree(examples)
    if not root.visits:
        return []
    kept, settled = [root], {id(root)}
    while True:
        open_ends = [(state.seen[c], -k, c) for k, state in enumerate(kept) for c, after in state.next.items() if id(after) not in settled]
        if not open_ends:
            break
        _, k, c = max(open_ends)
        tree = kept[-k].next[c]
        near = [s for s in kept if _compatible(s, tree)]
        if near:
            into = min(near, key=lambda s: _surprise(s, tree))
            kept[-k].next[c] = into
            _fold(into, tree)
        else:
            kept.append(tree)
            settled.add(id(tree))
    place = {id(s): k for k, s in enumerate(kept)}
    return [(math.log(s.ends / s.visits) if s.ends else UNSEEN,
             {c: (math.log(n / s.visits), place[id(s.next[c])]) for c, n in s.seen.items()}) for s in kept]


def log_likelihood(automaton: list, text: str) -> float:
    """Log probability of a text; a character that no example has there is unlikely and leads nowhere else."""
    if not automaton:
        return UNSEEN * (len(text) + 1)
    total, state = 0.0, 0
    for c in text:
        chance, state = automaton[state][1].get(c, (UNSEEN, state))
        total += chance
    return total + automaton[state][0]
