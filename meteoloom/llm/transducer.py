"""A minimal acyclic transducer: a lexicon whose words share prefixes and
suffixes, with a number for each word.

The outputs along a word's arcs add up to its place in the sorted lexicon. The
arcs lie in flat arrays in one file, which every process on a machine maps into
memory, and many words are looked up at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np


def _minimal(words: Sequence[bytes]) -> list[bytes]:
    """The states of the minimal automaton of sorted, different words, targets
    before their sources and the first state last. Each is packed as integers,
    which take a tenth of the room of objects: whether a word ends there, the
    bytes of its arcs, and their targets."""
    known: dict[bytes, int] = {}
    open_states: list[tuple[dict[int, int], bool]] = [({}, False)]  # along the last word
    last = b""

    def packed(own: dict[int, int], ends: bool) -> bytes:
        return array("i", [ends, *own, *own.values()]).tobytes()

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            state = known.setdefault(packed(*open_states.pop()), len(known))
            open_states[-1][0][last[len(open_states) - 1]] = state
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        for _ in word[shared:]:
            open_states.append(({}, False))
        open_states[-1] = (open_states[-1][0], True)
        last = word
    close(0)
    return [*known, packed(*open_states[0])]


def _unpacked(state: bytes) -> tuple[int, list[tuple[int, int]]]:
    """Whether a word ends in a state, and its arcs."""
    ends, *rest = array("i", state)
    return ends, list(zip(rest[:len(rest) // 2], rest[len(rest) // 2:], strict=True))


def compile_lexicon(words: Sequence[bytes], path: Path) -> None:
    """Write the transducer of sorted, different words to ``path``."""
    arcs = _minimal(words)
    final, below = array("i"), array("i")  # below: words that end at or after a state
    for state in arcs:
        ends, own = _unpacked(state)
        final.append(ends)
        below.append(ends + sum(below[target] for _, target in own))
    base = np.zeros(len(arcs) + 1, np.int32)
    taken = bytearray(b"\1" * 256)  # the first slots stay empty, so that no base is negative
    placed = array("i")
    begin = dict.fromkeys(range(257), 256)  # where to look next for room for so many arcs
    for state in sorted(range(len(arcs)), key=lambda s: -len(arcs[s])):
        _, own = _unpacked(arcs[state])
        if not own:
            continue
        free = begin[len(own)]
        while True:
            if len(taken) < free + 512:
                taken += bytes(len(taken) + 512)
            at = free - own[0][0]
            if not any(taken[at + byte] for byte, _ in own):
                break
            free += 1
        begin[len(own)] = free
        base[state], passed = at, final[state]
        for byte, target in own:
            taken[at + byte] = 1
            placed.extend((at + byte, state, target, passed))
            passed += below[target]
    rows = np.array(placed, np.int32).reshape(-1, 4)
    table = np.full((3, int(rows[:, 0].max(initial=0)) + 257), -1, np.int32)
    table[:, rows[:, 0]] = rows[:, 1:].T
    base[-1] = len(arcs) - 1
    ends = np.array(final, np.int32)
    longest = max(map(len, words), default=0)
    head = np.array([len(base), table.shape[1], longest], np.int32)
    np.concatenate([head, base, ends, *table]).tofile(path)


class Lexicon:
    """A compiled lexicon, mapped from its file."""

    def __init__(self, path: str):
        flat = np.memmap(path, np.int32, "r")
        states, slots, self.longest = (int(x) for x in flat[:3])
        bounds = np.cumsum([3, states, states - 1, slots, slots, slots])
        self.base, self.final, self.check, self.target, self.output = (flat[a:b] for a, b in zip(bounds, bounds[1:]))
        self.root = int(self.base[-1])

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1."""
        number = np.full(len(start), -1, np.int64)
        length = end - start
        live = np.flatnonzero(length <= self.longest)
        state, total = np.full(len(live), self.root, np.int32), np.zeros(len(live), np.int64)
        for step in range(self.longest + 1):
            done = length[live] == step
            ended = done & (self.final[state] > 0)
            number[live[ended]] = total[ended]
            live, state, total = live[~done], state[~done], total[~done]
            if not len(live):
                break
            slot = self.base[state] + data[start[live] + step]
            right = self.check[slot] == state
            live, slot = live[right], slot[right]
            state, total = self.target[slot], total[right] + self.output[slot]
        return number
