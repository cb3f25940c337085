"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words with common endings share states.  Every transition carries the number of words that sort
before it among its state's words, so the sum along a word's path is the word's number, which
points to its ids.  Transitions are stored in order of state and byte, so a whole batch of words
takes each step with one binary search.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np

HEADER = 5  # transitions, states, words + 1, ids, number of the first state


def build(entries: Iterable[tuple[str, list[int]]]) -> bytes:
    """Compile (word, ids) pairs, whose words are distinct, into the bytes of a lexicon file."""
    coded = sorted((word.encode(), ids) for word, ids in entries)
    states: dict[tuple, int] = {}
    steps, targets, passed_over, words_below, ends = array("Q"), array("Q"), array("Q"), array("Q"), array("Q")

    def closed(node: list) -> int:
        """Number of the stored state equal to ``node``: [is a word's end, {byte: state}]."""
        key = (node[0], tuple(node[1].items()))
        if key not in states:
            states[key] = len(states)
            passed = int(node[0])
            for byte, target in node[1].items():
                steps.append(states[key] << 8 | byte)
                targets.append(target)
                passed_over.append(passed)
                passed += words_below[target]
            words_below.append(passed)
            ends.append(node[0])
        return states[key]

    path, before = [[False, {}]], b""
    for word, _ in coded:
        shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        for i in range(len(before), shared, -1):
            path[i - 1][1][before[i - 1]] = closed(path.pop())
        path.extend([False, {}] for _ in range(len(word) - shared))
        path[-1][0] = True
        before = word
    for i in range(len(before), 0, -1):
        path[i - 1][1][before[i - 1]] = closed(path.pop())
    root = closed(path[0])
    starts, ids = array("Q", [0]), array("Q")
    for _, own in coded:
        ids.extend(own)
        starts.append(len(ids))
    header = array("Q", [len(steps), len(ends), len(starts), len(ids), root])
    return b"".join(x.tobytes() for x in (header, steps, targets, passed_over, ends, starts, ids))


class Lexicon:
    """Look up words in a lexicon file that all processes of a machine share through its memory map."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.int64, "r"))
        steps, states, starts, ids, self.root = map(int, data[:HEADER])
        bounds = HEADER + np.cumsum([steps, steps, steps, states, starts])
        _, *regions = np.split(data, [HEADER, *bounds])
        self.steps, self.targets, self.passed_over, self.ends, self.starts, self.ids = regions

    def numbers(self, words: list[str]) -> np.ndarray:
        """Each word's number in the lexicon; -1 for words that it doesn't hold."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        letters, starts = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(sizes) - sizes
        found, word = np.full(len(words), -1), np.arange(len(words))
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        depth = 0
        while word.size:
            done = sizes[word] == depth
            whole = done & (self.ends[state] == 1)
            found[word[whole]] = number[whole]
            word, state, number = word[~done], state[~done], number[~done]
            step = state << 8 | letters[starts[word] + depth]
            edge = np.searchsorted(self.steps, step)
            known = edge < len(self.steps)
            known[known] = self.steps[edge[known]] == step[known]
            edge = edge[known]
            word, state, number = word[known], self.targets[edge], number[known] + self.passed_over[edge]
            depth += 1
        return found

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.starts[number]:self.starts[number + 1]]
