"""Cutting texts at spaces into units that a tokenizer treats alike everywhere.

Corpora repeat their words, so a tokenizer needs to see each distinct unit once
per worker.  ``UnitCache`` keeps the results, up to a fixed size in characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

MAX_SIZE = 40_000_000
ENTRY = 50  # what a unit and its result take besides its characters
CHUNK = 2_000_000


class UnitCache(dict):
    """Results by unit; ``learn`` works out all given units that are new, together."""

    def __init__(self, solve: Callable[[list[str]], Iterable], max_size: int = MAX_SIZE):
        super().__init__()
        self.solve = solve
        self.max_size = max_size
        self.size = 0

    def learn(self, units: set[str]) -> None:
        """Make sure that every given unit has its result."""
        new = [u for u in units if u not in self]
        if self.size + self.size_of(new) > self.max_size:
            self.clear()
            self.size, new = 0, list(units)
        self.size += self.size_of(new)
        self.update(zip(new, self.solve(new), strict=True))

    @staticmethod
    def size_of(units: list[str]) -> int:
        return sum(map(len, units)) + ENTRY * len(units)

    def of_texts(self, texts: Iterable[str], cut: Callable[[str], list[str]]) -> Iterator[list]:
        """The results of each text's units, in order; units of many texts are learnt together."""
        chunk: list[list[str]] = []
        size = 0
        for text in texts:
            chunk.append(cut(text))
            size += len(text)
            if size >= CHUNK:
                yield from self._results(chunk)
                chunk, size = [], 0
        yield from self._results(chunk)

    def _results(self, chunk: list[list[str]]) -> Iterator[list]:
        self.learn(set().union(*chunk))
        for units in chunk:
            yield list(map(self.__getitem__, units))
