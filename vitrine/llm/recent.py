"""A bounded memory for results that repeat, such as the tokens of a word."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Recent(dict):
    """``recent[key]`` is ``make(key)``, made again only if the key wasn't asked for among the last ``size`` new ones.

    At most twice ``size`` results are held: when the newer ones are full they become the older ones, and an older one
    that is asked for moves back. Keys longer than ``longest`` are never held, so memory stays bounded in texts without
    spaces too.
    """

    def __init__(self, make: Callable[[Hashable], object], size: int, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest, self.older = make, size, longest, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.make(key)
        if len(key) <= self.longest:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
