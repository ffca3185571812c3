"""A bounded memo for values computed once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """``memo[key]`` computes ``compute(key)`` on first use and remembers it.

    Word frequencies are heavily skewed, so nearly every lookup is a hit and
    costs one dictionary access.  Memory is bounded whatever the texts hold:
    keys longer than ``longest`` are computed each time, and once ``limit``
    new entries have come in, those not used since the previous such moment
    are forgotten.  Results never depend on what is remembered.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 600_000, longest: int = 64):
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._longest = longest
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
            if len(key) > self._longest:
                return value
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
