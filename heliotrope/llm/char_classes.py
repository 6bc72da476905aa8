"""Classes of characters that the split patterns of tokenizers tell apart."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(1)
def class_table() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000, dtype="<u4")
    everything = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, everything):
            table[ord(everything[m.start()]):ord(everything[m.end() - 1]) + 1] = kind
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
