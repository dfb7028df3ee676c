"""Words of a text and hashes of word sequences, as numpy arrays inside Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space and U+0009 to U+000D), as UTF-8; null has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def letter_pieces(tokenizer) -> dict[int, str]:
    """Latin letters as the model of ``tokenizer`` sees them, for ``str.translate``.

    They don't combine with each other, so a word of them is one piece for the model, made letter
    by letter. Letters that the tokenizer splits or drops stay out."""
    pieces = {c: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c))
              for c in map(chr, range(0x41, 0x250)) if c.isalpha()}
    return str.maketrans({c: p[0][0] for c, p in pieces.items() if len(p) == 1})


def word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


@lru_cache(8)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences of the values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """One hash for every run of ``width`` words, by differences of a running polynomial."""
    size = len(hashes)
    if size < width:
        return np.empty(0, np.uint64)
    room = 1 << size.bit_length()
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(hashes * _powers(base, room)[:size], out=total[1:])
    return mixed((total[width:] - total[:-width]) * _powers(pow(base, -1, 1 << 64), room)[:size - width + 1])


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values, step = best(values[:-step], values[step:]), 2 * step
    rest = width - step
    return best(values[:len(values) - rest], values[rest:]) if rest else values
