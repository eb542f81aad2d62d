"""Words of a text as 64-bit numbers, the common ground of the duplicate finders."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from ..operators.shipping import ship_by_value

ship_by_value(__name__)

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
REMEMBERED_WORDS = 400_000


class WordIds(dict):
    """Number of each word (UTF-8 bytes): its hash, or what a function ``of`` makes of it.

    What ``of`` returns is remembered up to a fixed number of words. Hashes are not, as
    it takes longer to look one up among many than to hash the word again.
    """

    def __init__(self, of: Callable[[bytes], int] | None = None):
        super().__init__()
        self.of = of

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = self.of(word)
        return value

    def ids(self, words: list[bytes]) -> np.ndarray:
        if self.of:
            return np.fromiter(map(self.__getitem__, words), "u8", len(words))
        return pd.util.hash_array(np.array(words, object), categorize=False)


def words_of(text: str | bytes | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space (space and \\x09 to \\x0D); ``lower`` folds A-Z only."""
    raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")
    return (raw.translate(LOWER) if lower else raw).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, depending on their order."""
    n = len(ids) - size + 1
    if n <= 0:
        return np.empty(0, "u8")
    # Join ever longer runs (1, 2, 4, ... words) as the binary digits of size ask for.
    # Word ids are random, so sums with another odd factor at each level tell orders apart.
    run, width, covered, done = ids, 1, 0, np.full(n, size, "u8")
    while True:
        if size & width:
            done = done * np.uint64(0x9E3779B97F4A7C15) + run[covered:covered + n]
            covered += width
        if width * 2 > size:
            return mixed(done)
        run = run[:-width] * np.uint64(0xD6E8FEB86659FD93 * (2 * width + 1) % 2 ** 64) + run[width:]
        width *= 2
