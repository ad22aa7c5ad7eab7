"""Cut texts where a tokenizer cuts them too, so equal chunks are encoded once.

A space between two non-space characters always starts a new token in the tokenizers
used here. Cutting there gives chunks that encode independently: a text's tokens are its
chunks' tokens in order. Most chunks of a corpus occur many times, so their tokens are
kept in a bounded memory and looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

# Texts are worked on in slices of about so many characters, which bounds memory.
SLICE_CHARS = 1_000_000

# Chunks used lately that one worker remembers at least, and the longest one worth it.
REMEMBERED = 150_000
REMEMBERED_CHARS = 64

# A space next to other white space is no safe place to cut.
_UNSAFE = re.compile(r" (?:\s|(?<=\s ))")
_SAFE = re.compile(r"(?<=\S) (?=\S)")


def cut(text: str) -> list[str]:
    """Chunks of a text without the space that starts every chunk but the first."""
    return _SAFE.split(text) if _UNSAFE.search(text) else text.split(" ")


def slices(texts: Iterable[str | None], size: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in slices of about ``size`` characters; a missing text is empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= size:
            yield held
            held, chars = [], 0
    if held:
        yield held


class ChunkMemory:
    """What ``encode`` gives for each chunk, kept for the chunks used lately.

    ``encode`` takes a list of chunks and returns one value for each. When ``remembered``
    chunks have been used, those not used since the last time that happened are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list], remembered: int = REMEMBERED) -> None:
        self._encode = encode
        self._remembered = remembered
        self._inner: dict[str, object] = {}
        self._before: dict[str, object] = {}

    def look_up(self, texts: list[str]) -> Iterator[list]:
        """For each text, the values of its chunks in order."""
        cuts = [cut(text) for text in texts]
        # The first chunk has no space before it, so it is encoded apart.
        firsts = list({chunks[0] for chunks in cuts})
        first = dict(zip(firsts, self._encode(firsts)))
        if len(self._inner) > self._remembered:
            self._inner, self._before = {}, self._inner
        inner, before = self._inner, self._before
        missing = {chunk for chunks in cuts for chunk in chunks[1:] if chunk not in inner}
        inner.update((chunk, before[chunk]) for chunk in missing if chunk in before)
        new = [chunk for chunk in missing if chunk not in inner]
        inner.update(zip(new, self._encode([" " + chunk for chunk in new])))
        for chunks in cuts:
            yield [first[chunks[0]], *map(inner.__getitem__, chunks[1:])]
        for chunk in new:
            if len(chunk) > REMEMBERED_CHARS:
                del inner[chunk]
