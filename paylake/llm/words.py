"""Words of a text in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + _LETTERS
#: Every white space becomes a blank.
SPACED = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest becomes blank.
PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if b in _WORD_BYTES else 32 for b in range(256))


def word_blocks(text: str | None, table: bytes, overlap: int = 0) -> Iterator[tuple[int, int, list[bytes]]]:
    """The words of a text, block by block: (number of the first word, words known from before, words).

    ``table`` turns separators into blanks. Each block begins with the last
    ``overlap`` words of the one before, so that no string of one word more is
    missed. A null text has no words.
    """
    left, at, first, words = (text or "").encode().translate(table), 0, 0, []
    while at < len(left):
        end = left.find(b" ", at + BLOCK_BYTES)
        end = len(left) if end < 0 else end
        known = words[len(words) - min(overlap, len(words)):]
        first += len(words) - len(known)
        words = known + left[at:end].split()
        yield first, len(known), words
        at = end
