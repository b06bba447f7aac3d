"""Cut texts at places where no byte-level token can span them.

Byte-level tokenizers first split a text by a pattern in which a space always
opens a new piece when something else than white space stands before it. Cutting
there gives short chunks, most of which repeat all over a corpus, so each needs
to be tokenized only once.
"""

from __future__ import annotations

_MARK = "\ud800"  # half a surrogate pair: never part of a text
_PAIRS = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
_ASCII_PAIRS = [pair for pair in _PAIRS if pair.isascii()]


def cut_at_spaces(text: str) -> list[str] | None:
    """The chunks of ``text``, or None where a space follows other white space, so that cuts are not safe."""
    for pair in _ASCII_PAIRS if text.isascii() else _PAIRS:
        if pair in text:
            return None
    return text.replace(" ", _MARK + " ").split(_MARK)
