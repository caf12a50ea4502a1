"""Where vocabulary files lie, and the byte alphabet in which they are written."""

from __future__ import annotations

import os
import re


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names.

    The folder must hold the same files on every machine of the cluster.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> list[str]:
    """One printable character per byte: visible Latin-1 characters stand for themselves,
    the other bytes, in order, for the characters from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


_ALPHABET = _byte_alphabet()

# Letters of Western European words and the punctuation after them.  Vocabularies split
# such a piece of text into exactly these two words (an apostrophe could join them).
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def in_byte_alphabet(word: str) -> str:
    """A word as vocabularies write it: one character per UTF-8 byte."""
    return "".join(map(_ALPHABET.__getitem__, word.encode()))
