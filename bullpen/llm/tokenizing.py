"""Splits texts into the pieces that a byte-level BPE tokenizer encodes one by one.

A byte-level BPE never merges across white space followed by a word, so a text's
tokens are the tokens of its pieces in order.  Pieces repeat throughout a corpus:
encoding each distinct piece once per worker costs a fraction of encoding texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import islice
from typing import Any

from tokenizers import Tokenizer, pre_tokenizers

# White space as the split pattern of byte-level tokenizers has it (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACE_RUN = re.compile(f"[{SPACE}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Words that a byte-level tokenizer splits from what follows: letters of Latin scripts, then marks.
WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
MARKS = re.compile("[.,;:!?]+")


def _byte_alphabet() -> dict[int, str]:
    """How byte-level tokenizers write bytes: printable ones as themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


BYTE_ALPHABET = _byte_alphabet()


class PieceCache(dict):
    """Value of each key, such as a piece, computed at first use; at ``most`` keys the older half goes."""

    def __init__(self, compute: Callable[[Any], Any], fixed: dict[Any, Any], most: int = 1_000_000):
        super().__init__(fixed)
        self.compute, self.fixed, self.most = compute, fixed, most

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.most:
            for old in list(islice(self, len(self) // 2)):
                del self[old]
            self.update(self.fixed)
        value = self[key] = self.compute(key)
        return value


class ByteLevelTokenizer:
    """A ``tokenizers`` file with a byte-level BPE, and its texts' pieces."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        if self.library.normalizer is not None or not isinstance(
            self.library.pre_tokenizer, pre_tokenizers.ByteLevel
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.model = self.library.model
        added = self.library.get_added_tokens_decoder()
        self.special_ids = {token.content: i for i, token in added.items()}
        self._special = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True))) + ")"
        ) if added else None

    def ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def word_ids(self, word: str) -> list[int]:
        """Ids of a text that ``WORD`` matches in full, straight from the merges."""
        written = word.encode().decode("latin-1").translate(BYTE_ALPHABET)
        return [token.id for token in self.model.tokenize(written)]

    def segments(self, text: str) -> list[str]:
        """The text cut around special strings; those stand at odd places."""
        return self._special.split(text) if self._special else [text]

    def pieces(self, text: str) -> list[str]:
        """Pieces that are encoded independently; their concatenation is the text."""
        segments = self.segments(text)
        if len(segments) == 1:
            return PIECE.findall(text)
        return [
            piece
            for place, segment in enumerate(segments)
            for piece in ([segment] if place % 2 else PIECE.findall(segment))
        ]
