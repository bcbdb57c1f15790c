"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

In a byte-level BPE a sequence of tokens is the encoding of its text exactly if
each two neighbours are the encoding of theirs.  So the last token of a prefix is
the one vocabulary entry that ends it and fits the last token of what stands
before, and the prefix has one token more than that shorter prefix.  One pass
over a piece of text thus gives the count of every prefix, and questions such as
"how much of this text fits in 512 tokens" need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.llm.tokenizing import SPACE_RUN, ByteLevelTokenizer, PieceCache

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, kept_bytes long"


class PrefixCounter:
    """Token counts of prefixes under one byte-level BPE tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = ByteLevelTokenizer(path)
        self.vocabulary = frozenset(self.tokenizer.library.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.fits = PieceCache(self._fit, {})
        self.part_counts = PieceCache(lambda part: self.table(part)[0][-1], {})
        self.counts = PieceCache(self._count, dict.fromkeys(self.tokenizer.special_ids, 1))

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether the second token may follow the first (empty: may begin) in an encoding."""
        found = [t.value for t in self.tokenizer.library.model.tokenize("".join(pair))]
        return found == [t for t in pair if t]

    def table(self, piece: str) -> tuple[list[int], list[str]]:
        """For each prefix of a piece in the byte alphabet: its token count and its last token."""
        counts, last = [0], [""]
        vocabulary, fits, longest = self.vocabulary, self.fits, self.longest
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = piece[start:end]
                if token in vocabulary and fits[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends {piece[:end]!r}")
        return counts, last

    def _bytewise(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The parts of a text that are merged separately, one character per byte."""
        return self.tokenizer.library.pre_tokenizer.pre_tokenize_str(text)

    def _count(self, piece: str) -> int:
        return sum(self.part_counts[part] for part, _ in self._bytewise(piece))

    def count(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, self.tokenizer.pieces(text)))

    def bytes_within(self, text: str, limit: int) -> int:
        """Bytes of the text that its first ``limit`` tokens cover."""
        total = size = 0
        for piece in self.tokenizer.pieces(text):
            if total + self.counts[piece] > limit:
                for part, _ in self._bytewise(piece):
                    counts, last = self.table(part)
                    if total + counts[-1] > limit:
                        end = len(part)
                        while total + counts[end] > limit:
                            end -= len(last[end])
                        return size + end
                    total, size = total + counts[-1], size + len(part)
            total, size = total + self.counts[piece], size + len(piece.encode())
        return size

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of ``text[:i]`` for every i from 0 to the text's length."""
        out, base = [0], 0
        segments = [*self.tokenizer.segments(text), ""]
        for segment, special in zip(segments[::2], segments[1::2], strict=True):
            # A special string counts as one token once it is complete, and as plain text before.
            plain = self._plain_prefix_counts(segment + special[:-1])
            out += [base + n for n in plain[1:]]
            if special:
                base += plain[len(segment)] + 1
                out.append(base)
        return out

    def _plain_prefix_counts(self, text: str) -> list[int]:
        out, total = [0] * (len(text) + 1), 0
        for part, (start, end) in self._bytewise(text):
            counts, _ = self.table(part)
            place = 0
            for i in range(start, end):
                place += len(text[i].encode())
                out[i + 1] = total + counts[place]
            total += counts[-1]
        # White space at the end of a prefix stays together, though a word after it would split it.
        for run in SPACE_RUN.finditer(text):
            (part, _), *_ = self._bytewise(run.group())
            counts, place = self.table(part)[0], 0
            for i in range(run.start(), run.end()):
                place += len(text[i].encode())
                out[i + 1] = out[run.start()] + counts[place]
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    """One counter per worker and file, so that its tables serve all tasks of the worker."""
    return PrefixCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and the bytes that its first ``limit`` tokens cover.

    One row for each input row, repeated ones too.  A NULL or empty text has no
    bytes and no tokens; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                size, tokens = len(text.encode()), counter.count(text)
                rows.append((size, tokens, size if tokens <= limit else counter.bytes_within(text, limit)))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_bytes", "n_tokens", "kept_bytes"])

    return _texts(docs, id_column, text_column).mapInArrow(count, COUNT_SCHEMA)


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document ``counts``: entry i is the token count of the text's first i characters.

    A NULL or empty text has the single entry 0.
    """

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            counts = [counter.prefix_counts(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "counts"])

    return _texts(docs, id_column, text_column).mapInArrow(tables, "doc_id long, counts array<int>")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
