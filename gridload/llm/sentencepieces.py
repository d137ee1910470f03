"""SentencePiece encoding and decoding through a table of distinct words.

A SentencePiece text is one string in which ``▁`` marks each space.  When no
piece of the vocabulary continues across such a marker, no merge can either,
so a marked word always gets the same ids wherever it stands.  Each task
therefore cuts a block of documents into marked words, segments every distinct
word of the block once and puts the ids of each document together by position.
Running text repeats its words, so most of it never reaches the segmenter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"

#: Characters of text whose words share one table; bounds a task's memory and changes no result.
BLOCK_CHARS = 1_000_000

#: Distinct words that go through the segmenter as one line.
LINE_WORDS = 200

RESULT_TYPE = "struct<ids: array<int>, decoded: string>"


class WordEncoder:
    """Encodes texts as the processor does, segmenting each distinct word once."""

    def __init__(self, processor):
        pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        self.processor = processor
        self.opens_word = np.array([piece.startswith(MARKER) for piece in pieces])
        self.words_are_independent = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not texts:
            return []
        normal = [self.processor.normalize(text) for text in texts]
        if not self.words_are_independent or any(n and n[0] != MARKER for n in normal):
            return [np.asarray(ids, np.int32) for ids in self.processor.encode(texts, num_threads=1)]
        words = [marked_words(n) for n in normal]
        table = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
        ids, starts, lengths = self._segment(table.dictionary.to_pylist())
        position = table.indices.to_numpy()
        length = lengths[position]
        ends = np.cumsum(length)
        joined = ids[np.arange(length.sum()) + np.repeat(starts[position] - ends + length, length)]
        cuts = np.concatenate([[0], ends])[np.cumsum([len(w) for w in words])]
        return np.split(joined, cuts[:-1])

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and where in them each word's ids start and how many they are.

        Words with one marker are segmented many to a line, where each piece
        that opens a word shows where the next one begins; the few others alone.
        """
        plain = [i for i, word in enumerate(words) if word and word[0] != MARKER]
        others = [i for i, word in enumerate(words) if not word or word[0] == MARKER]
        lines = [" ".join(words[i] for i in plain[at : at + LINE_WORDS]) for at in range(0, len(plain), LINE_WORDS)]
        ids = np.fromiter(chain.from_iterable(self.processor.encode(lines, num_threads=1)), np.int32)
        alone = [
            self.processor.encode(words[i]) if words[i] else [self.processor.piece_to_id(MARKER)] for i in others
        ]
        starts = np.empty(len(words) + 1, np.int64)
        order = np.array(plain + others + [len(words)])
        starts[order] = np.concatenate(
            [np.flatnonzero(self.opens_word[ids]), len(ids) + np.cumsum([0, *map(len, alone)])]
        )
        lengths = np.empty(len(words), np.int64)
        lengths[order[:-1]] = np.diff(starts[order])
        return np.concatenate([ids, np.fromiter(chain.from_iterable(alone), np.int32)]), starts, lengths


def marked_words(normal: str) -> list[str]:
    """Cut a normalised text before each run of markers and drop each run's first marker."""
    parts = normal.split(MARKER)[1:]
    if "" not in parts:
        return parts
    words, markers = [], 0
    for part in parts:
        if part:
            words.append(MARKER * markers + part)
            markers = 0
        else:
            markers += 1
    if markers:
        words.append(MARKER * (markers - 1))
    return words


def blocks(texts: pa.Array, max_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_chars`` characters; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= max_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_and_decode(text: Column, model: bytes) -> Column:
    """The ids of ``text`` and the text decoded from them, as one struct column.

    ``model`` is the content of a SentencePiece model file; it travels with the
    query, so executors need no copy of the file.  No begin or end ids are
    added.  A null text counts as empty: no ids and an empty decoded text.
    """

    @F.arrow_udf(RESULT_TYPE)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = WordEncoder(processor)
        for block in (block for batch in batches for block in blocks(batch)):
            ids = encoder.encode(block)
            decoded = [processor.decode(x.tolist()) if len(x) else "" for x in ids]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(decoded, pa.string())],
                ["ids", "decoded"],
            )

    return encoded(text)


def tokenized_documents(
    documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``ids`` (array of int) and ``decoded`` (string).

    Repeated rows stay repeated, a null id stays null, other columns are left
    out, and an empty table gives an empty result.
    """
    return documents.select(
        F.col(id_column), encode_and_decode(F.col(text_column), model).alias("encoded")
    ).select(id_column, "encoded.*")
