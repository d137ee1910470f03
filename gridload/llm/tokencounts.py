"""Token counts under a unigram vocabulary, sharing work between words with a common beginning.

A unigram tokenizer cuts a word into the pieces with the highest total score.
The best score of a beginning does not depend on what follows, so words are
put in a trie and each of its nodes is scored once.  Sorted words are the
depth-first walk of that trie: only the path to the current word is kept.
The count of pieces at a word's last node is its token count; documents add up
the counts of their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.sentencepieces import MARKER, blocks, marked_words

#: Characters outside the vocabulary cost one token per UTF-8 byte, at this score each.
BYTE_SCORE = -15.0


def zipf_scores(model: bytes) -> dict[str, float]:
    """Unigram scores for the pieces of a SentencePiece model, in order of their rank.

    Frequencies of pieces fall about in proportion to their rank, so the score,
    a logarithm of probability, is minus the logarithm of the rank.  Control,
    unknown and byte pieces are left out.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranked = sorted(
        (i for i in range(processor.vocab_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))),
        key=lambda i: (-processor.get_score(i), i),
    )
    return {processor.id_to_piece(i): -float(np.log(rank + 2)) for rank, i in enumerate(ranked)}


def trie_counts(words: list[str], scores: Mapping[str, float]) -> np.ndarray:
    """The token count of each of the distinct ``words``; of equal scores the longest last piece wins."""
    longest = max(map(len, scores), default=0)
    counts = np.zeros(len(words), np.int64)
    best, tokens, path = [0.0], [0], ""
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = words[at]
        shared = 0
        for old, new in zip(path, word):
            if old != new:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            score, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                piece = scores.get(word[start:end])
                if piece is not None and best[start] + piece >= score:
                    score, count = best[start] + piece, tokens[start] + 1
            best.append(score)
            tokens.append(count)
        counts[at] = tokens[-1]
        path = word
    return counts


def token_count(text: Column, scores: Mapping[str, float]) -> Column:
    """The number of tokens of each text; a null or empty text has none.

    Each space stands as a marker before the next word, with one before the text.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            totals = [np.empty(0, np.int64)]
            for block in blocks(batch):
                words = [marked_words(MARKER + text.replace(" ", MARKER)) if text else [] for text in block]
                table = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
                counts = trie_counts([MARKER + word for word in table.dictionary.to_pylist()], scores)
                sums = np.concatenate([[0], np.cumsum(counts[table.indices.to_numpy()])])
                totals.append(np.diff(sums[np.cumsum([0, *map(len, words)])]))
            yield pa.array(np.concatenate(totals))

    return counted(text)


def counted_documents(
    documents: DataFrame, scores: Mapping[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id and ``n_tokens``; other columns are left out."""
    return documents.select(F.col(id_column), token_count(F.col(text_column), scores).alias("n_tokens"))
