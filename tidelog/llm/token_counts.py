"""Token counts of whole texts under a unigram vocabulary.

Each word is cut into the pieces with the highest total score. Distinct words go into a trie,
and the best score of reaching a node is computed once, however many words pass through it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidelog.llm.words import slices, split_words, sums, text_column

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: An unknown character scores this much less than the rarest piece and costs one token a byte.
UNKNOWN_PENALTY = 10.0
#: Trie nodes after which a worker starts a new trie.
MAX_NODES = 1_000_000


def rank_scores(model: bytes) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log probabilities by Zipf's law of their rank.

    Pair-merge vocabularies list pieces from frequent to rare but carry no probabilities.
    Control, unknown and byte pieces are left out.
    """
    pieces = SentencePieceProcessor(model_proto=model)
    plain = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


class UnigramTrie:
    """Token counts of words; node ``n`` is a prefix, with the score and size of its best cut."""

    def __init__(self, scores: dict[str, float]):
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        #: Scores of pieces; None for a text that only ends longer pieces.
        self.pieces: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.pieces.update(scores)
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.scores, self.counts = [0.0], [0]

    def count(self, word: str) -> int:
        """Number of tokens of ``word``, inserted into the trie if it is new."""
        if len(self.scores) > MAX_NODES:
            self.clear()
        text, children, path, node = WORD_START + word, self.children, [0], 0
        for end, character in enumerate(text, 1):
            key = (node, character)
            if (node := children.get(key, 0)) == 0:
                node = children[key] = self._extend(text, end, path)
            path.append(node)
        return self.counts[node]

    def _extend(self, text: str, end: int, path: list[int]) -> int:
        """Add the node of ``text[:end]``, whose shorter prefixes are the nodes in ``path``."""
        pieces, scores, counts = self.pieces, self.scores, self.counts
        before = path[end - 1]
        best, count = scores[before] + self.unknown, counts[before] + len(text[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece = text[start:end]
            if (score := pieces.get(piece)) is not None:
                if (total := scores[path[start]] + score) > best:
                    best, count = total, counts[path[start]] + 1
            elif piece not in pieces:
                break
        scores.append(best)
        counts.append(count)
        return len(scores) - 1


@lru_cache(maxsize=2)
def _trie(model: bytes) -> UnigramTrie:
    return UnigramTrie(rank_scores(model))


def count_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and ``n_tokens``, both long.

    ``model`` holds a sentencepiece vocabulary file. Words are runs of anything but ASCII white
    space. Null, empty and blank texts have 0 words and 0 tokens; repeated rows stay; columns
    besides the id and the text are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model)
        for batch in slices(batches):
            codes, starts, distinct = split_words(text_column(batch))
            counts = np.fromiter(map(trie.count, distinct.to_pylist()), dtype=np.int64, count=len(distinct))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(sums(counts[codes], starts))],
                ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column_name).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
