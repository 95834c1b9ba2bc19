"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every piece that occurs in a word. Going
through the matches by their end, each position keeps the best score of a
segmentation up to it and that segmentation's number of pieces. Of equal
scores the one with the longest last piece stays, as in SentencePiece.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.llm.encoding import SharedVocabulary, score_range
from refundlens.llm.vocabulary import USER_DEFINED, Vocabulary


#: Words whose counts a worker remembers.
KNOWN_WORDS = 200_000


class Counter:
    """Counts the tokens of texts; scores are summed by word, in double precision."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}
        highest, lowest = score_range(vocabulary)
        self.unknown = lowest - 10
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            bonus = vocabulary.kinds[i] == USER_DEFINED
            self.automaton.add_word(piece, (len(piece), len(piece) * highest - 0.1 if bonus else vocabulary.scores[i]))
        self.automaton.make_automaton()

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation of a word."""
        best, pieces = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        matches: list[list] = [[] for _ in range(len(word) + 1)]
        for last, match in self.automaton.iter(word):
            matches[last + 1].append(match)
        for end in range(1, len(word) + 1):
            alone = True
            for length, score in sorted(matches[end], reverse=True):
                alone &= length != 1
                if best[end - length] + score > best[end]:
                    best[end], pieces[end] = best[end - length] + score, pieces[end - length] + 1
            if alone and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(self.vocabulary.unknown_ids(word[end - 1]))
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for null."""
        known, total = self.known, 0
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in self.vocabulary.parts(text or ""):
            n = known.get(word)
            if n is None:
                n = known[word] = self.count_word(word)
            total += n
        return total


_counters: dict[int, Counter] = {}


def token_count(text: Column, shared: SharedVocabulary) -> Column:
    """Number of tokens of a whole text; 0 for a null or empty one."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        if shared.id not in _counters:
            _counters.clear()
            _counters[shared.id] = Counter(shared.value)
        return pa.array([_counters[shared.id].count(t.as_py()) for t in texts], pa.int64())

    return count(text)
