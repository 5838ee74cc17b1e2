"""Token counts of texts under a unigram model over a given vocabulary.

A text is cut into pre-tokens (words with their leading blank, numbers, runs of
punctuation, white space) and each pre-token into the pieces of the vocabulary
whose product of probabilities is highest.  Many pre-tokens share a beginning:
those of a batch are put in a trie, the forward scores are computed once for
each trie node, and the node that ends a pre-token keeps its piece count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 2_000_000
REMEMBERED = 400_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Pieces and ranks of a vocabulary file with a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities that fall with the rank, as word frequencies do.

    The offset keeps the span between common and rare pieces below the price
    of one more piece, so a longer piece wins over its parts.  Single bytes
    are the fallback for what no longer piece covers and rank last.
    """
    size = max(ranks.values(), default=0) + 1
    total = math.log(size) + 1
    return {piece: -math.log((size if len(piece) == 1 else rank) + size / 8) - total for piece, rank in ranks.items()}


class UnigramTrie:
    """Piece counts of pre-tokens; forward scores are shared by common beginnings."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def insert(self, pre_tokens: Iterable[str]) -> None:
        """Add the piece counts of the pre-tokens.

        In byte order the pre-tokens are the trie's leaves from left to right:
        the path to the current node is kept, and each next pre-token goes on
        from the node where it leaves that path.
        """
        scores, longest, unknown = self.scores, self.longest, self.unknown
        path, best, pieces = b"", [0.0], [0]
        for word, text in sorted((t.encode(), t) for t in pre_tokens):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, count = best[end - 1] + scores.get(word[end - 1:end], unknown), pieces[end - 1] + 1
                for start in range(max(0, end - longest), end - 1):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            path = word
            self.counts[text] = pieces[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens in each text."""
        out: list[int] = []
        for part in _parts(texts):
            cut = [_SPLIT.findall(t) if t else [] for t in part]
            if len(self.counts) > REMEMBERED:
                self.counts.clear()
            self.insert(set().union(*cut).difference(self.counts))
            out += [sum(map(self.counts.__getitem__, tokens)) for tokens in cut]
        return out


_SPLIT = regex.compile(PRE_TOKEN)
_tries: dict[str, UnigramTrie] = {}


def _trie(name: str, scores: dict[bytes, float]) -> UnigramTrie:
    """The Python worker's own trie, which lasts from one task to the next."""
    if name not in _tries:
        _tries.clear()
        _tries[name] = UnigramTrie(scores)
    return _tries[name]


def _parts(texts: list[str | None]) -> Iterable[list[str | None]]:
    part, chars = [], 0
    for t in texts:
        part.append(t)
        chars += len(t or "")
        if chars >= BATCH_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def token_count(text: Column, ranks: dict[bytes, int]) -> Column:
    """Number of tokens in each text; NULL and empty texts have 0."""
    scores = piece_scores(ranks)
    name = str(hash(frozenset(ranks.items())))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_trie(name, scores).count(texts.to_pylist()), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each row's whole text in column ``into``.

    Every row keeps its place and its other columns; repeated rows are counted
    alike, and an existing column of that name is replaced.
    """
    return docs.withColumn(into, token_count(F.col(text), ranks))
