import os

import tiktoken

from basketry.llm import token_counts as tc
from tests.llm.common import docs_of, empty


def best_count(word, scores):
    """Pieces of the best segmentation, trying every one."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        best[end] = max(((best[s][0] + scores[word[s:end]], -s, best[s][1] + 1)
                         for s in range(end) if word[s:end] in scores), default=None)
        best[end] = (best[end][0], best[end][2])
    return best[len(word)][1]


def test_trie_equals_exhaustive_search():
    pieces = [bytes([b]) for b in b"abcd "] + [b"ab", b"abc", b"bcd", b"cd", b" a", b"aa", b"dab"]
    scores = tc.piece_scores({p: i for i, p in enumerate(pieces)})
    trie = tc.UnigramTrie(scores)
    words = ["abcd", "abc", "abcdabcd", " abab", "aaaa", "dabcd", "a", "abcda"]
    trie.insert(words)
    assert trie.counts == {w: best_count(w.encode(), scores) for w in words}


def test_counts_whole_texts_and_odd_rows(spark):
    ranks = tc.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["the cat sat on the mat", None, "", "the cat sat on the mat", "é\x00\n\n  x", "word " * 60000]
    out = {r.doc_id: r.n_tokens for r in tc.with_token_counts(docs_of(spark, texts), ranks).collect()}
    assert out[1] == out[4] == 6 and out[2] == out[3] == 0 and out[5] >= 4
    assert out[6] == 60001
    assert tc.with_token_counts(empty(spark), ranks).count() == 0


def test_close_to_merge_based_counts(spark):
    ranks = tc.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    merges = tiktoken.Encoding("merges", pat_str=tc.PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    text = "Counting tokens quickly matters when a corpus holds several billion paragraphs of ordinary prose."
    ours = tc.UnigramTrie(tc.piece_scores(ranks)).count([text])[0]
    assert abs(ours - len(merges.encode_ordinary(text))) <= 1
