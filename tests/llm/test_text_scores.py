import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from selleratlas.llm import text_scores as module
from selleratlas.llm.attention import BLOCK, Attention, Prior
from selleratlas.llm.subwords import encoder
from selleratlas.llm.text_scores import text_scores

TOKENS = 30


def model():
    rng = np.random.default_rng(5)
    texts = [np.append(rng.integers(2, TOKENS, n), 1).astype(np.uint32) for n in (0, 3, BLOCK - 1, BLOCK, 3 * BLOCK + 5)]
    pairs, counts = np.unique(np.concatenate([np.append(1, t[:-1]).astype(np.int64) << 32 | t for t in texts]), return_counts=True)
    prior = Prior.from_counts(pairs, counts, np.bincount(np.concatenate(texts), minlength=TOKENS).astype(float))
    return texts, prior, Attention.fresh(TOKENS)


def chances(m, prior, text, t):
    """Probability of every token at place ``t``, one earlier place at a time."""
    before = lambda i: text[i - 1] if i > 0 else 1
    vector = lambda i: np.concatenate([m.now[before(i)], m.before[before(i - 1)]])
    start = max(0, t // BLOCK - 1) * BLOCK
    place = t % BLOCK
    out = np.exp(m.none[before(t)]) * prior(np.full(TOKENS, before(t)), np.arange(TOKENS))
    for j in range(start, t):
        out[text[j]] += np.exp(vector(t) @ vector(j) + m.distance[place, j - t + place + BLOCK])
    return out / (np.exp(m.none[before(t)]) + sum(np.exp(vector(t) @ vector(j)) for j in range(start, t)))


def test_scores_each_token_once_with_proper_probabilities():
    texts, prior, m = model()
    m.train(texts, 1, prior)
    for text, score in zip(texts, m.scores(texts, 1, prior)):
        each = [chances(m, prior, text, t) for t in range(len(text))]
        assert np.sum(each, axis=1) == pytest.approx(1, abs=1e-4)
        assert score == pytest.approx(sum(math.log10(p[y]) for p, y in zip(each, text)), rel=1e-4)


def test_training_raises_the_score():
    texts, prior, m = model()
    before = m.scores(texts, 1, prior).sum()
    for _ in range(20):
        m.train(texts, 1, prior)
    assert m.scores(texts, 1, prior).sum() > before


def test_word_scores_equal_plain_counts(spark, tokenizer_file):
    rows = [(i, f"The cat {'sat on' if i % 3 else 'ate'} a mat {i % 7}\n\nAND left") for i in range(60)] + [(None, None), (3, ""), (3, "the the THE"), (3, "the the THE"), (61, "Été " * 3000)]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i or -1, held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(t)), 6)) for i, t in rows)
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, held_out boolean")
    found = text_scores(docs, tokenizer_path=tokenizer_file).collect()
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert text_scores(docs.limit(0), tokenizer_path=tokenizer_file).count() == 0


def test_rare_words_are_joined(spark):
    from pyspark.sql import functions as F

    from selleratlas.llm.text_scores import word_scores

    docs = spark.createDataFrame([(i, i, f"a b{i % 5} c{i}", i % 4 == 0) for i in range(40)], "doc_id long, text_key long, text string, held_out boolean")
    whole, few = (word_scores(docs, words_in_memory=n).select("doc_id", "n_known", F.round("base_score", 6).alias("s")) for n in (1000, 2))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, few.collect()))


def test_attention_learns_from_every_text_that_is_not_held_out(spark, tokenizer_file, monkeypatch):
    words = "river stone cloud paper music green winter summer garden window bread horse silver island market doctor".split()
    learned, learn = [], module._learned
    monkeypatch.setattr(module, "_learned", lambda *args: learned.append(learn(*args)) or learned[-1])
    found = text_scores(spark.createDataFrame([(i, f"{w} " * 8) for i, w in enumerate(words)], "doc_id long, text string"), tokenizer_path=tokenizer_file).collect()
    changed = learned[0].none != Attention.fresh(len(learned[0].none)).none
    ids = {i: np.frombuffer(encoder(tokenizer_file).encode(w), "<u4") for i, w in enumerate(words)}
    assert {r.doc_id: bool(changed[ids[r.doc_id]].all()) for r in found} == {r.doc_id: not r.held_out for r in found}


def test_prior_is_the_same_with_pairs_listed_later():
    texts, whole, _ = model()
    pairs, counts = np.unique(np.concatenate([np.append(1, t[:-1]).astype(np.int64) << 32 | t for t in texts]), return_counts=True)
    singles, followers = (np.bincount(p, w, TOKENS) for p, w in ((pairs >> 32, counts), (pairs >> 32, None)))
    x, y = np.divmod(np.arange(TOKENS * TOKENS), TOKENS)
    some = np.arange(len(pairs)) % 3 == 0
    assert Prior.from_counts(pairs[some], counts[some], singles, followers).also(pairs[~some], counts[~some])(x, y) == pytest.approx(whole(x, y))


def test_rare_pairs_are_joined(spark, tokenizer_file):
    words = "river stone cloud paper music green winter summer garden window".split()
    rows = [(i, " ".join(words[(i + k) % 10] for k in range(10))) for i in range(60)] + [(None, "river stone"), (None, "river stone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole, few = (sorted((r.doc_id or -1, r.score) for r in text_scores(docs, tokenizer_path=tokenizer_file, pairs_in_memory=n).collect()) for n in (1000, 3))
    # Training depends a little on the order of texts; without the pairs' counts scores would be lower by several units.
    assert [s for _, s in few] == pytest.approx([s for _, s in whole], abs=0.3)


def test_passages_repeated_far_back_are_copied():
    tokens = np.random.default_rng(8).permutation(np.arange(2, 1000, dtype=np.uint32))
    passage, between, other = tokens[:20], tokens[20:120], tokens[120:140]
    none = np.zeros(0, np.int64)
    texts = [np.concatenate([start, between, passage, [1]]).astype(np.uint32) for start in (passage, other)]
    repeated, fresh = Attention.fresh(1000).scores(texts, 1, Prior.from_counts(none, none, np.zeros(1000)))
    assert repeated > fresh + 10


def test_large_vectors_keep_proper_probabilities():
    texts, prior, m = model()
    m.now *= 4
    m.none -= 29
    for text, score in zip(texts, m.scores(texts, 1, prior)):
        assert score == pytest.approx(sum(math.log10(chances(m, prior, text, t)[y]) for t, y in enumerate(text)), rel=1e-3)


def test_few_blocks_are_held_at_once():
    import tracemalloc

    _, prior, m = model()
    text = np.append(np.random.default_rng(3).integers(2, TOKENS, 60 * BLOCK), 1).astype(np.uint32)
    tracemalloc.start()
    m.scores([text], 1, prior)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * BLOCK * 2 * BLOCK * 4 * 2  # twice the weights of all blocks
