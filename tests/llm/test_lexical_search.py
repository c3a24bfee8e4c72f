import math
import random
import re
from collections import Counter

import pytest

from selleratlas.llm import lexical_search
from selleratlas.llm.lexical_search import best_documents

DOCS, ITEMS = "doc_id long, text string, item_id int, rank int", "item_id long, text string, score int"
LETTERS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return LETTERS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, top):
    held = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for i, text in set(items):
        if i is not None:
            wanted.setdefault(i, []).extend(terms(text))
    out = set()
    for item, words in wanted.items():
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in words)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    draw = random.Random(2)
    words = ["a", "ab", "B", "abc", "Été", "été", "ÉTÉ", "7up", "x1", "日本", "日", "the"]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", "  ", ", ", "-", "\n", "\x7f", ""]) for _ in range(draw.randint(0, size)))
    docs = [(i, text(30)) for i in range(300)] + [(400, None), (401, ""), (402, " .,"), (None, "the a"), (403, "the " * 300_000 + "ab"), (404, "x1"), (405, "x1")]
    items = [(i, text(12)) for i in range(40)] + [(50, None), (51, ""), (52, "nowhere"), (None, "the"), (53, "the the a"), (53, "the the a"), (53, "ab")]
    found = best_documents(spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS).repartition(5), spark.createDataFrame([(*i, 0) for i in items], ITEMS), 7)
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == brute_force(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0, 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
