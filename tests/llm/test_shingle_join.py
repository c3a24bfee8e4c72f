import itertools
import random
import re

from selleratlas.llm import storage
from selleratlas.llm.components import connected_components
from selleratlas.llm.shingle_join import _linked, similar_documents


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def corpus(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [draw.choices(words, k=draw.randint(30, 120)) for _ in range(6)]
    for i in range(220):
        text = list(draw.choice(base)) if i % 3 else draw.choices(words, k=draw.randint(1, 60))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
            text[draw.randrange(len(text))] = f"edit{draw.random()}"
        if draw.random() < 0.3:
            text += base[0][:draw.choice([2, 20])]
        rows.append((1000 - i, " ".join(text)))
    return rows + [(1, None), (2, ""), (3, " \n\t"), (4, "two Words"), (5, "TWO words"), (6, "\x85 É"), (7, "\x85 é")]


def test_components_equal_brute_force(spark):
    for seed, width, percent in ((1, 3, 90), (2, 5, 80)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int")
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
        assert found == brute_force(rows, width, percent)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d"), (8, "a b c d"), (8, "a b c d"), (None, "x y z")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(found, key=str) == sorted([(None, 2, 8), (8, 2, 8), (8, 2, 8), (None, 1, None)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (3, 90)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 3: 3, 90: 3}


def test_verification_links_equal_sets_but_never_empty_ones(spark):
    words = " ".join(f"w{i}" for i in range(20))
    met = spark.createDataFrame(
        [(1, 2, None, None), (1, 3, "", " \n"), (4, 5, words, words.upper()), (4, 6, words, words + " " + words[::-1])],
        "a long, b long, a_text string, b_text string",
    )
    assert [tuple(r) for r in _linked(met, 3, 90).collect()] == [(4, 5)]


def test_shingles_of_one_text_only_are_never_stored(spark, monkeypatch):
    from selleratlas.llm import shingle_join

    kept = []

    def counted(df, purpose):
        kept.append(df.count())
        return storage.stored(df, purpose)

    monkeypatch.setattr(shingle_join, "stored", counted)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(200))) for i in range(20)]
    assert similar_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).count() == 20
    # The frequency sketch has a row for each of its slots in use, the signatures one for each text.
    assert max(kept[1:]) <= 20
