from selleratlas.llm.template_leaks import leaked_items

ITEM = "A train leaves the station at noon and travels 60 km each hour. After 3 hours it meets Anna who walks 60 km in total. How far did it go?"
OTHER = ITEM.replace("60", "75").replace("3", "4").replace("Anna", "Peter")
MIXED = ITEM.replace("60", "75", 1).replace("3", "4").replace("Anna", "Peter")


def test_finds_items_with_other_values(spark):
    docs = [(1, f"Some words first. {ITEM} And some after."), (2, f"Before it. {OTHER}"), (3, MIXED), (4, "Nothing of the kind is in this text at all, not even 60 km."), (5, None), (None, ITEM), (6, ""), (1, "again")]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, "too short"), (9, None), (None, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in leaked_items(docs, items).collect()}
    # Document 3 gives the item's one speed two values, so its question isn't the same.
    assert found == {(1, 7, False), (2, 7, True)}
    assert leaked_items(docs.limit(0), items).count() == leaked_items(docs, items.limit(0)).count() == 0


def test_repeated_fragment_counts_once(spark):
    words = ITEM.split()
    part = " ".join(words[:12])  # 5 of the item's 22 windows of 8 words
    docs = spark.createDataFrame([(1, f"{part} and then {part} or else {part}"), (2, " ".join(words[:16]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert [(r.doc_id, r.n_matched) for r in leaked_items(docs, items).collect()] == [(2, 9)]


def test_short_items_match_as_a_whole(spark):
    docs = [(1, "They asked: how tall is the Eiffel tower? Nobody knew."), (2, "how tall is the old tower?"), (3, "too short")]
    items = [(7, "How tall is the Eiffel tower?"), (8, "too short"), (9, ITEM)]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 1, 1, False)]


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "some words " * 200_000 + ITEM)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(7, ITEM)], "item_id long, text string"))
    assert [(r.doc_id, r.n_matched == r.n_windows) for r in found.collect()] == [(1, True)]
