import pytest

from selleratlas.llm.license_scan import TEMPLATES, TEXTS, LicenseMatcher, find_licenses, word_pairs


def brute_force(text):
    pairs = word_pairs(text)
    scores = [(2 * len(pairs & t) / (len(pairs) + len(t)), name) for name, body in TEMPLATES for t in [word_pairs(body)]]
    return min((s for s in scores if s[0] >= 0.8), key=lambda s: (-s[0], s[1]), default=None)


def test_size_bounds_lose_no_template():
    matcher = LicenseMatcher()
    for _, body in TEMPLATES:
        words = body.split()
        for cut in range(len(words)):
            for text in (" ".join(words[cut:]), " ".join(words[:cut]), body + " more words" * (cut % 9)):
                assert matcher.best(text) == brute_force(text)


def test_wrapped_text_and_places():
    wrapped = TEMPLATES[2][1].replace(" of ", "\nof ")
    text = f"code\n\n{wrapped}\n\nRELEASED UNDER the MIT license\nend"
    found = LicenseMatcher().scan(text)
    assert [(name, text[s:e]) for name, _, s, e in found] == [("MIT", wrapped), ("MIT", "RELEASED UNDER the MIT license")]
    assert found[0][1] == pytest.approx(1)


def test_odd_rows(spark):
    rows = [(1, None, 1), (None, "", 1), (2, "w " * 50_000, 1), (2, "Licensed under CC BY-NC 4.0.", 1)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses int")).collect()
    assert sorted((r.doc_id or 0, [m.license for m in r.licenses]) for r in found) == [(0, []), (1, []), (2, []), (2, ["CC-BY-NC-4.0"])]


@pytest.mark.parametrize("name, text", TEXTS)
def test_whole_texts_without_paragraphs(name, text):
    assert [m[0] for m in LicenseMatcher().scan(" ".join(text.split()))] == [name]


def test_whole_text_in_a_comment():
    text = dict(TEXTS)["MIT"].strip()
    comment = "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\nint main;"
    assert {m[0] for m in LicenseMatcher().scan(comment)} == {"MIT"}


@pytest.mark.parametrize("name, kind", [("GPL-3.0", "GNU"), ("AGPL-3.0", "GNU Affero"), ("LGPL-3.0", "GNU Lesser")])
def test_notices_of_related_licences_are_told_apart(name, kind):
    notices = [text.replace("GNU", kind) for other, text in TEMPLATES if other == "GPL-3.0"]
    assert [LicenseMatcher().best(text) for text in notices] == [(1, name)] * 2


@pytest.mark.parametrize("name, text", TEXTS)
def test_whole_texts_inside_longer_files(name, text):
    before, after = "Notes on the parts of this project and who made them.\n\n" * 20, "\n\nAll of the other files in this folder are of the same kind." * 20
    for body in (text.strip(), " ".join(text.split())):
        found = LicenseMatcher().scan(before + body + after + "\n\n" + body)
        assert [m[0] for m in found] == [name, name]
        assert abs(found[0][2] - len(before)) < 100 and abs(found[0][3] - len(before + body)) < 100


def test_runs_of_long_repeated_text_take_one_walk():
    licence = dict(TEXTS)["MIT"]
    assert [m[0] for m in LicenseMatcher().scan(licence + " of the software" * 100_000 + licence)] == ["MIT", "MIT"]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
