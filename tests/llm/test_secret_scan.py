import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from selleratlas.llm.secret_scan import BASE_62, SecretScanner, find_secrets

# All credentials below are made up for these tests.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def plain(text):
    return {(m.start(), kind, m.end()) for kind, (p, keep) in PATTERNS.items() for m in p.finditer(text) if keep(m)}


def checked_token(prefix, body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = BASE_62[rest] + digits
    return prefix + body + digits


PIECES = ["password", "PassWD", "secreToken", "token=", "api_key", "APIKEY", ": ", "=", '"', "'", " ", "abc", "abcdef1", "AKIA", "AKIAQ7X2", "0123456789ab", "İ", "ſ", "K", "é", "\n", "-"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25))
def test_equals_plain_search_of_every_pattern(pieces):
    text = "".join(pieces)
    assert {s for s in SecretScanner().scan(text) if s[1] != "checked"} == plain(text)


def test_checksum_decides():
    good = checked_token("ghp_", "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5")
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert SecretScanner().scan(f"x {good}.") == [(2, "checked", 42)]
    assert SecretScanner().scan(f"x {bad}.") == []


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "é password = hunter22"), (2, "x" * 200_000 + " token:abcdefgh")]
    found = find_secrets(spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, spans string")).collect()
    spans = {(r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in found}
    assert len(found) == 4
    assert spans == {(1, ()), (None, (("assign", 2, 21),)), (2, (("assign", 200_001, 200_015),))}
