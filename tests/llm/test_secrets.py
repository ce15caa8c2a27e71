"""Secret scan against plain loops.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from tidewise.llm import secrets

PIECES = ["password = '", "Secret:", "api_key=", "TOKEN : ", "abcDEF123", "AKIA", "ABCDEFGH1234", "0123456789abcdef" * 2, "'", " ", "é", "\n", "x."]


def by_hand(text: str | None) -> tuple:
    text, found = text or "", []
    name = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    for m in re.finditer(name + r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = [kind for _, _, kind, _ in found]
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return *map(kinds.count, ("assign", "access", "hex")), hashlib.sha256(joined.encode()).hexdigest()


def test_shapes_equal_a_plain_loop(spark):
    draw = random.Random(8)
    rows = [(k, "".join(draw.choices(PIECES, k=draw.randrange(15)))) for k in range(400)] + [(400, None), (401, "")]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in found} == {k: by_hand(text) for k, text in rows}


def test_covered_stretches_equal_all_comparisons():
    draw = random.Random(2)
    for _ in range(300):
        spans = [(a, a + draw.randrange(1, 9)) for a in draw.choices(range(60), k=draw.randrange(8))]
        covered = secrets.merged(spans)
        for start in range(60):
            for end in (start + 1, start + 5):
                assert secrets.touches(covered, start, end) == any(a < end and start < b for a, b in spans)


def test_one_text_with_very_many_hashes(spark):
    hashes = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(100_000)]
    row = secrets.secret_spans(spark.createDataFrame([(1, " ".join(hashes))], "doc_id long, text string")).first()
    assert (row["n_hex"], row["spans"].count("hex:"), row["spans"].count("random:")) == (100_000, 100_000, 0)


def test_checksums_and_embedded_files_are_public(spark):
    random_text = "q7Rz0LmX2vKd9TnB4wYc8HsJ5fGp1EaUq3Zt6Ri"
    rows = [(k, "ordinary words and internationalisation-of-everything here " * 5) for k in range(30)]
    rows += [(100, f'"integrity": "sha512-{random_text}=="'), (101, f"url(data:image/png;base64,{random_text})"), (102, f"see {random_text}")]
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[100], found[101], found[102]) == ("", "", f"random:4:{4 + len(random_text)}")


def test_empty_table(spark):
    assert secrets.secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
