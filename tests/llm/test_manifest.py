"""The dataset manifest against hashing in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tidelog.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, subroot string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    doc, text, lang, source, n_chars, _ = row
    values = [None if v is None else str(v) for v in (doc, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of ``nodes``, and each one's digests before and after its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = nodes[at - at % 16:at - at % 16 + 16]
            path.append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def expected(rows) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0], leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in members[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    out = []
    for source, above in zip(sources, upper):
        subroot, paths = trees[source]
        for row, path in zip(members[source], paths):
            path = path + above
            hit = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]) if hit else row[1]
            now = leaf((row[0], text, *row[2:]))
            for before, after in path:
                now = digest(before, now, after)
            out.append((row[0], leaf(row), subroot, root, digest(*[a + b for a, b in path]), now, now == root))
    return sorted(out)


# Made-up rows: sources of one row, of a few, and of more than two levels; nulls and repeated rows.
ROWS = [(i, None if i % 11 == 0 else f"Text {i} É", None if i % 7 == 0 else "en",
         [None, "", "b", "é", "a", "a", "a", "a"][i % 8], None if i % 5 == 0 else i, "clash") for i in range(700)]
ROWS += [(1000, "Alone", "en", "lone", 5, "clash"), (1001, "", None, "z", None, None), (3, "Text 3 É", "en", "é", 3, "clash")]
ROWS += [(2000 + i, "One", "en", f"s{i:02d}", 3, "clash") for i in range(20)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], [r for r in ROWS if r[3] == "a"]], ids=["all", "one", "one source"])
def test_manifest_equals_plain_hashing(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in manifest.manifest_job(spark, str(tmp_path)).collect()]
    assert sorted(found) == expected(rows)
    assert len(rows) == 1 or {True, False} == {r[-1] for r in found}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.manifest_job(spark, str(tmp_path)).collect() == []
