"""Corpus operators against plain brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from tidelog.llm import chat, copies, jaccard, markup, mixing, packing, repeats, toxicity, urls, vectors

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "te", "ro", "si") for b in ("ra", "ven", "dol", "x", "pim", "gat", "o")]


def made_up_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 30, 90, 90, 400, 2500)]
    passage = " ".join(rng.choices(WORDS, k=60))
    rows = [*texts, *texts[1:4], texts[2] + " end", texts[4].replace("kax", "KAX", 1), None, "", "  \n ", "one",
            *(passage + " " + " ".join(rng.choices(WORDS, k=80)) for _ in range(12)), texts[4][40:] + passage]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None, "clash") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, piece string")


def by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_exact_copies(docs):
    texts = {i: t or "" for i, t in made_up_texts()}
    groups = {t: [i for i, u in texts.items() if u == t] for t in texts.values()}
    expected = {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                for i, t in texts.items()}
    assert by_id(copies.exact_copies(docs)) == expected
    assert copies.drop_exact_copies(docs).count() == len(groups)
    assert copies.exact_copies(docs.limit(0)).count() == 0


def near_copy_groups(texts: dict) -> dict:
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, root = {i: shingles(t) for i, t in texts.items()}, {}
    for i in sets:
        root[i] = i
        for j in [j for j in root if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_copies(docs):
    assert by_id(jaccard.near_copies(docs)) == near_copy_groups(dict(made_up_texts()))


def test_near_copies_around_the_threshold(spark):
    # Copies of one text with more and more changes, and copies of these: many pairs are just similar or just not.
    rng = random.Random(8)

    def changed(words, times):
        words = list(words)
        for _ in range(times):
            k = rng.randrange(len(words))
            words[k:k + rng.randint(0, 1)] = rng.choices(WORDS, k=rng.randint(0, 2))
        return words

    base = rng.choices(WORDS, k=150)
    copies_of_base = [changed(base, rng.randint(1, 9)) for _ in range(160)]
    texts = dict(enumerate(" ".join(w) for w in copies_of_base + [changed(w, rng.randint(1, 5)) for w in copies_of_base]))
    expected = near_copy_groups(texts)
    assert 20 < len({root for _, root in expected.values()}) < 300
    assert by_id(jaccard.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))) == expected


def test_near_copies_across_sizes(spark):
    # Pairs without other partners: a text and its beginning, which has just under 1024, 2048 or 4096 shingles.
    rng = random.Random(5)
    texts = []
    for size in (1024, 2048, 4096):
        for share in (0.79, 0.8, 0.81, 0.85) * 2:
            short = size - 1 - rng.randrange(size // 50)
            words = [f"{rng.getrandbits(48):x}" for _ in range(int(short / share) + 4)]
            texts += [" ".join(words), " ".join(words[:short + 4])]
    expected = near_copy_groups(dict(enumerate(texts)))
    assert len({root for _, root in expected.values()}) == 6 + len(texts) // 2
    assert by_id(jaccard.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))) == expected


def without_repeats(texts: list) -> dict:
    seen, expected = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_strings(docs):
    assert by_id(repeats.remove_repeats(docs)) == without_repeats(made_up_texts())


def test_edges_of_a_common_passage_are_not_gathered(spark, monkeypatch):
    def limited(table):
        from tidelog.llm import repeats as unchanged

        assert table.num_rows < 4000
        return unchanged._edge_repeats(table)

    # Made-up letters: one passage with different text around it in every document.
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    texts = [(i, "".join(rng.choices("abcd", k=60)) + passage + "".join(rng.choices("abcd", k=60))) for i in range(5000)]
    monkeypatch.setattr(repeats, "_edge_repeats", limited)
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert by_id(repeats.remove_repeats(table)) == without_repeats(texts)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, os.path.join(folder, packing.RANKS_FILE)).collect()
    lengths, filled = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == lengths.get(row.doc_id, 0)
        lengths[row.doc_id] = row.start + row.length
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in made_up_texts()}
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_planned_sequences_are_fewest():
    def fewest(sizes, bins=()):
        if not sizes:
            return len(bins)
        options = [bins[:k] + (bins[k] + sizes[0],) + bins[k + 1:] for k in range(len(bins)) if bins[k] + sizes[0] <= 10]
        return min(fewest(sizes[1:], b) for b in [*options, (*bins, sizes[0])])

    rng = random.Random(2)
    for _ in range(40):
        sizes = [rng.randint(1, 9) for _ in range(7)]
        plan = packing.plan_sequences({s: sizes.count(s) for s in sizes}, 10)
        assert sorted(s for pattern, times in plan for s in pattern * times) == sorted(sizes)
        assert sum(times for _, times in plan) == fewest(sizes)


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 100), ("y", "c", 100)], "domain string, source string, tokens long")
    levels = [mixing.Level("domain", None), mixing.Level("source", None)]
    budgets = {r.source: r.budget for r in mixing.leaf_budgets(leaves, levels, 80 / 210, 1).collect()}
    assert budgets == pytest.approx({"a": 10, "b": 30, "c": 40})


def test_toxic_terms_are_learned(spark):
    # Made-up texts; the two marked words stand for insults.
    rng = random.Random(4)
    rows = [(i, " ".join([*rng.choices(WORDS, k=40), *(["zarkhead", "blorfing"] if i % 4 == 0 else [])]), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, toxic int")
    machine = toxicity.learn(table, table.filter("doc_id < 300"))
    scored = by_id(toxicity.toxicity(table, machine))
    assert all(scored[i][1] == label for i, _, label in rows) and scored[400][1] == 0


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "HTTP://WWW.Example.com/en/1"), (2, "x://a.example.com/en/"), (3, "no url"), (4, None),
                                   (5, "http://b.net/es/9?q#f"), (6, "http://xnet/es/9")], "page_id long, url string")
    got = {i: row[2:4] for i, row in by_id(urls.judge_urls(pages)).items()}
    assert got == {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: (None, "allow"),
                   4: (None, "allow"), 5: ("net/es/", "block"), 6: (None, "allow")}


def test_snapshots_collapse(spark):
    # Made-up chat turns: 1 is a snapshot of 2, and 3 equals 2.
    turns = [(c, k, "user", f"t{k}") for c, n in ((1, 2), (2, 3), (3, 3)) for k in range(n)] + [(4, 0, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.text for r in chat.format_chats(table.union(table)).collect()}
    assert got == {2: "<|user|>\nt0\n<|user|>\nt1\n<|user|>\nt2\n", 4: "<||>\n\n"}


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    points = np.repeat(centres, 12, 0) + rng.normal(scale=0.09, size=(480, 16))
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0], None)]
    got = by_id(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (np.arange(480)[:, None] % 2 == np.arange(480) % 2)
    expected = links.sum(1) - 1
    assert all(got[i][0] <= expected[i] for i in range(480))
    assert sum(got[i][0] for i in range(480)) >= 0.9 * expected.sum() > 0
    assert [got[i] for i in (900, 901, 902)] == [(0, i, True) for i in (900, 901, 902)]


def test_single_links_beside_a_dense_group(spark):
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(2000, 24)), 2, 0) + rng.normal(scale=0.05, size=(4000, 24))
    group = rng.normal(size=24) + rng.normal(scale=0.05, size=(700, 24))
    points = np.concatenate((pairs, group))
    table = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int")
    got = by_id(vectors.near_vectors(table))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(1) - 1
    assert all(got[i][0] <= expected[i] for i in range(len(points)))
    assert sum(got[i][0] for i in range(4000)) >= 0.99 * expected[:4000].sum() > 3500
    assert sum(got[i][0] for i in range(4000, 4700)) >= 0.99 * expected[4000:].sum()


def test_page_text(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='post'><h1>T{0}</h1><p>Fish &amp; chips{0}<br> to go<p>b {0}</div>"
            "<div class='comments'><p>me {0}</div><footer>x</footer>")
    table = spark.createDataFrame([(i, "http://h/", page.format(i)) for i in range(4)] + [(9, None, None)],
                                  "page_id long, url string, html string")
    got = {i: row[1] for i, row in by_id(markup.extract_text(table)).items()}
    assert got == {**{i: f"T{i}\nFish & chips{i} to go\nb {i}" for i in range(4)}, 9: ""}


def test_page_text_of_several_templates(spark):
    # Made-up pages of one host: the lead stands outside the longest container, and a second template is rarer.
    first = ("<body><nav><a>Menu</nav><article><h1>T{0}</h1><p>lead {0}</p><div class='body'><p>" + "long {0} " * 30 + "</p><ul><li><a>source {0}</a></ul></div>"
             "<div class='box'>Read us daily</div></article><div class='more'><a>other {0}</a></div>")
    second = "<body><div class='top'>Shop</div><div class='story'><h2>S{0}</h2>story {0}</div>"
    table = spark.createDataFrame([(i, "http://h/", (second if i % 5 == 0 else first).format(i)) for i in range(40)],
                                  "page_id long, url string, html string")
    got = {i: row[1] for i, row in by_id(markup.extract_text(table)).items()}
    assert got == {i: f"S{i}\nstory {i}" if i % 5 == 0 else f"T{i}\nlead {i}\n{' '.join([f'long {i}'] * 30)}\nsource {i}" for i in range(40)}


def test_packed_ids_are_the_tokenizers(spark):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["Plain words.", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "é 漢字  x\n\n", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in packing.pack_documents(table, os.path.join(folder, packing.RANKS_FILE)).collect():
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.length, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_names_of_page_bodies_do_not_empty_them(spark):
    pages = ["<body class='home no-sidebar'><p>One text</p></body>",
             "<body><header>Site</header><article class='post market-share'><header><h1>Title</h1></header><p>Two</p></article></body>",
             "<body><div class='layout-no-sidebar'><p>Three</p></div><div class='left-sidebar'>More</div></body>"]
    table = spark.createDataFrame([(i, f"http://h{i}/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in markup.extract_text(table).collect()} == {0: "One text", 1: "Title\nTwo", 2: "Three"}
