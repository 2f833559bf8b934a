"""Exact copies, shared lines and near copies against brute force."""

import os
import zlib

import numpy as np

from panelwise.llm import exact_dedup, jaccard_join, line_dedup
from panelwise.llm.shingles import CHUNK, shingle_set, word_hashes
from panelwise.session import ensure_checkpoint_dir
from tests.llm.conftest import TEXT

UPPER = {i: i + 32 for i in range(65, 91)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_copies_match_a_dictionary(odd_docs):
    docs = [(r["doc_id"], (r["text"] or "").translate(UPPER)) for r in odd_docs.collect()]
    groups = {}
    for i, text in docs:
        groups.setdefault(text, []).append(i)
    want = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in docs)
    for width in (1, 64):  # one byte at a time, and as usual
        got = exact_dedup.copy_groups(odd_docs.where("doc_id != 7") if width == 1 else odd_docs, width=width)
        assert sorted(rows(got)) == [w for w in want if width > 1 or w[0] != 7]


def test_dropping_copies_keeps_columns(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 5, 6, 7, 8, 9, 10, 11}
    assert exact_dedup.copy_groups(no_docs).count() == 0


def _lines(texts, least, fewest):
    normal = lambda line: line.strip(" \t\n\v\f\r").translate(UPPER)
    held = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            held.setdefault(normal(line), set()).add(i)
    stays = lambda i, line: len(normal(line)) < least or len(held[normal(line)]) < fewest or i == max(held[normal(line)])
    return {i: "\n".join(line for line in t.split("\n") if stays(i, line)) for i, t in texts.items()}


def test_shared_lines_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pool = ["hot line"] * 6 + [f"line {i}" for i in range(12)]
    texts = {i: "\n".join(rng.choice(pool, 6)) for i in range(400)} | {400: "", 401: "HOT LINE \r\nhot line"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bitmaps = line_dedup.line_bitmaps(docs, least=6, fewest=5)
    got = {r["doc_id"]: r["kept_text"] for r in line_dedup.keep_lines(docs, bitmaps).collect()}
    assert got == _lines(texts, 6, 5)


def test_line_bitmaps_of_odd_rows(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in line_dedup.line_bitmaps(odd_docs, fewest=2).collect()}
    assert len(found) == 11 and found[1]["n_lines"] == 1 and found[11]["n_dropped"] == 0
    assert found[4]["n_dropped"] == 1 and zlib.decompress(found[4]["keep"]) == b"\0"
    assert line_dedup.line_bitmaps(no_docs).count() == 0


def _near(docs, percent, words):
    sets = {}
    for i, text in docs:
        w = (text or "").translate(UPPER).encode().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def test_near_copies_match_brute_force(spark):
    rng = np.random.default_rng(5)
    common = [f"w{i}" for i in range(60)]
    docs = [(0, None), (1, ""), (2, "one two"), (3, "ONE two")]
    for i in range(4, 44):  # edits put many pairs on either side of the limit
        words = list(common) if i % 4 else [f"v{j % 50 + i // 8}" for j in range(60)]
        for at in rng.integers(0, 60, rng.integers(0, 3)):
            words[at] = f"x{rng.integers(9)}"
        docs.append((i, " ".join(words)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    want = _near(docs, 90, 3)
    assert sorted(rows(jaccard_join.near_duplicates(table, 90, 3))) == want
    assert sorted(rows(jaccard_join.near_duplicates(table, 90, 3, block_docs=4))) == want


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    kept = jaccard_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 7, 10, 11}
    assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_near_copies_leave_only_small_tables(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 1500))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " x"])), "doc_id long, text string")
    root = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    found = jaccard_join.near_duplicates(docs)
    files = [os.path.join(at, f) for new in set(os.listdir(root)) - before for at, _, fs in os.walk(f"{root}/{new}") for f in fs]
    assert sum(map(os.path.getsize, files)) < 300_000 < sum(map(len, texts)) / 10
    assert found.where("doc_id != component_id").count() == 1


def test_long_texts_hash_like_short_ones():
    text = (TEXT + " ").encode() * (CHUNK // len(TEXT) + 5)
    one = word_hashes(TEXT.encode())
    assert (word_hashes(text).reshape(-1, len(one)) == one).all()
    assert len(shingle_set(b"a b", 5)) == 1 and len(shingle_set(b" ", 5)) == 0
