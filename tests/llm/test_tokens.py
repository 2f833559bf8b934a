import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelwise.llm import token_alignment
from panelwise.llm.packing import _byte_values


@pytest.fixture(scope="module")
def paths():
    home = os.environ["TOKENIZER_DIR"]
    return os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")


def step_by_step(texts, paths):
    """Groups, links and counts found by walking both token lists side by side."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    value, found, count = _byte_values(), {}, Counter()
    for key, text in texts:
        x, y = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        spell = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        left, right = [bytes(value[c] for c in t) for t in x.tokens], [spell(i) for i in y]
        groups, links, ids = [], [], x.ids
        if text and b"".join(left) == b"".join(right) == (" " + text).encode():
            i = j = at_a = at_b = 0
            group = ([], [])
            while i < len(left) or j < len(right):
                if at_a <= at_b:
                    group[0].append(ids[i])
                    at_a, i = at_a + len(left[i]), i + 1
                else:
                    group[1].append(y[j])
                    at_b, j = at_b + len(right[j]), j + 1
                if group[0] and group[1]:
                    links.append((group[0][-1], group[1][-1]))
                    if at_a == at_b:
                        groups.append(group)
                        group = ([], [])
        found[key] = groups, links
        count.update(links)
    most = {}
    for (_, right), n in count.items():
        most[right] = max(n, most.get(right, 0))
    return {k: (groups, links, sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
            for k, (groups, links) in found.items()}


def spelled(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_pointers_reach_the_last_token_of_a_group():
    # Bytes 0-9 cut at 2, 5, 6, 9 and at 3, 6, 8, 9: both end at 6 and 9.
    last = token_alignment.last_of_group(np.array([2, 5, 6, 9]), np.array([3, 6, 8, 9]))
    assert last.tolist() == [1, 1, 1, 3, 1, 1, 3, 3]
    none = np.array([], int)
    assert token_alignment.last_of_group(none, none).tolist() == []


def test_documents_align_as_step_by_step(spark, sf001, paths):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = step_by_step(docs, paths)
    got = token_alignment.aligned_documents(spark, sf001).collect()
    assert len(got) == len(docs)
    for row in got:
        groups, links, best, total = expected[row["doc_id"]]
        assert (row["n_groups"], row["n_links"], row["n_best"], row["count_sum"]) == (len(groups), len(links), best, total)
        assert row["groups_sha256"] == (hashlib.sha256(spelled(groups).encode()).hexdigest() if groups else "")


def test_odd_texts_and_small_blocks(spark, odd_docs, no_docs, paths):
    # The strings of special tokens, and a character that the pieces spell as a space.
    more = spark.createDataFrame([(20, "a <|endoftext|> b"), (21, "a▁b"), (22, "  two  spaces \x00 <s>")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").distinct().unionByName(more)
    aligned = token_alignment.align(docs, *paths)
    expected = step_by_step(docs.collect(), paths)
    for row in aligned.collect():
        groups, links, _, _ = expected[row["doc_id"]]
        assert row["groups"] == spelled(groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert list(zip(row["link_a"], row["link_b"])) == links
    assert not expected[21][0] and expected[20][0] and expected[22][0]
    counts = token_alignment.link_counts(aligned)
    scored = token_alignment.score_links(aligned, counts, "doc_id", block_pairs=20).collect()
    assert {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in scored} == {k: v[2:] for k, v in expected.items()}
    empty = token_alignment.align(no_docs, *paths)
    assert token_alignment.score_links(empty, token_alignment.link_counts(empty), "doc_id").count() == 0
