"""Archives, benchmark passages, packed sequences and shards."""

import os

import numpy as np
from tokenizers import Tokenizer

from panelwise.llm import decontamination, packing, sharding, warc
from tests.llm.conftest import TEXT


def test_archives_give_back_every_payload(spark, scratch):
    pages = [(i, f"https://example.org/{i} x", f"<p>{i % 7}</p>" * 30) for i in range(60)]
    pages += [(60, None, None), (61, "u", ""), (62, "u", "short"), (63, "u", "short"), (64, "u", "ü" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.with_revisits(table), os.path.join(scratch, "warc"), archive_bytes=500)
    got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(archives).collect()}
    assert len(got) == 65
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i]["payload_bytes"] == len(data)
        if 7 <= i < 60:
            assert got[i]["record_type"] == "revisit" and got[i]["refers_to"] == f"urn:page:{i % 7}"
        else:
            assert got[i]["record_type"] == "response" and got[i]["payload"] == data
    assert warc.read_archives(warc.write_archives(warc.with_revisits(table.limit(0)), os.path.join(scratch, "none"))).count() == 0


def test_benchmark_passages_match_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(rng.choice(["a", "b", "c"], n))
    items = [(i, text(n)) for i, n in enumerate([9, 9, 3, 4, 12])] + [(5, None), (6, "!"), (7, "C c b")]
    docs = [(i, text(60)) for i in range(40)] + [(40, None), (41, "a-B,c")]
    passages = {}
    for i, t in items:
        w = (t or "").lower().replace("!", "").split()
        for j in range(max(0, len(w) - 5)) if len(w) > 5 else range(bool(w)):
            passages.setdefault(tuple(w[j:j + 6]), set()).add(str(i))
    want = {}
    for i, t in docs:
        w = (t or "").lower().replace("-", " ").replace(",", " ").split()
        hit, found = set(), set()
        for p, its in passages.items():
            for j in range(len(w) - len(p) + 1):
                if tuple(w[j:j + len(p)]) == p:
                    hit.update(range(j, j + len(p)))
                    found |= its
        want[i] = (len(w), len(hit), sorted(found))
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    for size in (1 << 20, 20):  # in one block and in several
        got = decontamination.find_benchmark(*tables, window=6, block_bytes=size).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want
    assert decontamination.drop_contaminated(odd_docs, tables[1]).columns == odd_docs.columns
    assert decontamination.find_benchmark(no_docs, tables[1]).count() == 0
    assert decontamination.find_benchmark(odd_docs, tables[1].limit(0)).where("n_hit > 0").count() == 0


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, f"so it goes: {TEXT} and on")], "doc_id long, text string")
    items = spark.createDataFrame([("q", f"Say {TEXT}!")], "item_id string, text string")
    match, = decontamination.find_benchmark(docs, items).first()["matches"]
    assert (match["item_id"], match["start"], match["length"]) == ("q", 3, 17)


def test_pieces_give_back_the_tokenizers_ids(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pieces(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    whole = Tokenizer.from_file(path)
    encode = packing.Encoder(path, remember=50)
    spaces = " ".join(f"a{chr(c)}{chr(c)}b" for c in [*range(9, 33), 133, 160, 0x2003, 0x3000, 0x200B])
    for text in (TEXT, "  two  \n\n x's 12!? ", "<|endoftext|> é 漢字 🙂", spaces, ""):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    got = packing.pack(odd_docs, path, longest=64).collect()
    assert len({r["sequence_id"] for r in got}) == len(got)
    by_doc = {}
    for r in sorted(got, key=lambda r: r["start"]):
        by_doc.setdefault(r["doc_id"], []).append(r)
    for r in odd_docs.where("doc_id != 10").collect():
        ids = whole.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(p["tokens"]) for p in by_doc[r["doc_id"]]) == np.array(ids, "<u4").tobytes()
    assert packing.pack(no_docs, path).count() == 0


def test_shards_are_even_and_keep_links(spark, odd_docs, no_docs):
    docs = spark.range(1000).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "doc_id % 2 AS shard_hint")
    links = spark.range(400).selectExpr("id AS item", "CASE WHEN id < 200 THEN id DIV 4 ELSE 1000 + id % 2 END AS hub")
    got = sharding.balanced_shards(docs, links, 7).toPandas()
    sizes = got.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert set(sizes["count"]) == {142, 143} and (sizes["max"] + 1 == sizes["count"]).all()
    assert (sizes["nunique"] == sizes["count"]).all() and sorted(got["doc_id"]) == list(range(1000))
    small = got[got["doc_id"] < 200]
    assert (small.groupby(small["doc_id"] // 4)["shard"].nunique() == 1).mean() > 0.9
    odd = sharding.balanced_shards(odd_docs, links, 5).toPandas()
    assert sorted(odd.groupby("shard").size()) == [2, 2, 2, 3, 3]
    assert sharding.balanced_shards(no_docs, links.limit(0), 5).count() == 0


def test_large_groups_stay_whole_while_a_shard_has_room(spark):
    # Four shards of 100 places: six groups that only fit if each goes where there is room for all of it.
    sizes = [100, 60, 60, 50, 50, 40]
    links = spark.createDataFrame([(100 * g + i, g) for g, n in enumerate(sizes) for i in range(n)], "item long, hub long")
    docs = links.selectExpr("item AS doc_id").union(spark.range(10_000, 10_040))
    got = sharding.balanced_shards(docs, links, 4).toPandas()
    assert set(got.groupby("shard").size()) == {100}
    linked = got[got["doc_id"] < 10_000]
    assert set(linked.groupby(linked["doc_id"] // 100)["shard"].nunique()) == {1}
    # A group larger than a shard fills whole shards before it is cut.
    links = spark.range(250).selectExpr("id AS item", "0 AS hub")
    got = sharding.balanced_shards(spark.range(400).selectExpr("id AS doc_id"), links, 4).toPandas()
    assert sorted(got[got["doc_id"] < 250].groupby("shard").size()) == [50, 100, 100]


def test_crowded_bundles_of_small_groups_are_cut_between_groups():
    group = lambda unit, n, alone: {"unit": unit, "n": n, "shard": 0, "alone": alone}
    groups = [group(1, 5, False), group(2, 8, True), group(3, 12, True)]
    assert sharding._places(groups, [10, 9], False) == [(3, 0, 10, 0, True), (2, 0, 8, 1, False), (3, 10, 11, 1, True)]
    assert sharding._places([group(1, 5, False)], [4, 9], False) == []
    assert sharding._places([group(1, 5, False)], [4, 9], True) == [(1, 0, 5, 1, False)]
