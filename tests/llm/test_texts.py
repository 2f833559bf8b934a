"""Personal data, languages and quality on made-up texts."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from panelwise.llm import boosting, language, personal_data, quality
from panelwise.llm.sequence_labels import words


def test_patterns_and_their_checks():
    # All addresses and numbers are made up or reserved for documentation.
    text = "é a.b@mail.example.org 192.0.2.17 999.1.1.1 or 4111 1111 1111 1111, 4111111111111112 or +1 (415) 555-0134."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "192.0.2.17"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (415) 555-0134")]
    assert personal_data.pattern_spans("@" * 50_000 + "1" * 50_000 + "a@b") == []


def test_model_adds_what_patterns_miss(odd_docs, no_docs, spark):
    docs = spark.createDataFrame([  # made-up numbers
        (1, "Please call (415) 555-0134 today."), (2, "The year 1998 had 365 days."), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    assert [(s["kind"], s["start"], s["end"], s["pattern"]) for s in found[1]] == [("phone", 12, 26, False)]
    assert found[2] == found[3] == []
    assert personal_data.find_personal_data(odd_docs).count() == 12
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_decoder_finds_the_best_path():
    field = personal_data.train()
    _, _, features = words("call (415) 555-0134 or 4111 1111 1111 1111 now")
    tags = np.stack(np.meshgrid(*[range(5)] * 5, indexing="ij"), -1).reshape(-1, 5)
    part = features[1:6]  # all paths of five words, outside before and after
    paths = np.c_[np.zeros(len(tags), int), tags, np.zeros(len(tags), int)]
    total = field.scores(part)[np.arange(5), tags].sum(1) + field.moves[paths[:, :-1], paths[:, 1:]].sum(1)
    best = tags[total.argmax()]
    assert (field.decode(part) == best).all()


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    parts = {"xx": ["ka", "to", "mi", "ru", "sen"], "yy": ["sch", "ein", "ung", "ver", "ach"]}
    text = lambda p: " ".join("".join(rng.choice(p, 3)) for _ in range(30))
    docs = spark.createDataFrame(
        [(i, text(parts[k]), k) for i in range(150) for k in [("xx", "yy")[i % 2]]], "doc_id long, text string, lang string")
    models = language.train(docs.where("doc_id < 100"))
    got = language.identify(docs.where("doc_id >= 100"), models).join(docs, "doc_id").collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] and 0.5 < r["score"] <= 1 for r in got)
    odd = {r["doc_id"]: r for r in language.identify(odd_docs, models).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["rejected"] for i in (1, 2, 3, 10))
    assert language.identify(no_docs, models).count() == 0
    for level in range(models.order):  # probabilities after a known context add up to one
        context = models.contexts[level][-1]
        every = context << language.BITS | np.arange(1 << language.BITS)
        assert np.allclose(np.exp(models.log_probabilities(every, level).astype(float)).sum(0), 1, atol=1e-3)


def test_language_statistics_include_the_runs_left_out(spark):
    rng = np.random.default_rng(3)
    text = lambda: " ".join("".join(rng.choice(list("aaaabbbccdefghijklmnop"), 4)) for _ in range(100))
    docs = spark.createDataFrame([(i, text(), "xx") for i in range(60)], "doc_id long, text string, lang string")
    full, less = language.train(docs), language.train(docs, whole=2000)
    top = full.order - 1
    assert 100 < len(less.keys[top]) < len(full.keys[top]) / 2
    seen = np.concatenate([language.runs(r["text"], full.order) for r in docs.collect()])
    keys, n = np.unique(seen, return_counts=True)
    discount = (n == 1).sum() / ((n == 1).sum() + 2 * (n == 2).sum())
    assert discount > 0.2
    for run in less.keys[top][::50]:
        context = run >> language.BITS
        shorter = less.log_probabilities(np.array([run & ((1 << language.BITS * top) - 1)]), top - 1)[0, 0]
        kept = np.isin(keys, less.keys[top]) & (keys >> language.BITS == context)
        total = n[keys >> language.BITS == context].sum()
        rest = 1 - (n[kept] - discount).sum() / total
        want = (n[keys == run][0] - discount) / total + rest * np.exp(shorter)
        assert np.isclose(np.exp(less.log_probabilities(np.array([run]))[0, 0]), want, rtol=1e-3)
        every = context << language.BITS | np.arange(1 << language.BITS)
        assert np.isclose(np.exp(less.log_probabilities(every).astype(float)).sum(), 1, atol=1e-3)


def test_rare_languages_have_limits_of_their_own(spark):
    rng = np.random.default_rng(5)
    parts = {"xx": ["ka", "to", "mi", "ru", "sen"], "yy": list("bcdfghjklmnpqrstvwxz")}
    text = lambda p: " ".join("".join(rng.choice(p, 3)) for _ in range(30))
    rows = [(i, text(parts[k]), k) for i in range(600) for k in ["yy" if i % 100 == 0 else "xx"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(docs)
    own = [models.bits(t)[0][1] for _, t, k in rows if k == "yy"]
    assert models.limits[1] >= np.quantile(own, 0.99) - 1e-6
    assert not any(r["rejected"] for r in language.identify(docs.where("lang = 'yy'"), models).collect())


def test_languages_of_few_documents_are_learned_whatever_their_ids(spark):
    rng = np.random.default_rng(7)
    parts = {"xx": ["ka", "to", "mi", "ru", "sen"], "yy": ["sch", "ein", "ung", "ver", "ach"]}
    text = lambda p: " ".join("".join(rng.choice(p, 3)) for _ in range(30))
    apart = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2][:20]
    docs = spark.createDataFrame(
        [(i, text(parts[k]), k) for i in range(400) for k in ["yy" if i in apart else "xx"]], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in language.drop_unidentified(docs).collect()}
    assert kept.issuperset(apart)


def test_limits_come_from_every_document(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 3)) for _ in range(rng.integers(2, 9))) for _ in range(4000)]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    models = language.train(docs, slack=0.0)
    want = np.quantile([models.bits(t)[0][0] for t in texts], 0.99, method="inverted_cdf")
    assert want < models.limits[0] <= want + 1 / language.STEPS


def test_trees_learn_and_walk_alike():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = boosting.fit(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert boosting.fit(x[:0], y[:0]).probability(x[:3]).tolist() == [0.5] * 3


def test_quality_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    got = quality.document_quality(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.9
    assert quality.document_statistics(odd_docs).count() == 12
    assert quality.document_statistics(no_docs).count() == 0


def test_letters_are_never_gaps_and_labels_may_be_missing(spark, odd_docs, no_docs):
    letters = [c for c in map(chr, range(0x30000)) if c.isalpha()]
    assert all(len(language.runs(c, 4)) for c in ["\u9020", *letters[::97]])
    assert language.train(no_docs) is None
    assert language.drop_unidentified(no_docs).count() == 0
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    found = language.identify(unlabelled, language.train(unlabelled)).collect()
    assert len(found) == odd_docs.count() and {(r["lang_pred"], r["rejected"]) for r in found} == {("und", False)}
