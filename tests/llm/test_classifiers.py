"""Trained models: accuracy on documents they have not seen, and defined results for unusual texts."""

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm import language, quality, queries, toxicity
from halfstar.llm.linear import Sample, with_features

ODD_TEXTS = [None, "", " \n", "123 456", "word", "é" * 50_000, "same text", "same text"]


@pytest.fixture(scope="module")
def sf1(sf001):
    return sf001.replace("sf0.001", "sf0.1")


def test_toxicity_of_unseen_documents(spark, sf1):
    documents, labels = (spark.read.parquet(f"{sf1}/{t}.parquet") for t in ("documents", "labels"))
    seen = toxicity.training_sample(documents.where("doc_id % 3 > 0"), labels.select("doc_id", "toxic"))
    scored = toxicity.predict_toxicity(documents.where("doc_id % 3 = 0").select("doc_id", "text", "lang"), toxicity.fit_chain(*seen))
    rows = scored.join(labels.selectExpr("doc_id", "toxic = 1 as label"), "doc_id").toPandas()
    assert (~rows["toxic"][~rows["label"]]).mean() > 0.98
    flagged = rows[rows["label"]]
    insulting = flagged["text"].str.contains(r"(?i)\b(?:idiot|moron|stupid|clown|loser|trash|scum|worthless|pathetic|disgusting)\b")
    assert flagged["toxic"][insulting].mean() > 0.97
    assert flagged["toxic"].mean() > 0.85
    assert rows["p_severe"][rows["label"]].mean() > 20 * rows["p_severe"][~rows["label"]].mean()


def test_marking_word_at_the_end_of_a_long_text_is_learned(spark, documents):
    """Made-up texts of some 300,000 characters each, of which only the last word tells whether they are flagged."""
    rng = np.random.default_rng(5)
    filler = [" ".join(f"w{n}" for n in rng.integers(0, 3000, 50_000)) for _ in range(4)]
    texts = documents([f"{filler[i % 4]} {'zorgle' if i % 3 == 0 else 'mild'}" for i in range(48)])
    labels = spark.range(48).selectExpr("id as doc_id", "int(id % 3 = 0) as toxic")
    chain = toxicity.fit_chain(*toxicity.training_sample(texts, labels))
    found = toxicity.predict_toxicity(documents(["a zorgle of words", "a mild day of words"]), chain).orderBy("doc_id").collect()
    assert found[0]["p_toxic"] > found[1]["p_toxic"] + 0.2


def test_categories_of_the_caller(spark, documents):
    """Made-up labels: threats are always toxic, insults too."""
    kinds = ["you will regret this", "what a fool", "nice weather today"]
    texts = documents([f"{kinds[i % 3]} n{i}" for i in range(90)])
    labels = spark.range(90).selectExpr("id as doc_id", "int(id % 3 = 0) as threat", "int(id % 3 = 1) as insult", "int(id % 3 < 2) as toxic")
    sample, known, categories = toxicity.training_sample(texts, labels)
    assert categories == ["threat", "insult", "toxic"]
    found = toxicity.predict_toxicity(documents(kinds), toxicity.fit_chain(sample, known, categories)).orderBy("doc_id").collect()
    assert [(r["p_threat"] > 0.5, r["p_insult"] > 0.5, r["toxic"]) for r in found] == [(True, False, True), (False, True, True), (False, False, False)]


@pytest.mark.parametrize("labels", ["id < 0", "id < 9"])
def test_toxicity_without_usable_labels_rejects_nothing(spark, documents, tmp_path, labels):
    """Labels are absent, or all null."""
    df = documents(["some words", "other words", None])
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(9).where(labels).selectExpr("id AS doc_id", "CAST(null AS long) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, df, str(tmp_path)).count() == 3
    assert {(r["p_toxic"], r["toxic"]) for r in queries.toxicity_scores(spark, str(tmp_path)).collect()} == {(0.0, False)}


def test_many_rare_words_each_count(documents):
    """Made-up texts: three of 200 marking words, each in few texts, make a text belong to the class."""
    rng = np.random.default_rng(2)
    target = (rng.random(6000) < 0.2).astype(float)
    texts = [" ".join([f"{n}x" for n in rng.integers(0, 2000, 40)] + [f"{n}mark" for n in rng.integers(0, 200, 3)] * int(t)) for t in target]
    rows = with_features(documents(texts), toxicity.word_features).orderBy("doc_id").toArrow()
    sample, train, none = Sample(rows), np.arange(6000) < 4000, np.zeros((6000, 0))
    found = sample.probability(sample.fit(target, train, none), none)[~train] >= 0.5
    assert found[target[~train] == 1].mean() > 0.9
    assert found[target[~train] == 0].mean() < 0.02


def test_quality_follows_labels_it_never_saw(spark, sf1):
    scored = quality.score_quality(spark.read.parquet(f"{sf1}/documents.parquet").select("doc_id", "text"))
    rows = scored.join(spark.read.parquet(f"{sf1}/labels.parquet").withColumnRenamed("quality", "label"), "doc_id").collect()
    assert np.mean([r["good"] for r in rows if r["label"] == 1]) > 0.98
    assert np.mean([not r["good"] for r in rows if r["label"] == 0]) > 0.9


def test_posteriors_trust_a_heuristic_that_is_alone():
    """Made-up votes: each of three faults is found by one heuristic, the third also by the second; all blame a few good texts."""
    rng = np.random.default_rng(4)
    kind = rng.choice(4, 20_000, p=[0.85, 0.05, 0.05, 0.05])
    finds = np.array([[0.004, 0.003, 0.002], [0.9, 0.01, 0.01], [0.01, 0.8, 0.01], [0.01, 0.7, 0.95]])
    found = np.where(rng.random((len(kind), 3)) < finds[kind], 0, 1)
    patterns, which, counts = np.unique(found, axis=0, return_inverse=True, return_counts=True)
    posterior = quality.estimate_posteriors(patterns, counts.astype(float))
    exact = np.bincount(which.ravel(), kind == 0) / counts
    assert np.average(np.abs(posterior - exact), weights=counts) < 0.03
    assert all(posterior[list(map(list, patterns)).index(p)] < 0.5 for p in ([0, 1, 1], [1, 0, 1], [1, 1, 0]))


def test_rare_languages_and_late_passages_are_learned(spark):
    """Made-up texts: one language has 3 of 2000 documents, and begins like the others."""
    rows = [(i, "abc abd " * 30, "common") for i in range(2000)] + [(-i, "abc " * 600 + "xyz zyx " * 6000, "rare") for i in range(1, 4)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), limit=50)
    assert model.languages == ["common", "rare"]
    asked = spark.createDataFrame([(1, "xyz zyx zyx xyz " * 5), (2, "abd abc abd abc " * 5)], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_language(asked, model).orderBy("doc_id").collect()] == ["rare", "common"]


def test_languages_of_held_out_documents(spark, sf01):
    rows = queries.languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id").where(
        "held_out and lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    layer = language.GatedLayer(rng)
    steps, wanted = rng.integers(0, 256, (5, 3)), rng.normal(size=(5, 3, language.HIDDEN)).astype(np.float32)
    trace = []
    layer.run(steps, trace)
    inputs, recurrent = layer.slopes(steps, trace, wanted)
    for weights, slopes, at in ((layer.inputs, inputs, (steps[1, 1], 3)), (layer.inputs, inputs, (steps[0, 2], 11)),
                                (layer.recurrent, recurrent, (2, 20)), (layer.recurrent, recurrent, (1, 9))):
        before, values = weights[at], []
        for change in (0.01, -0.01):
            weights[at] = before + change
            values.append(float((layer.run(steps) * wanted).sum()))
        weights[at] = before
        assert (values[0] - values[1]) / 0.02 == pytest.approx(slopes[at], rel=0.02, abs=2e-3)


def test_unusual_texts_and_empty_tables(spark, documents, sf001):
    df = documents([*ODD_TEXTS, (None, "no id")]).selectExpr("*", "'x' as SCORE", "'y' as toxic", "'z' as good")
    for scored, column, none in (
            (queries.score_toxicity(spark, df, sf001), "p_toxic", 0.0), (quality.score_quality(df), "quality", 0.0),
            (language.predict_language(df, language.train(["abc def", "ñandú"], ["a", "b"], steps=3)), "lang_pred", "und"),
            (language.predict_language(df, None), "lang_pred", "und")):
        found = {str(r["doc_id"]): r[column] for r in scored.collect()}
        assert len(found) == len(ODD_TEXTS) + 1
        assert found["0"] == found["1"] == found["2"] == none
        assert found["6"] == found["7"]
    assert quality.score_quality(documents([])).count() == 0
    assert language.fit_language_model(documents([]).selectExpr("*", "'a' as lang")) is None
