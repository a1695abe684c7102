"""Language identification by held-out accuracy, on sentences made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from vigil.llm import language_id

WORDS = {
    "en": "the and of to with that this house water is was have are from they which there would about people",
    "de": "der und die zu mit dass dieses haus wasser ist war haben sind von sie welche dort würde über leute",
    "fr": "le et de à avec que cette maison eau est était avoir sont depuis ils lequel là serait sur gens",
    "es": "el y de a con que esta casa agua es era haber son desde ellos cual allí sería sobre gente",
}


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(4)
    rows = [(i, " ".join(chance.choices(WORDS[x].split(), k=chance.randrange(4, 30))).capitalize() + ".", x, 0.5) for i in range(800) for x in [chance.choice(list(WORDS))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_accuracy(labelled):
    model = language_id.fit(labelled.where("doc_id % 5 != 0"))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    out = labelled.where("doc_id % 5 = 0").select("lang", language_id.language("text", model).alias("found")).select("lang", "found.*").collect()
    assert len(out) == 160 and sum(r.lang == r.lang_pred for r in out) >= 155
    assert all(0 <= r.score <= 1 for r in out)
    odd = labelled.sparkSession.createDataFrame([(None,), ("",), ("123 -- !",), ("the house " * 30000,), ("\U000e0001 the house of water",)], "text string")
    found = [tuple(r.found) for r in odd.coalesce(1).select(language_id.language("text", model).alias("found")).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and [f[0] for f in found[3:]] == ["en", "en"]


def test_a_filter_does_not_identify_texts_twice(labelled):
    model = language_id.fit(labelled.where("doc_id < 200"))
    found = labelled.select("text", language_id.language("text", model)["lang_pred"].alias("found")).where("found != 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_copies_and_rare_letters(labelled):
    rows = labelled.where("doc_id < 200").select("text", "lang")
    copies = rows.limit(1).crossJoin(labelled.sparkSession.range(5000).select()).select("text", "lang")
    model = language_id.fit(rows.union(copies))
    assert set(model.predict(["the house of the people", "\U00020000\U00020001\U00020002"])[0]) <= {"en", "de", "fr", "es"}


def test_few_languages(labelled):
    one = language_id.fit(labelled.where("lang = 'en'"))
    assert one.predict(["something", ""])[0] == ["en", "und"]
    assert language_id.fit(labelled.limit(0)).predict(["something"])[0] == ["und"]
    three = language_id.fit(labelled.where("lang != 'fr'").union(labelled.limit(9).withColumn("lang", F.lit(None).cast("string"))))
    assert three.predict(["el agua es de la gente", "der hund und das haus"])[0] == ["es", "de"]


def test_texts_to_learn_from_take_little_memory():
    texts = [" ".join(f"word{k * j % 97}" for j in range(60)) for k in range(300)]  # made up for the test
    whole, held = language_id.features(texts), language_id.Sparse(texts).rows
    for row, (places, values) in zip(whole, held, strict=True):
        assert (row[places] == values).all() and (row != 0).sum() == len(places)
    assert sum(places.nbytes + values.nbytes for places, values in held) < whole.nbytes / 5
