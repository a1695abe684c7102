"""Benchmark templates in documents, on questions made up for the test."""

from vigil.llm import templates

QUESTION = "A train leaves the station at noon and travels with Maria for 120 km until it meets another train that carries Peter, who paid 35 dollars for the trip. How far did Maria go?"
OTHER = "Every evening the old gardener walks along the river and counts the boats that pass under the bridge before dinner."


def changed(**values):
    text = QUESTION
    for old, new in values.items():
        text = text.replace(old.strip("_"), new)
    return text


def found(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id for r in templates.leaks(docs, spark.createDataFrame([(1, item)], "id long, text string")).collect()}


def test_names_at_sentence_starts(spark):
    item = "Ken has 12 apples in a small basket. Lisa has 8 apples more than Ken does. Maria has twice as many apples as Lisa. How many apples does Maria have?"
    other = item.replace("Ken", "Tom").replace("Lisa", "Anna").replace("Maria", "Paula")
    assert found(spark, item, other, other.replace("Tom does", "Paula does")) == {0}


def test_numbers_can_part_and_coincide(spark):
    item = "The old farmer keeps 2 dogs and 2 cats in a barn for 3 days and then walks 1 day to sell 8 of them at the market."
    parted = item.replace("2 dogs and 2 cats", "3 dogs and 4 cats").replace("3 days", "1 day")
    assert found(spark, item, parted, item.replace("3 days", "8 days").replace("2 ", "8 ")) == {0, 1}


def test_leaks(spark):
    noise = "some words that nobody asked about come first . " * 3
    docs = {
        1: noise + QUESTION + " and more words follow here",
        2: noise + changed(Maria="Anna", Peter="Paul", _120="75", km="miles") + noise,
        3: noise + QUESTION.replace("Maria for", "Anna for").replace("did Maria", "did Carla"),  # one name became two
        4: noise * 50,
        5: None,
        6: "",
        7: " ".join(OTHER.split()[:9]),
        8: OTHER.upper() * 2 + "\n" + noise,
    }
    rows = [(i, t, "x", "x") for i, t in docs.items()] + [(1, docs[1], "x", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string, hash string")
    items = spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, None), (4, "too short"), (5, "12 13 14 15 16 17 18 19 20 21")], "item_id long, text string")
    out = {(r.id, r.item_id): r for r in templates.leaks(table, items).collect()}
    assert set(out) == {(1, 1), (2, 1), (8, 2)}
    assert not out[1, 1].changed and out[2, 1].changed and out[1, 1].share > 0.9
    assert templates.leaks(table.limit(0), items).count() == 0 == templates.leaks(table, items.limit(0)).count()


def test_short_items_as_they_are(spark):
    texts = ["Before. What is 7 times 8? 56", "what is 7 times 8", "He asked what is 7 times 8?", "What is 7 times 9?", "x\n12 13 14 15 16 17 18 19 20 21\ny", "12 13 14 15 16 17 18 19 20 22", "A line. Yes. Two dogs!\nNo"]
    assert found(spark, "What is 7 times 8?", *texts) == {0, 1}
    assert found(spark, "12 13 14 15 16 17 18 19 20 21", *texts) == {4}
    assert found(spark, "Yes. Two dogs", *texts) == {6} and found(spark, " ?! ", *texts) == set()
    many = [(k, f"What is {k}?") for k in range(400)]
    out = templates.leaks(spark.createDataFrame(many, "id long, text string"), spark.createDataFrame(many, "id long, text string")).collect()
    assert {(r.id, r.item_id, r.share, r.changed) for r in out} == {(k, k, 1.0, False) for k in range(400)}
