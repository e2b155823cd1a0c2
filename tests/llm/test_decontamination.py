"""Leaks of benchmark questions, exact and re-parameterised; all questions are made up for the test."""

from __future__ import annotations

from workpulse.llm.decontamination import contaminated_documents

QUESTION = "A farmer named Alice sells 12 apples and then buys 7 kg of pears from Alice before noon on market day"
FILLER = "nothing in these words has to do with any question at all " * 3


def test_exact_and_changed_copies_are_found(spark):
    changed = QUESTION.replace("Alice", "Bob").replace("12", "3,400").replace("7 kg", "9 miles")
    mixed = QUESTION.replace("from Alice", "from Carol")
    half = " ".join(QUESTION.split()[:9])
    rows = [(1, FILLER + QUESTION + ". " + FILLER), (2, FILLER + changed), (3, FILLER + mixed), (4, FILLER + half), (5, FILLER),
            (6, None), (7, ""), (8, QUESTION + " " + FILLER + changed), (8, QUESTION), (9, "word " * 20000 + QUESTION.upper().lower()),
            (10, "Ab " * 3000)]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(70, QUESTION), (71, "too short"), (72, None), (70, QUESTION)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.reworded) for r in contaminated_documents(documents, benchmark).collect())
    assert got == [(1, 70, False), (2, 70, True), (8, 70, True), (9, 70, False)]
    assert contaminated_documents(documents.limit(0), benchmark).count() == 0
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_unchanged_copies_match_whatever_their_numbers_and_case(spark):
    items = ["Find the mean of 3 5 7 9 11 13 15 17 19 21", "Ask Bob and Carol and Dave, then Erin, whether Bob met Frank in Paris"]
    rows = [(1, FILLER + items[0]), (2, FILLER + items[1]), (3, FILLER + items[1].lower()), (4, FILLER + items[1].upper()),
            (5, FILLER + "Find the mean of 4 6 8"), (6, items[1].replace("whether Bob", "whether BOB"))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.covered, r.reworded) for r in contaminated_documents(documents, benchmark).collect())
    assert got == [(1, 0, 1.0, False), *((i, 1, 1.0, False) for i in (2, 3, 4, 6))]


def test_renamed_questions(spark):
    tom = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples does he have now?"
    long = "A farmer named Alice sells twelve apples at noon and then old Alice counts all her coins on market day"
    added = long.replace("at noon and", "at noon well well and")
    rows = [
        (1, FILLER + tom.replace("Tom", "Sam")), (2, FILLER + tom.replace("Tom", "Sam", 1)), (3, added.replace("Alice", "Bob")),
        (4, added.replace("Alice", "Bob", 1).replace("Alice", "Carol")), (5, "What now?"), (6, "Well, what now?"), (7, FILLER + "what now"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, tom), (1, long), (2, "what now")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.reworded) for r in contaminated_documents(documents, benchmark).collect())
    assert got == [(1, 0, True), (3, 1, True), (5, 2, False)]
