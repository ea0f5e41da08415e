"""The ordinal grader on made-up reviews: held-out accuracy, odd rows and no labels at all."""

import random

from kessan.llm.quality import fit_grader, grade_documents, label_grades, select_quality


def made_up_text(rng, grade):
    """Invented prose; the insults and the shouting are made up for this test."""
    words = [rng.choice(["river", "market", "garden", "paper", "winter", "engine", "letter"]) + rng.choice("aeiou")
             for _ in range(rng.randint(8, 60))]
    if grade == 1:
        for _ in range(2):
            words[rng.randrange(len(words))] = rng.choice(["dunce", "fool"])
    return "!! ".join(words).upper() if grade == 0 else " ".join(words) + "."


def test_held_out_documents_are_graded_right(spark):
    rng = random.Random(5)
    grades = [rng.choice([0, 1, 2, 2]) for _ in range(1200)]
    docs = [(i, made_up_text(rng, g), "mine") for i, g in enumerate(grades)]
    labels = [(i, int(g > 0), int(g == 1)) for i, g in enumerate(grades) if i % 2] + [(None, 1, 0), (1, None, None), (9999, 1, 0)]
    frame = spark.createDataFrame([*docs, (5000, None, None), (5001, "", ""), (5001, "", ""), (5002, "garden " * 30_000, "")],
                                  "doc_id long, text string, top_probability string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    model = fit_grader(frame, label_grades(marks))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    rows = {r.doc_id: r for r in grade_documents(frame, model).collect()}
    assert len(rows) == 1203 and rows[5000].expected_grade == rows[5001].expected_grade
    held = [i for i in range(1200) if not i % 2]
    assert sum(round(rows[i].expected_grade) == grades[i] for i in held) > 0.97 * len(held)
    kept = {r.doc_id for r in select_quality(frame, marks).collect()}
    assert sum((i in kept) == (grades[i] == 2) for i in held) > 0.97 * len(held)


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "a river"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert select_quality(docs, none).count() == 2
    assert select_quality(docs.limit(0), none).count() == 0
