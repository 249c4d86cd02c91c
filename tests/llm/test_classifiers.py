"""Test the toxicity and quality classifiers on held-out documents. Insults and groups are fictional."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.llm import queries, tasks
from playtally.llm.quality import drop_low_quality, grade_quality, train_quality
from playtally.llm.terms import compute_term_frequencies, word_terms
from playtally.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import (
    create_docs_df,
    check_and_select_docs,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def create_labels_df(spark, label_col, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


@pytest.fixture(scope="module")
def remarks():
    """Generate labeled texts that are toxic only for specific pairs of insult and group."""
    rng, texts, labels = random.Random(1), [], []
    for _ in range(2000):
        insult = rng.choice(["grub", "snik", ""])
        group = rng.choice(["elves", "gnomes", ""])
        texts.append(
            f"{generate_text(rng, 12)} {insult}, {generate_text(rng, 12)} {group.title()}!"
        )
        labels.append(int((insult, group) in {("grub", "elves"), ("snik", "gnomes")}))
    return texts, labels


@pytest.fixture(scope="module")
def remark_tables(spark, remarks):
    texts, labels = remarks
    return create_docs_df(spark, list(enumerate(texts))), create_labels_df(
        spark, "toxic", enumerate(labels[:1500])
    )


@pytest.fixture(scope="module")
def toxicity(remark_tables):
    return train_toxicity(*remark_tables)


def test_latent_factors_learn_interactions_that_linear_model_cannot(
    remarks, remark_tables, toxicity
):
    def compute_accuracy(model):
        return np.mean(
            (model.score(encode_texts(remarks[0][1500:])) >= 0.7) == remarks[1][1500:]
        )

    assert compute_accuracy(toxicity) == 1
    assert compute_accuracy(train_toxicity(*remark_tables, rank=0)) < 0.9


def test_detects_toxicity_at_end_of_long_text(spark, toxicity):
    clean_text = generate_text(random.Random(2), 1000) * 1000
    docs = create_docs_df(spark, [(1, clean_text), (2, f"Elves {clean_text} GRUB")])
    assert_rows_equal(score_toxicity(docs, toxicity).drop("score"), [(1, 0), (2, 1)])


def test_edge_case_rows_are_scored_and_retained(spark, toxicity):
    docs = create_docs_df(spark, [*make_edge_case_rows(), (None, "snik gnomes")])
    scores = collect_rows(score_toxicity(docs, toxicity))
    assert len(scores) == len(make_edge_case_rows()) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )
    assert_rows_equal(
        check_and_select_docs(drop_toxic(docs, toxicity)), make_edge_case_rows()
    )


def test_term_frequencies_are_independent_of_slice_size(monkeypatch):
    texts = encode_texts([generate_text(random.Random(3), 2000)])
    unsliced = compute_term_frequencies(texts, word_terms)
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    sliced = compute_term_frequencies(texts, word_terms)
    assert np.array_equal(unsliced.columns, sliced.columns)
    assert np.allclose(unsliced.values, sliced.values)


@pytest.fixture(scope="module")
def essays():
    """Generate texts graded 1 to 5, where higher grades have fewer corrupted words."""
    rng, texts, grades = random.Random(4), [], []
    for _ in range(1200):
        grades.append(rng.randint(1, 5))
        num_corrupted = 6 * (5 - grades[-1]) ** 2
        words = generate_text(rng, 100).split()
        texts.append(
            " ".join(
                [f"{word.upper()}##" for word in words[:num_corrupted]]
                + words[num_corrupted:]
            )
        )
    return texts, grades


@pytest.fixture(scope="module")
def quality(spark, essays):
    labels = create_labels_df(spark, "quality", enumerate(essays[1][:900]))
    return train_quality(
        create_docs_df(spark, list(enumerate(essays[0]))), labels, max_examples=600
    )


def test_predicts_grades_of_held_out_essays(spark, essays, quality):
    texts, grades = essays
    assert quality.grades.tolist() == [1, 2, 3, 4, 5]
    assert (np.diff(quality.thresholds) > 0).all()
    held_out = create_docs_df(spark, list(enumerate(texts))[900:])
    predictions = collect_rows(grade_quality(held_out, quality, min_grade=4))
    assert (
        np.mean(
            [abs(predicted - grades[doc_id]) for doc_id, predicted, _, _ in predictions]
        )
        < 0.1
    )
    assert all(
        is_kept == (grades[doc_id] >= 4) for doc_id, _, _, is_kept in predictions
    )


def test_tail_probabilities_are_monotonic(quality):
    tail_probs = quality.tail_probabilities(
        encode_texts(text for _, text in make_edge_case_rows())
    )
    assert (tail_probs[:, 0] == 1).all() and (tail_probs[:, -1] == 0).all()
    assert (np.diff(tail_probs) <= 0).all()


def test_quality_filter_matches_tail_probabilities(spark, quality):
    rows = [*make_edge_case_rows(), (99, "KA## LO## MI##")]
    tail_probs = quality.tail_probabilities(encode_texts(text for _, text in rows))[
        :, 2
    ]
    assert tail_probs[-1] < 0.5
    expected = [row for row, prob in zip(rows, tail_probs) if prob >= 0.5]
    assert_rows_equal(
        check_and_select_docs(drop_low_quality(create_docs_df(spark, rows), quality)),
        expected,
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_models_without_training_examples_retain_all_rows(spark, rows):
    docs = create_docs_df(spark, rows)
    invalid_labels = [(None, 1), (1, None), (12345, 1)]
    toxicity_model = train_toxicity(
        docs, create_labels_df(spark, "toxic", invalid_labels)
    )
    assert_rows_equal(
        score_toxicity(docs, toxicity_model), [(doc_id, 0.5, 0) for doc_id, _ in rows]
    )
    quality_model = train_quality(
        docs, create_labels_df(spark, "quality", invalid_labels)
    )
    assert_rows_equal(
        grade_quality(docs, quality_model),
        [(doc_id, 0.0, 1.0, True) for doc_id, _ in rows],
    )


def test_training_handles_edge_case_rows_and_single_class_labels(spark):
    rows = make_edge_case_rows()
    docs = create_docs_df(spark, rows)
    zero_labels = [(doc_id, 0) for doc_id, _ in rows]
    toxicity_model = train_toxicity(docs, create_labels_df(spark, "toxic", zero_labels))
    assert toxicity_model.score([b"", b"anything"]).max() < 0.1
    quality_model = train_quality(
        docs, create_labels_df(spark, "quality", [*zero_labels, (-3, 2)])
    )
    assert quality_model.grades.tolist() == [0, 2]


@pytest.mark.parametrize(
    ("query", "label", "verdict"),
    [
        (queries.toxicity_scores, "toxic", "predicted"),
        (queries.quality_grades, "quality", "kept"),
    ],
)
def test_sample_labels_are_predicted_without_a_shuffle(
    spark, data_root, query, label, verdict
):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", label))
    result = query(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = collect_rows(result.select("doc_id", "held_out", col(verdict).cast("int")))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _ in rows
    )
    for value in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, predicted in rows
            if held_out and true_labels.get(doc_id) == value
        ]
        assert predictions.count(value) > 0.85 * len(predictions)
