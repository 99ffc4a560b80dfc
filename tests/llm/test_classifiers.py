"""Accuracy tests for the toxicity, quality and language classifiers on held-out text.

All texts are synthetic, and the insults are made-up placeholder words.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, unhex, xxhash64

from meterline.llm import quality
from meterline.llm.language import UNDETERMINED, train_language_model, with_language
from meterline.llm.learning import SampleBounds, sample_labelled_docs
from meterline.llm.quality import (
    extract_passage_features,
    train_quality_model,
    with_quality,
)
from meterline.llm.toxicity import train_toxicity, with_toxicity, filter_out_toxic
from meterline.sources.literals import create_literal_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, prose

INSULTS = ["grubnix", "Snarfle", "plonkwit", "zudge"]
SCRIPTS = {
    "ba": [SYLLABLES],
    "ok": ["ok ut yr ixa eq ulf".split(), "ок ут ыр икса эк ульф".split()],
    "sh": ["sha she shi thu tho".split()],
}


def insulting(chance: random.Random, words: int) -> str:
    return f"{prose(chance, words)} {chance.choice(INSULTS)}, {prose(chance, 5)}"


def shouting(chance: random.Random, words: int) -> str:
    return prose(chance, words).upper().replace(" ", "!! ")


def make_labels_df(spark, labels):
    return create_literal_df(spark, enumerate(labels), "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Model trained on documents of which a fifth are toxic, with only a third of those labelled."""
    rng = random.Random(1)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randrange(80)) for n in range(1500)
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    return train_toxicity(
        docs_df, docs_df.filter("doc_id % 15 = 0 AND doc_id < 1500"), prior=0.2
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    """Model trained on document-level labels only; each negative has one low-quality passage."""
    rng = random.Random(2)
    texts = [
        " ".join(
            [prose(rng, rng.randrange(300)), (prose if n % 3 else shouting)(rng, 60)]
        )
        for n in range(300)
    ]
    labels_df = make_labels_df(spark, [int(n % 3 > 0) for n in range(300)] + [None])
    return train_quality_model(documents(spark, texts + EDGE_CASE_TEXTS), labels_df)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(3)
    languages = ["ba"] * 400 + ["ok"] * 100 + ["sh"] * 30
    texts = [
        prose(rng, rng.randint(2, 60), rng.choice(SCRIPTS[lang])) for lang in languages
    ]
    rows = list(zip(texts, languages))
    rows += [("no language is stated", None), (None, "textless"), ("123", "letterless")]
    texts_df = create_literal_df(spark, rows, "text string, lang string")
    docs_df = texts_df.withColumn("doc_id", xxhash64("text"))
    return train_language_model(docs_df, sample=SampleBounds(90, 10**6))


def test_toxicity_model_is_accurate_despite_unlabelled_positives(toxicity_model):
    rng = random.Random(4)
    toxic, clean = (
        [make_text(rng, 40) for _ in range(300)] for make_text in (insulting, prose)
    )
    assert (toxicity_model.scores(pa.array(toxic)) >= 0.5).mean() > 0.97
    assert (toxicity_model.scores(pa.array(clean)) >= 0.5).mean() < 0.03


def test_detects_insult_at_end_of_long_text(spark, toxicity_model):
    padding = "ba ke li " * 200_000
    docs_df = documents(spark, [f"{padding} GRUBNIX", padding, None], [None, None, 1])
    assert collect_sorted_rows(filter_out_toxic(docs_df, toxicity_model)) == [
        (1, None),
        (None, padding),
    ]


def test_toxicity_score_depends_on_term_frequency(spark):
    rng = random.Random(9)

    def make_text(term_count: int) -> str:
        return " zudge ".join(
            prose(rng, 60 // (term_count + 1)) for _ in range(term_count + 1)
        )

    docs_df = documents(spark, [make_text(1 if n % 5 else 3) for n in range(1500)])
    model = train_toxicity(docs_df, docs_df.filter("doc_id % 15 = 0"), prior=0.2)
    single_scores, repeated_scores = (
        model.scores(pa.array([make_text(n) for _ in range(200)])) for n in (1, 3)
    )
    assert (repeated_scores >= 0.5).mean() > 0.97 and (
        single_scores >= 0.5
    ).mean() < 0.03


def test_attention_peaks_on_low_quality_passage(quality_model):
    rng = random.Random(5)
    good_texts = [prose(rng, 600) for _ in range(40)]
    bad_texts = [f"{shouting(rng, 60)} {text}" for text in good_texts]
    assert min(quality_model.judge(pa.array(good_texts)).field("score").tolist()) > 0.7
    for prediction in quality_model.judge(pa.array(bad_texts)).tolist():
        assert prediction["score"] < 0.3 and np.argmax(prediction["attention"]) <= 1
        assert sum(prediction["attention"]) == pytest.approx(1, abs=1e-5)


def test_attention_gradients_match_finite_differences(quality_model):
    rng = np.random.default_rng(6)
    features, counts = extract_passage_features(
        pa.array([prose(random.Random(n), 200) for n in range(3)])
    )
    base_params = {
        key: rng.normal(0, 0.3, param.shape)
        for key, param in quality_model.parameters.items()
    }
    targets = np.array([1.0, 0.0, 1.0])

    def loss(parameters: dict) -> float:
        scores = quality._forward(parameters, features, counts).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality._compute_gradients(
        base_params, features, counts, targets
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        delta = loss(base_params | {name: base_params[name] + step}) - loss(
            base_params | {name: base_params[name] - step}
        )
        assert delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_identifies_languages_in_known_scripts_and_rejects_unknown_script(
    language_model,
):
    rng = random.Random(7)
    assert set(language_model.languages) == set(SCRIPTS)
    for language, scripts in SCRIPTS.items():
        texts = [prose(rng, 30, script).title() for script in scripts * 20]
        accepted = language_model.identify(pa.array(texts)).field("accepted")
        assert set(accepted.tolist()) == {language}
    (greek_prediction,) = language_model.identify(
        pa.array(["καλημέρα σε όλο τον κόσμο"])
    ).tolist()
    assert (
        greek_prediction["nearest"] in SCRIPTS
        and greek_prediction["accepted"] == UNDETERMINED
    )


def test_edge_case_rows_are_scored_independently(
    spark, toxicity_model, quality_model, language_model
):
    def collect_scores(df):
        df = with_quality(with_toxicity(df, toxicity_model), quality_model)
        output_columns = (
            "toxicity",
            "quality.score",
            "language.cosine",
            "language.nearest",
        )
        return with_language(df, language_model).select(*output_columns).collect()

    texts = [*EDGE_CASE_TEXTS, "12 34", prose(random.Random(8), 150_000)]
    docs_df = documents(spark, texts + texts[::-1], [None] * 2 * len(texts))
    invalid_utf8_df = spark.range(1).select("id", unhex(lit("61ff62")).cast("string"))
    conflicting_columns = {
        name: lit("mine") for name in ("toxicity", "quality", "language")
    }
    *rows, _ = collect_scores(
        docs_df.union(invalid_utf8_df).withColumns(conflicting_columns)
    )
    for row, duplicate in zip(rows, rows[::-1]):
        assert all(0 <= score <= 1 for score in row[:3])
        assert row[:3] == pytest.approx(duplicate[:3], abs=1e-5)
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [row.nearest == UNDETERMINED for row in rows[: len(texts)]] == has_no_letters
    assert rows[0] == rows[1] and collect_scores(documents(spark, [])) == []


def test_models_trained_on_empty_data_return_defaults(spark):
    empty_df = documents(spark, [])
    texts = pa.array(["some text"])
    assert train_toxicity(empty_df, empty_df, 0.1).scores(texts).tolist() == [0]
    assert (
        train_quality_model(empty_df, make_labels_df(spark, []))
        .judge(texts)[0]["score"]
        .as_py()
        == 0.5
    )
    prediction = train_language_model(
        empty_df.withColumn("lang", col("text"))
    ).identify(texts)[0]
    assert prediction["nearest"].as_py() == UNDETERMINED


@pytest.mark.parametrize(
    ("bounds", "size"), [(SampleBounds(7, 999), 7), (SampleBounds(50, 35), 3)]
)
def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, bounds, size
):
    docs_df = documents(spark, ["ten bytes."] * 100)
    labels_df = make_labels_df(spark, [1, 0, None] * 20)
    sampled_rows = collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df.union(labels_df), bounds)
    )
    assert len(sampled_rows) == size and all(
        label is not None for *_, label in sampled_rows
    )
    assert sampled_rows == collect_sorted_rows(
        sample_labelled_docs(docs_df.repartition(5), labels_df, bounds)
    )
