import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, regexp_replace, when

from indexloom import Readings
from indexloom.operators.classifier import TextClassifier
from indexloom.operators.polyphones import choose_readings, learn_votes
from indexloom.queries.learning import learn_missing_category, learn_readings_in_context
from tests.comparing import connect
from tests.helpers import collect_sorted, table


def test_category_holdout_accuracy_beats_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    predictions = learn_missing_category(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in predictions if row.held_out]
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert report.accuracy == pytest.approx(
        sum(row.predicted == row.category for row in held_out) / len(held_out)
    )
    assert report.accuracy > report.commonest_accuracy + 0.15
    assert all(
        row.predicted is not None and row.held_out == (row.category is not None)
        for row in predictions
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    relabelled = regexp_replace(
        "source_json", '"category":"[^"]*"', '"category":"other"'
    )
    documents = spark.read.parquet(f"{sample_dir}/index_docs.parquet")
    source_json = when(col("version_ms") % 5 == 0, relabelled).otherwise(
        col("source_json")
    )
    documents.withColumn("source_json", source_json).repartition(3).write.parquet(
        str(tmp_path / "index_docs.parquet")
    )
    before = collect_sorted(
        learn_missing_category(spark, sample_dir), "doc_id", "predicted"
    )
    after = collect_sorted(
        learn_missing_category(spark, str(tmp_path)), "doc_id", "predicted"
    )
    assert before == after


@pytest.mark.usefixtures("either_plan")
def test_unknown_and_empty_texts_fall_back_to_majority_class(spark):
    labelled = [("fruit", ["plum"])] * 30 + [("", ["saw"])] * 20 + [("mute", [])]
    unlabelled = [("1", ["saw", "new"]), ("2", ["new"]), ("3", []), ("4", None)]
    examples = table(spark, "label string, terms array<string>", labelled)
    documents = table(spark, "doc_id string, terms array<string>", unlabelled)

    def train_and_predict(train_df):
        model = TextClassifier.train(train_df, col("terms"), col("label"))
        return [
            label
            for _, label in collect_sorted(
                model.predict(documents, col("terms")), "doc_id", "predicted"
            )
        ]

    assert train_and_predict(examples) == ["", "fruit", "fruit", "fruit"]
    assert train_and_predict(examples.limit(0)) == [None] * 4


@pytest.mark.usefixtures("either_plan")
def test_readings_learned_from_searches_generalize_to_unseen_names(spark):
    readings = Readings(
        {
            "行": ["xing", "hang"],
            "银": ["yin"],
            "旅": ["lv"],
            "业": ["ye"],
            "人": ["ren"],
            "航": ["hang"],
        }
    )
    expected = {"银行": "hang", "行业": "hang", "旅行": "xing", "行人": "xing"}
    # "hang ren" could match 行人, but the more frequent 航人 matches without an alternate reading.
    queries = ["yin hang", "HANG YE", "lv xing", "hang ren", "", None]
    rng = random.Random(6)
    train_df = table(
        spark,
        "name string",
        [(word,) for word in [*expected, "航人", "航人", None] * 5],
    )
    words = [rng.choice(list(expected)) for _ in range(60)]
    test_df = table(
        spark,
        "pos int, name string",
        [
            (pos, f"x{pos} {word}{rng.choice(['', '店'])}")
            for pos, word in enumerate(words)
        ],
    )
    votes = learn_votes(
        train_df, col("name"), table(spark, "query_text string", zip(queries)), readings
    )
    predictions = choose_readings(test_df, "pos", col("name"), votes, readings)
    assert sorted(collect_sorted(predictions, "pos", "reading")) == [
        (pos, expected[word]) for pos, word in enumerate(words)
    ]
    assert set(
        collect_sorted(
            predictions.filter("reading <> main_reading"), "n_searches", "n_checks"
        )
    ) == {(1, 0)}


def test_reading_holdout_accuracy_beats_dictionary_baseline(
    spark, sample_dir, tmp_path
):
    predictions = learn_readings_in_context(spark, sample_dir, str(tmp_path))
    assert predictions.filter(
        "reading <> main_reading AND n_searches + n_checks = 0"
    ).isEmpty()
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert (
        report.n_held_out > 50 and report.accuracy > report.main_reading_accuracy + 0.3
    )


def test_reading_holdout_accuracy_exceeds_80_percent_on_larger_dataset(
    spark, sample_dir, tmp_path
):
    learn_readings_in_context(
        spark, str(Path(sample_dir).with_name("sf0.1")), str(tmp_path)
    )
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert report.n_held_out > 1000 and report.accuracy > 0.8


def test_assigns_valid_reading_to_every_polyphone(spark, awkward_dir):
    names = (
        connect(awkward_dir)
        .sql("SELECT pos, item_name FROM source_records WHERE item_name IS NOT NULL")
        .fetchall()
    )
    predictions = learn_readings_in_context(spark, awkward_dir).collect()
    assert sorted(row.pos for row in predictions) == sorted(
        pos for pos, name in names for character in name if character == "行"
    )
    assert {row.reading for row in predictions} <= {"xing", "hang"}
