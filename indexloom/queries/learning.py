"""Jobs that infer missing values in the index from the rest of the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, col, count, lit, when

from indexloom.functions.text import tokenize_all
from indexloom.operators.classifier import TextClassifier
from indexloom.operators.polyphones import (
    compute_annotation_votes,
    choose_readings,
    learn_votes,
    get_valid_annotations,
)
from indexloom.queries.listings import ListingsContext
from indexloom.storage.scratch import materialize

# Hold out one in N labelled documents for evaluation, selected by version or position.
HOLDOUT_MODULUS = 5


def learn_missing_category(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a category from the title and summary of each unlabelled or held-out document.

    The `accuracy` table in the output directory compares the model with a majority-class baseline.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    is_labelled = col("category").isNotNull()
    is_holdout = is_labelled & (col("version_ms") % HOLDOUT_MODULUS == 0)
    terms = array_distinct(tokenize_all(col("title"), col("summary")))
    documents = ctx.documents("category", "title", "summary")
    documents = materialize(
        documents.select(
            "doc_id", "category", is_holdout.alias("held_out"), terms.alias("terms")
        )
    )
    is_training = is_labelled & ~col("held_out")
    model = TextClassifier.train(
        documents.filter(is_training), col("terms"), col("category")
    )
    predicted = model.predict(documents.filter(~is_training), col("terms"))
    predictions = ctx.save("predictions", predicted.drop("terms"))
    accuracy = predictions.filter("held_out").agg(
        count("*").alias("n_held_out"),
        avg((col("category") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("category") == lit(model.commonest_label)).cast("int")).alias(
            "commonest_accuracy"
        ),
    )
    ctx.save("accuracy", accuracy)
    return predictions


def learn_readings_in_context(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Disambiguate the polyphonic characters in each name using editor annotations and pinyin search queries.

    The dictionary's default reading is wrong for some words, so they sort and match under the wrong pinyin.
    The default is kept unless another reading gets more `votes`, derived from `n_searches` and `n_checks`. The
    `accuracy` table in the output directory evaluates the chosen and default readings on held-out annotations.
    """
    ctx = ListingsContext(spark, sf_dir, out_dir)
    source = ctx.table("source_records")
    name_col = col("item_name")
    readings = ctx.readings
    annotations = materialize(
        get_valid_annotations(
            source, "pos", name_col, ctx.table("checked_readings"), readings
        )
    )
    is_holdout = col("pos") % HOLDOUT_MODULUS == 0
    search_votes = learn_votes(source, name_col, ctx.searches("pinyin"), readings)
    votes = search_votes.unionByName(
        compute_annotation_votes(annotations.filter(~is_holdout))
    )
    predictions = ctx.save(
        "readings", choose_readings(source, "pos", name_col, votes, readings)
    )
    is_correct = (col("reading") == col("checked")).cast("int")
    is_search_only_override = (col("reading") != col("main_reading")) & (
        col("n_checks") == 0
    )
    accuracy = predictions.join(
        annotations.filter(is_holdout), ["pos", "token_no"]
    ).agg(
        count("*").alias("n_held_out"),
        avg(is_correct).alias("accuracy"),
        avg((col("main_reading") == col("checked")).cast("int")).alias(
            "main_reading_accuracy"
        ),
        avg(when(is_search_only_override, is_correct)).alias(
            "accuracy_by_searches_alone"
        ),
    )
    ctx.save("accuracy", accuracy)
    return predictions
