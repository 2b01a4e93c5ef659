"""Classify a service call's line of business from its description."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from digzone.functions.codes import code
from digzone.functions.times import timestamp_literal, years_before
from digzone.operators.lineage import scoped
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import BUSINESS_LINES

LINE_LABELS = [*BUSINESS_LINES.values(), "Other"]

# Number of hashed word features, which bounds the model size regardless of the vocabulary.
WORD_FEATURES = 1 << 16


@scoped
def classify_request_business_line(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    test_years: int = 2,
) -> DataFrame:
    """Predict every call's line of business, so that uncategorised calls can be counted.

    A naive Bayes model over the words of the full description is trained on the labelled calls
    loaded before the last ``test_years`` years. Later labelled calls are marked ``test`` and held
    out for evaluation.
    """
    catalog = Catalog(spark, source, settings)
    business_line = code("line_of_business")
    test_start = timestamp_literal(years_before(catalog.settings.as_of, test_years))
    data_split = when(col("loaded_at") < test_start, "train").otherwise("test")
    calls = catalog.table("work_requests").select(
        "request_id",
        when(business_line.isin(LINE_LABELS), business_line).alias("known_line"),
        when(business_line.isin(LINE_LABELS), data_split)
        .otherwise("unlabelled")
        .alias("data_role"),
        "description",
    )
    text = lower(coalesce("description", lit("")))
    tokenized_df = calls.withColumn(
        "words", regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES, binary=True
    )
    # Deduplicate after scoring to avoid shuffling the descriptions.
    return (
        _predict(hashing_tf.transform(tokenized_df))
        .select("request_id", "known_line", "data_role", "predicted_line", "confidence")
        .distinct()
    )


def _predict(calls: DataFrame) -> DataFrame:
    train_df = calls.filter("data_role = 'train'")
    train_labels = sorted(
        line for (line,) in train_df.select("known_line").distinct().collect()
    )
    if len(train_labels) < 2:
        fallback_labels = train_labels or LINE_LABELS
        return calls.withColumns(
            {
                "predicted_line": lit(fallback_labels[0]),
                "confidence": lit(1 / len(fallback_labels)),
            }
        )
    label_index = array_position(lit(train_labels), col("known_line")) - 1
    labelled_df = train_df.select("request_id", "features", label_index.alias("label"))
    model = NaiveBayes().fit(labelled_df.dropDuplicates(["request_id"]))
    return model.transform(calls).withColumns(
        {
            "predicted_line": lit(train_labels)[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array("probability")),
        }
    )
