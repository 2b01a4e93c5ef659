"""Score sanitary pipes for the risk of severe defects."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    datediff,
    floor,
    lit,
    log1p,
    log2,
    struct,
    trim,
    upper,
    when,
)

from digzone.functions.codes import LEAST_SEVERE_GRADE, worst_defect_grade
from digzone.functions.times import timestamp_literal, years_before
from digzone.operators.lineage import materialize, scoped
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source

NUMERIC_COLUMNS = ["age", "mean_grade", "years_unseen"]
CATEGORICAL_COLUMNS = [
    "material",
    "line_type",
    "size_class",
    "age_unknown",
    "last_grade",
]
CATEGORY_FEATURES = 1 << 9


@scoped
def predict_severe_pipe_defects(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    horizon_years: int = 3,
) -> DataFrame:
    """Score every sanitary pipe, inspected or not, to prioritise inspections.

    ``risk`` uses the data available ``horizon_years`` before the as-of time. ``later_severe`` is
    the outcome observed since then, for evaluating the scores. The logistic regression is trained
    on a snapshot from one horizon earlier, with no leakage from inspections after the scoring time.
    """
    catalog = Catalog(spark, source, settings)
    scored_at = years_before(catalog.settings.as_of, horizon_years)
    inspection_date = col("inspection_date")
    train_snapshot = _snapshot_pipes(
        catalog,
        years_before(scored_at, horizon_years),
        inspection_date < timestamp_literal(scored_at),
    )
    train_df = materialize(train_snapshot.filter("later_severe IS NOT NULL"))
    pipes = _snapshot_pipes(
        catalog, scored_at, inspection_date <= timestamp_literal(catalog.settings.as_of)
    )

    num_severe, num_examples = train_df.selectExpr(
        "count_if(later_severe)", "count(*)"
    ).first()
    if num_severe in (0, num_examples):
        return pipes.select(
            "line_id",
            "later_severe",
            lit((num_severe + 1) / (num_examples + 2)).alias("risk"),
        )
    labelled_df = _with_features(train_df).withColumn(
        "label", col("later_severe").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labelled_df)
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_with_features(pipes)).select(
        "line_id", "later_severe", risk
    )


def _snapshot_pipes(
    catalog: Catalog, cutoff: datetime, inspection_filter: Column
) -> DataFrame:
    """Return each pipe's features as of ``cutoff`` and its label from inspections since then.

    Only inspections that match ``inspection_filter`` are used.
    """
    before_cutoff = col("inspection_date") < timestamp_literal(cutoff)
    history = (
        catalog.table("sani_inspections")
        .select(
            "line_id",
            "inspection_id",
            "inspection_date",
            worst_defect_grade().alias("grade"),
        )
        .filter(inspection_filter & col("grade").isNotNull())
        .distinct()
        .groupBy("line_id")
        .agg(
            F.max(
                when(before_cutoff, struct("inspection_date", "inspection_id", "grade"))
            ).alias("last"),
            avg(when(before_cutoff, col("grade"))).alias("mean_grade"),
            bool_or(when(~before_cutoff, col("grade") >= LEAST_SEVERE_GRADE)).alias(
                "later_severe"
            ),
        )
    )
    age = cutoff.year - views.plausible_install_year(catalog.settings)
    return (
        catalog.table("sani_lines")
        .join(history, "line_id", "left")
        .select(
            "line_id",
            "later_severe",
            age.alias("age"),
            "mean_grade",
            (datediff(timestamp_literal(cutoff), "last.inspection_date") / 365).alias(
                "years_unseen"
            ),
            upper(trim("material")).alias("material"),
            upper(trim("line_type")).alias("line_type"),
            floor(log2("diameter_in")).cast("string").alias("size_class"),
            age.isNull().alias("age_unknown"),
            col("last.grade").cast("string").alias("last_grade"),
        )
        .withColumn("years_unseen", log1p("years_unseen"))
        .fillna(0, NUMERIC_COLUMNS)
    )


def _with_features(pipes: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=CATEGORY_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_COLUMNS, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(pipes))
