"""Text classifiers that predict a listing's category and a review's rating.

Both use multinomial naive Bayes over hashed tokens. It trains in one pass, and feature hashing
keeps the model size independent of the vocabulary size.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from cratehouse import periods
from cratehouse.functions.cleaning import review_rating, tidy
from cratehouse.functions.dates import timestamp_literal
from cratehouse.session import job
from cratehouse.sources.codes import get_codes
from cratehouse.sources.store import open_tables

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WORD_BUCKETS = 1 << 16
SMOOTHING = 0.05


def tokenize(column: str) -> Column:
    """Split text in any script into lowercase words. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(WORD_PATTERN), 0)


def train_and_predict(
    train_df: DataFrame, unlabelled_df: DataFrame, classes: list[int]
) -> DataFrame:
    """Train a model to predict ``class`` from ``words`` and score ``unlabelled_df``.

    Adds the class probabilities as ``chances``, in the order of ``classes``, which must list the
    classes in ``train_df``.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    label = array_position(lit(classes).cast("array<bigint>"), col("class")) - 1
    labelled_df = hashing_tf.transform(train_df).withColumn(
        "label", label.cast("double")
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(labelled_df)
    scored_df = model.transform(hashing_tf.transform(unlabelled_df))
    return scored_df.select(
        *unlabelled_df.columns, vector_to_array("probability").alias("chances")
    )


@job
def suggest_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Return the submitted and predicted category for each edit that adds a new product.

    The model is trained on the names and descriptions of existing products in known categories.
    Name tokens and description tokens are separate features, as names carry a much stronger signal.
    """
    tables = open_tables(spark, source)
    name_tokens = transform(tokenize("name"), lambda token: concat(lit("name:"), token))
    listing_tokens = concat(name_tokens, tokenize("description")).alias("words")

    categorized = tables["product"].join(
        get_codes(tables["lookup_code"], "category"), "cat_id", "left_semi"
    )
    listings = (
        tables["catalog_edit"]
        .filter("entity = 'product' AND NOT is_deleted AND prd_id IS NOT NULL")
        .select("edit_id", "prd_id", "cat_id", "name", "description")
        .join(tables["product"], "prd_id", "left_anti")
        .distinct()
        .select(
            "edit_id", "prd_id", col("cat_id").alias("submitted_cat_id"), listing_tokens
        )
    )
    suggestion = lit(None)
    if categories := sorted(
        row.cat_id for row in categorized.select("cat_id").distinct().collect()
    ):
        train_df = categorized.select(col("cat_id").alias("class"), listing_tokens)
        listings = train_and_predict(train_df, listings, categories)
        argmax_position = array_position("chances", array_max("chances")).cast("int")
        suggestion = element_at(lit(categories), argmax_position)
    return listings.select(
        "edit_id",
        "prd_id",
        "submitted_cat_id",
        suggestion.cast("bigint").alias("suggested_cat_id"),
    )


@job
def rating_from_comment(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Predict a rating from 1 to 5 for each comment created on or after ``since``, rated or not.

    The model is trained on earlier rated comments, with rounded ratings as classes. The prediction
    is the probability-weighted mean rating, so an ambiguous comment gets an intermediate value.

    ``since`` defaults to 91 days ago.
    """
    since = since or periods.today() - periods.QUARTER
    lines = open_tables(spark, source)["ord_dtl"].filter(
        tidy("comment_text").isNotNull()
    )
    tokenized_df = lines.withColumn("words", tokenize("comment_text"))
    is_recent = col("created_at") >= timestamp_literal(since)
    train_df = tokenized_df.filter(~is_recent & review_rating().isNotNull())
    train_df = train_df.withColumn("class", F.round("rating").cast("bigint"))

    recent_df = tokenized_df.filter(is_recent)
    prediction = lit(None).cast("double")
    if class_means := dict(
        sorted(train_df.groupBy("class").agg(avg("rating")).collect())
    ):
        recent_df = train_and_predict(train_df, recent_df, list(class_means))
        terms = (
            col("chances")[index] * float(mean)
            for index, mean in enumerate(class_means.values())
        )
        prediction = greatest(lit(1.0), least(lit(5.0), sum(terms)))
    return recent_df.select(
        "ord_id", "seq", "rating", prediction.alias("predicted_rating")
    )
