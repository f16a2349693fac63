"""Predict product categories from product names with naive Bayes.

The model is a table of counts per word and category, so training is an aggregation and prediction
is a join. Out-of-vocabulary words are mapped to the nearest known word by edit distance, so
misspelt names can still be classified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_all
from tillbook.operators.similarity import edit_distance_join
from tillbook.plans.enrichment import prepare_orders_for_join, deduplicate_catalogue
from tillbook.sources.scratch import materialize

# Sentinel token added to every name, so its count is the number of names in each category.
_ANY_NAME = ""
# Smoothing strength: a word's overall frequency is weighted as this many names in a category.
_PRIOR_NAMES = 5.0
_MAX_TYPOS = 2


def infer_categories(
    orders: DataFrame, catalogue: DataFrame, folds: int = 5
) -> DataFrame:
    """Return a ``predicted_category`` and ``confidence`` for uncategorised product names.

    Categorised names whose length is a multiple of ``folds`` are held out of training and
    predicted as well, so accuracy can be evaluated from the result.
    """
    ordered_products = prepare_orders_for_join(
        orders.select("product").distinct()
    ).dropna()
    products = (
        union_all([deduplicate_catalogue(catalogue), ordered_products])
        .groupBy("product")
        .agg(F.min("category").alias("known_category"))
    )
    products = materialize(products, "product-names")
    is_training = F.col("known_category").isNotNull() & (
        F.length("product") % folds != 0
    )
    counts = materialize(_word_counts(products.filter(is_training)), "word-counts")

    products_to_predict = products.filter(~is_training)
    words = _correct_spelling(
        products_to_predict.select("product", _tokenize_name()), counts
    )
    return products_to_predict.join(_predict_category(words, counts), "product", "left")


def _tokenize_name() -> Column:
    """Explode a product name into its distinct words plus the sentinel token.

    Numbers are dropped because they denote sizes, which do not indicate the category.
    """
    tokens = F.regexp_extract_all(
        normalize_text(F.col("product")), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    return F.explode(F.array_union(tokens, F.array(F.lit(_ANY_NAME)))).alias("word")


def _word_counts(training: DataFrame) -> DataFrame:
    """Count ``names`` per ``word`` and ``category``, using each category's most common spelling."""
    normalized = training.withColumn("folded", normalize_text(F.col("known_category")))
    canonical_categories = normalized.groupBy("folded").agg(
        F.mode("known_category", True).alias("category")
    )
    return (
        normalized.join(canonical_categories, "folded")
        .select("category", _tokenize_name())
        .groupBy("word", "category")
        .agg(F.count("*").alias("names"))
    )


def _correct_spelling(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each word with the nearest vocabulary word by edit distance.

    Ties go to the more frequent word. Words without a close match are dropped.
    """
    vocabulary = counts.groupBy(F.col("word").alias("known")).agg(
        F.sum("names").alias("names")
    )
    candidates = edit_distance_join(
        words.select("word").distinct(), "word", vocabulary, "known", _MAX_TYPOS
    ).filter(F.col("distance") * 2 <= F.length("known"))
    corrections = candidates.groupBy("word").agg(
        F.min_by("known", F.struct("distance", -F.col("names"), "known")).alias("known")
    )
    corrected = lookup(
        words, materialize(corrections, "word-readings"), ["word"], "inner"
    )
    return corrected.select("product", F.col("known").alias("word"))


def _predict_category(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the most likely category and its confidence for each product.

    Counts are smoothed towards each word's overall frequency, so the contribution of a word unseen
    in a category varies only with category size. Only observed counts therefore need to be joined.
    """
    name_count = F.col("names")
    is_sentinel = F.col("word") == _ANY_NAME
    total_names = counts.filter(is_sentinel).agg(F.sum(name_count)).scalar()
    overall_frequency = F.sum(name_count).over(Window.partitionBy("word")) / total_names
    word_weights = counts.select(
        "word",
        "category",
        F.when(is_sentinel, name_count).alias("size"),
        F.when(
            ~is_sentinel, F.log1p(name_count / overall_frequency / _PRIOR_NAMES)
        ).alias("gain"),
    )
    product_window = Window.partitionBy("product")
    category_size = F.max("size")
    score = (
        F.log(category_size)
        + F.zeroifnull(F.sum("gain"))
        - F.col("length") * F.log(category_size + _PRIOR_NAMES)
    )
    scores = (
        lookup(
            words.withColumn("length", F.count("*").over(product_window) - 1),
            word_weights,
            ["word"],
        )
        .groupBy("product", "length", "category")
        .agg(F.round(score, 9).alias("score"))
        .withColumn("shortfall", F.max("score").over(product_window) - F.col("score"))
    )
    return scores.groupBy("product").agg(
        F.min_by("category", F.struct("shortfall", "category")).alias(
            "predicted_category"
        ),
        (1 / F.sum(F.exp(-F.col("shortfall")))).alias("confidence"),
    )
