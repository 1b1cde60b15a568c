"""Property type classification from listing text.

The model is naive Bayes, stored as a DataFrame with one weight per observed (word, property type) pair, so it scales
to any number of classes and any vocabulary size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)

from nightledger.model.listings import get_first_per_listing
from nightledger.operators.joins import salted_lookup_join
from nightledger.operators.sizing import repartition_small_input
from nightledger.storage.scratch import materialize, materialize_with_metrics

TEXT_COLUMNS = ("name", "description")
SIZE_COLUMNS = ("accommodates", "bedrooms")
# Log-likelihood ratio a word must exceed for at least one type. About one word in a few thousand passes by chance.
MIN_WORD_SIGNIFICANCE = 6
# Weight of a word's overall document frequency when smoothing its frequency within a type.
SMOOTHING = 0.02


def predict_property_types(details: DataFrame, held_out: Column) -> DataFrame:
    """Return each listing's ``predicted_type`` by naive Bayes on text and size, training on rows not ``held_out``."""
    size_tokens = array(*(concat_ws(":", lit(name), name) for name in SIZE_COLUMNS))
    tokenized_df = materialize(
        repartition_small_input(
            get_first_per_listing(
                details, "property_type", *TEXT_COLUMNS, *SIZE_COLUMNS
            ),
            "listing_id",
        )
        .withColumns(
            {
                "held_out": held_out,
                "words": concat(*map(_tokenize_column, TEXT_COLUMNS), size_tokens),
            }
        )
        .drop(*TEXT_COLUMNS, *SIZE_COLUMNS)
    )
    train_df = tokenized_df.filter(~col("held_out") & isnotnull("property_type"))
    type_counts = train_df.groupBy("property_type").agg(count("*").alias("listings"))
    most_common_type = min_by(
        "property_type", struct(-col("listings"), "property_type")
    )
    type_counts, metrics = materialize_with_metrics(
        type_counts, listings=F.sum("listings"), commonest=most_common_type
    )

    listing_words = tokenized_df.select("listing_id", explode("words").alias("word"))
    word_scores = salted_lookup_join(
        listing_words,
        _compute_word_log_odds(train_df, type_counts, metrics["listings"] or 1),
        ["word"],
        ["listing_id"],
        "inner",
    )
    type_scores = word_scores.groupBy("listing_id", "property_type").agg(
        (F.sum("gain") + F.max("base")).alias("score")
    )
    best_type = min_by(
        "property_type", struct(-F.round("score", 9), "property_type")
    ).alias("best")
    # Fall back to the most common type for listings with no significant words.
    predicted_type = coalesce("best", lit(metrics["commonest"])).alias("predicted_type")
    predictions = tokenized_df.join(
        type_scores.groupBy("listing_id").agg(best_type), "listing_id", "left"
    )
    return predictions.select("listing_id", "property_type", "held_out", predicted_type)


def _tokenize_column(column: str) -> Column:
    """Return distinct words prefixed with the column name. Lower- then uppercasing folds the German sharp s to "SS"."""
    words = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{M}]++"), 0
    )
    prefixed_words = transform(
        array_distinct(words), lambda word: concat(lit(f"{column}:"), upper(word))
    )
    return array_distinct(prefixed_words)


def _compute_word_log_odds(
    train_df: DataFrame, type_counts: DataFrame, total_listings: int
) -> DataFrame:
    """Compute the log-odds ``gain`` of each significant word for each type it occurs in, and that type's ``base``.

    A word is significant if it occurs in some type far more often than expected by chance; the rest only add noise.
    Gains are relative to a type that never uses the word, so unobserved pairs need no row. The base is the log odds
    of a listing with no significant words.
    """
    word_counts = (
        train_df.select("property_type", explode("words").alias("word"))
        .groupBy("property_type", "word")
        .count()
    )
    word_window = Window.partitionBy("word")
    observed = col("count")
    word_counts = salted_lookup_join(
        materialize(word_counts), type_counts, ["property_type"], ["word"], "inner"
    )
    word_counts = word_counts.withColumn(
        "overall", F.sum(observed).over(word_window) / total_listings
    )

    expected = col("overall") * col("listings")
    log_likelihood_ratio = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    )
    significant_words = word_counts.withColumn(
        "surprise", F.max(log_likelihood_ratio).over(word_window)
    ).filter(col("surprise") > MIN_WORD_SIGNIFICANCE)

    unseen_prob = SMOOTHING * col("overall")
    word_prob = unseen_prob + (1 - SMOOTHING) * observed / (col("listings") + 1)
    absence_log_ratio = log((1 - word_prob) / (1 - unseen_prob))
    significant_words = materialize(
        significant_words.withColumns(
            {
                "absence": absence_log_ratio,
                "gain": log(word_prob / unseen_prob) - absence_log_ratio,
            }
        )
    )
    base_scores = significant_words.groupBy("property_type").agg(
        (log(F.max("listings")) + F.sum("absence")).alias("base")
    )
    return salted_lookup_join(
        significant_words.select("word", "property_type", "gain"),
        base_scores,
        ["property_type"],
        ["word"],
        "inner",
    )
