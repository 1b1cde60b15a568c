"""Predefined queries over a directory of corpus tables. Each applies one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)
from nightledger.llm.exact_duplicates import find_exact_duplicates
from nightledger.llm.html_extraction import extract_articles
from nightledger.llm.language_id import fit_language_classifier, identify_languages
from nightledger.llm.language_model import context_tree_scores, unigram_scores
from nightledger.llm.license_scan import distinct_labels, scan_licenses
from nightledger.llm.license_templates import BASE_TEMPLATES
from nightledger.llm.mixing import round_robin_weights, plan_mixture
from nightledger.llm.near_duplicates import find_near_duplicates
from nightledger.llm.secret_rules import BASE_RULES
from nightledger.llm.secret_scan import scan_secrets
from nightledger.llm.tables import in_fold, read_documents, read_table
from nightledger.llm.toxicity import DEFAULT_THRESHOLD, screen_toxicity
from nightledger.operators.sizing import repartition_small_input
from nightledger.storage.tables import TableStore

SOURCE_WEIGHTS = (3, 1, 2)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(
        repartition_small_input(read_table(spark, sf_dir, "pages"), "page_id")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and identify the member to keep."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the three base rules' findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(
        read_documents(spark, sf_dir), TableStore.temporary(spark)
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        "blob",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, with the count and first and last offsets of mentions of the three base families."""
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in BASE_TEMPLATES]
        ),
    )
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with context tree and word unigram models, trained with one of five folds held out."""
    docs = read_documents(spark, sf_dir)
    is_training = ~in_fold(1, 5)
    base_scores = unigram_scores(docs, is_training).withColumnRenamed(
        "score", "base_score"
    )
    scores = base_scores.join(
        context_tree_scores(docs, is_training).drop("training"), "doc_id"
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
    return scores.select(
        "doc_id", (~col("training")).alias("held_out"), *metric_columns
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, sf_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    plan = plan_mixture(
        read_documents(spark, sf_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a classifier trained with one of three folds held out."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply its language's threshold, training with one of five label folds held out."""
    held_out = in_fold(0, 5)
    screened = screen_toxicity(
        read_documents(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return screened.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )
