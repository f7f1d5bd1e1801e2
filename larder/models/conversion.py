"""Predict whether a search is immediately followed by a recipe view."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    datediff,
    explode_outer,
    least,
    lit,
)

from larder.functions.clock import to_calendar_date
from larder.functions.text import words
from larder.operators.events import (
    SEARCH,
    VIEW,
    events_with_terms,
    filter_orderable_events,
    is_type,
)
from larder.operators.lookups import lookup_join
from larder.operators.sequences import with_next_event
from larder.plans.event_log import read_bursts, read_log
from larder.sources.scratch import materialize
from larder.sources.tables import read_table

HASHED_FEATURES = 1 << 16
# L2 regularisation strength, measured in searches. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 5.0
# A word that appears in at least this many other terms is assumed to be spelt correctly.
FREQUENT_WORD_MIN_TERMS = 4


def search_conversion_model(
    spark: SparkSession, data_dir: str, scored_days: int = 14
) -> DataFrame:
    """Predict the probability that a recipe view directly follows each search in the last ``scored_days`` days.

    The model is trained on all earlier searches.
    """
    activity_df = filter_orderable_events(
        read_table(spark, data_dir, "website_activity")
    )
    last_day = activity_df.agg(to_calendar_date(F.max("event_timestamp"))).first()[0]
    events_df = events_with_terms(filter_orderable_events(read_log(spark, data_dir)))
    searches_df = materialize(
        with_next_event(events_df, read_bursts(spark, data_dir), "event_type")
        .filter(is_type(SEARCH))
        .select(
            "session_id",
            "event_id",
            "event_timestamp",
            col("next.event_type").eqNullSafe(VIEW).alias("converted"),
            coalesce("term", lit("")).alias("term"),
            (
                datediff(lit(last_day), to_calendar_date("event_timestamp"))
                < scored_days
            ).alias("is_scored"),
        )
    )
    scoring_df = searches_df.filter("is_scored")
    predictions_df = predict_term_conversion(
        searches_df.filter(~col("is_scored")), scoring_df.select("term").distinct()
    )
    return lookup_join(scoring_df, predictions_df, "term").select(
        "session_id", "event_id", "event_timestamp", "converted", "probability"
    )


def predict_term_conversion(training_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Predict the conversion ``probability`` of each distinct ``term`` in ``terms``.

    ``training_df`` holds searches with a ``term`` and a ``converted`` label. The model is a logistic regression on
    the term, its words and the document frequency of its rarest word, which lets it generalise to unseen typos.
    It is fitted on aggregated counts per term rather than on individual searches.
    """
    label_counts_df = materialize(
        training_df.groupBy("term", col("converted").cast("int").alias("label")).count()
    )
    num_searches, num_conversions = (
        label_counts_df.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if num_conversions in (0, num_searches):
        return terms.withColumn(
            "probability", lit((num_conversions + 1) / (num_searches + 2))
        )

    tokens_df = materialize(_build_term_features(label_counts_df.select("term"), terms))
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_searches,
        standardization=False,
        family="binomial",
        tol=1e-5,
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(
        label_counts_df.join(tokens_df, "term")
    )
    predictions_df = model.transform(terms.join(tokens_df, "term"))
    return predictions_df.select(
        "term", vector_to_array("probability")[1].alias("probability")
    )


def _build_term_features(
    training_terms_df: DataFrame, scoring_terms_df: DataFrame
) -> DataFrame:
    """Build each term's feature tokens. Document frequency counts only training terms, excluding the term itself."""
    terms_df = (
        training_terms_df.withColumn("trained", lit(1))
        .union(scoring_terms_df.withColumn("trained", lit(0)))
        .groupBy("term")
        .agg(F.max("trained").alias("trained"))
    )
    term_words_df = terms_df.withColumn(
        "word", explode_outer(array_distinct(words("term")))
    )
    doc_freq_df = term_words_df.groupBy("word").agg(F.sum("trained").alias("terms"))
    min_doc_freq = least(
        F.min(col("terms") - col("trained")), lit(FREQUENT_WORD_MIN_TERMS)
    )
    term_tokens = array(
        concat(lit("term:"), "term"),
        concat(lit("familiar:"), min_doc_freq.cast("string")),
    )
    return (
        lookup_join(term_words_df, doc_freq_df, "word", "left")
        .groupBy("term")
        .agg(array_union(term_tokens, words("term")).alias("tokens"))
    )
