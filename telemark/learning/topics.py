"""Classify chat questions by monitoring topic, using a model trained on labelled examples."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.session import repartition_small_input

HASHED_FEATURES = 1 << 14

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}-]"


def classify_topics(examples_df: DataFrame, questions_df: DataFrame) -> DataFrame:
    """Predict a `topic` for each `question` with naive Bayes trained on the examples' `category`.

    The topic is null only if no example has a category.
    """
    labelled_df = examples_df.filter(F.col("category").isNotNull())
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(labelled_df)
    if len(indexer.labels) < 2:
        return questions_df.withColumn(
            "topic", F.lit(next(iter(indexer.labels), None)).cast("string")
        )
    # Complement naive Bayes avoids bias towards the topics with the most examples.
    estimator = NaiveBayes(modelType="complement")
    model = estimator.fit(
        indexer.transform(_with_features(repartition_small_input(labelled_df)))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="topic", labels=indexer.labels
    )
    predictions_df = label_decoder.transform(
        model.transform(_with_features(questions_df))
    )
    return predictions_df.select(*questions_df.columns, "topic")


def _with_features(questions_df: DataFrame) -> DataFrame:
    """Add a `features` vector of hashed lowercase unigrams and bigrams."""
    text = F.lower(F.coalesce("question", F.lit("")))
    unigrams = F.regexp_extract_all(text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    bigrams = F.regexp_extract_all(
        text,
        F.lit(
            rf"(?<!{_WORD_CHAR_PATTERN})(?=({_WORD_CHAR_PATTERN}++\s++{_WORD_CHAR_PATTERN}+))"
        ),
        1,
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return hasher.transform(
        questions_df.withColumn("terms", F.concat(unigrams, bigrams))
    )
