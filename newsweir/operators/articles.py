"""Headline parsing, sentiment labeling and sentiment metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions import csv_records
from newsweir.functions.dates import publication_day
from newsweir.functions.numbers import format_percent, rounded_percent
from newsweir.functions.sentiment import (
    NEGATIVE,
    NEGATIVE_KEYWORDS,
    POSITIVE,
    POSITIVE_KEYWORDS,
    SENTIMENTS,
    contains_any_keyword,
    classify_sentiment,
    sentiment_counts,
    title_sentiment,
)
from newsweir.functions.text import clean_title, site_of, tokenize_title
from newsweir.operators.ranking import first_per_key
from newsweir.operators.rows import with_computed_once
from newsweir.schemas import HEADLINE_FIELDS


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into parsed headlines and lines with malformed quoting. Skip empty lines."""
    line = F.col("line")
    has_valid_quoting = csv_records.is_well_quoted(line)
    records = with_computed_once(
        lines.filter((line != "") & has_valid_quoting),
        "record",
        csv_records.parse_record(line, HEADLINE_FIELDS),
    )
    fields = {
        name: csv_records.get_record_field(F.col("record"), name)
        for name in HEADLINE_FIELDS
    }
    return records.withColumns(fields).drop("line", "record"), lines.filter(
        ~has_valid_quoting
    )


def label(headlines: DataFrame) -> DataFrame:
    """Convert headlines to articles by adding ``clean_title`` and ``sentiment``."""
    cleaned_df = headlines.withColumn("clean_title", clean_title(F.col("title")))
    return cleaned_df.withColumn("sentiment", classify_sentiment(F.col("clean_title")))


def count_by_sentiment(articles: DataFrame) -> DataFrame:
    """Count articles per observed sentiment and rank the sentiments by descending count."""
    labeled_df = articles.filter(F.col("sentiment").isNotNull())
    counts = labeled_df.groupBy("sentiment").agg(F.count("*").alias("articles"))
    # The unpartitioned window is safe because there is only one row per sentiment.
    rank = F.row_number().over(Window.orderBy(F.desc("articles"), "sentiment"))
    return counts.withColumn("place", rank)


def totals(articles: DataFrame) -> DataFrame:
    """Return the dashboard's summary row of counts and percentages. Supports streaming input."""
    counts = articles.agg(F.count("*").alias("total"), *sentiment_counts())
    return counts.withColumns(
        {
            f"{name}_pct": format_percent(F.col(name), F.col("total"))
            for name in (POSITIVE, NEGATIVE)
        }
    )


def totals_by_day(articles: DataFrame) -> DataFrame:
    """Return counts and percentages per publication date, grouping unknown dates into one row."""
    counts = articles.groupBy(publication_day(F.col("time")).alias("day")).agg(
        F.count("*").alias("total"), *sentiment_counts()
    )
    return counts.withColumns(
        {
            f"{name}_pct": rounded_percent(F.col(name), F.col("total"))
            for name in (POSITIVE, NEGATIVE)
        }
    )


def totals_by_site(articles: DataFrame) -> DataFrame:
    """Return total, sentiment and distinct URL counts per news site."""
    count_cols = ("total", *SENTIMENTS)
    url_counts = articles.groupBy("url").agg(
        F.count("*").alias("total"), *sentiment_counts()
    )
    return url_counts.groupBy(site_of(F.col("url")).alias("site")).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count("url").alias("distinct_urls"),
    )


def totals_by_forum(posts: DataFrame) -> DataFrame:
    """Return post count, title sentiment and mean score per subreddit, deduplicated by post ID."""
    labeled_posts = posts.dropna(subset=["id", "text"]).select(
        "id",
        "post_no",
        "subreddit",
        "score",
        "arrived_at",
        title_sentiment(F.col("title")).alias("sentiment"),
    )
    return (
        first_per_key(labeled_posts, ["id"], ["post_no"])
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("posts"),
            *sentiment_counts(),
            F.avg("score").alias("mean_score"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def count_trigger_words(articles: DataFrame) -> DataFrame:
    """Count articles for each sentiment keyword and each word that contains it.

    ``overruled`` counts the articles in which a positive keyword overrides the negative one.
    """
    title, word = F.col("clean_title"), F.col("word")
    keywords = POSITIVE_KEYWORDS + NEGATIVE_KEYWORDS
    word_counts = (
        articles.withColumn(
            "is_positive", contains_any_keyword(title, POSITIVE_KEYWORDS)
        )
        .select(
            "is_positive",
            F.explode(F.array_distinct(tokenize_title(title))).alias("word"),
        )
        .filter(contains_any_keyword(word, keywords))
        .groupBy("word")
        .agg(
            F.count("*").alias("articles"), F.count_if("is_positive").alias("positive")
        )
    )
    matched_keywords = F.filter(
        F.lit(list(keywords)), lambda keyword: word.contains(keyword)
    )
    is_positive_keyword = F.col("cue").isin(*POSITIVE_KEYWORDS)
    return word_counts.withColumn("cue", F.explode(matched_keywords)).select(
        "cue",
        "word",
        F.when(is_positive_keyword, POSITIVE).otherwise(NEGATIVE).alias("polarity"),
        (word == F.col("cue")).alias("whole_word"),
        "articles",
        F.when(is_positive_keyword, 0).otherwise(F.col("positive")).alias("overruled"),
    )


def evaluate_sentiment_methods(predictions: DataFrame) -> DataFrame:
    """Compute per-class accuracy of the keyword rule and ``predicted`` against human labels."""
    true_label = F.col("sentiment")
    methods = {"rule": title_sentiment(F.col("text")), "classifier": F.col("predicted")}
    return (
        predictions.filter(true_label.isin(*SENTIMENTS))
        .withColumns(methods)
        .unpivot("sentiment", list(methods), "method", "label")
        .groupBy("method", true_label.alias("verdict"))
        .agg(
            F.count("*").alias("texts"),
            F.count_if(F.col("label") == true_label).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("texts"))
    )


def rule_confusion_matrix(labeled_texts: DataFrame) -> DataFrame:
    """Build the keyword rule's confusion matrix against human labels, including empty cells."""
    predictions = labeled_texts.select(
        F.col("sentiment").alias("verdict"),
        title_sentiment(F.col("text")).alias("rule_sentiment"),
        F.lit(1).alias("texts"),
    ).filter(F.col("verdict").isin(*SENTIMENTS))
    exploded_labels = F.explode(F.lit(list(SENTIMENTS)))
    empty_cells = (
        labeled_texts.sparkSession.range(0, 1, 1, 1)
        .select(exploded_labels.alias("verdict"))
        .select(
            "verdict", exploded_labels.alias("rule_sentiment"), F.lit(0).alias("texts")
        )
    )
    cells = (
        predictions.unionByName(empty_cells)
        .groupBy("verdict", "rule_sentiment")
        .agg(F.sum("texts").alias("texts"))
    )
    class_total = F.sum("texts").over(Window.partitionBy("verdict"))
    return cells.withColumn("share", F.try_divide("texts", class_total))
