"""Headline queries: batch jobs, dashboard metrics, keywords, search and sentiment analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.sentiment import SENTIMENTS
from newsweir.jobs import headlines as jobs
from newsweir.models.holdout import is_holdout
from newsweir.models.sentiment_classifier import SentimentClassifier
from newsweir.operators import articles, keywords, search
from newsweir.schemas import ARTICLE_FIELDS, LABELED_TEXTS
from newsweir.sinks.files import write_json_records, write_processed_csv
from newsweir.sources import files
from newsweir.sources.tables import empty_table, read_table, stream_table
from newsweir.storage import scratch_folder


def headline_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label raw CSV records with sentiment, write the processed CSV and read it back."""
    lines_df = read_table(spark, data_dir, "headline_lines", spread=True)
    processed_path = jobs.label_headlines(lines_df, scratch_folder(spark, "headlines"))
    return files.read_processed_csv(spark, processed_path).select(*ARTICLE_FIELDS)


def headline_records_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed CSV as JSON records and read them back."""
    processed_path = _prepare_processed_csv(spark, data_dir)
    records_path = jobs.export_records(
        spark, processed_path, scratch_folder(spark, "export")
    )
    return files.read_json_records(spark, records_path).select(*ARTICLE_FIELDS)


def sentiment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed articles per sentiment, ranked by descending count."""
    return jobs.summarize_sentiment(spark, _prepare_processed_csv(spark, data_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export labeled articles as JSON records and build the dashboard from the export."""
    records_path = scratch_folder(spark, "records")
    write_json_records(
        _read_labeled_articles(spark, data_dir), records_path, numbered=True
    )
    return jobs.build_dashboard(
        files.read_json_records(spark, records_path, numbered=True)
    )


def listing_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end headline pipeline on the listing polls and return the dashboard."""
    listings_stream = stream_table(spark, data_dir, "story_listings")
    return jobs.run_pipeline(listings_stream, scratch_folder(spark, "chain"))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all headline keywords by frequency, breaking ties by first occurrence."""
    return keywords.rank_keywords(_read_labeled_articles(spark, data_dir))


def top_keywords_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per sentiment."""
    return keywords.top_keywords_per_sentiment(_read_labeled_articles(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten keywords by day-over-day increase in occurrences."""
    return keywords.rising_keywords(_read_labeled_articles(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keywords using a fixed-size sketch."""
    return keywords.approx_frequent_keywords(_read_labeled_articles(spark, data_dir))


def feed_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "Server|kernels?|^ask:",
    sentiment: str = "negative",
) -> DataFrame:
    """Filter articles by title regex and sentiment."""
    return search.filter_feed(
        _read_labeled_articles(spark, data_dir), keyword, sentiment
    )


def feed_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles matching each saved search."""
    return _searches(spark, data_dir).counts(_read_labeled_articles(spark, data_dir))


def feed_search_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten articles matching each saved search."""
    return _searches(spark, data_dir).previews(_read_labeled_articles(spark, data_dir))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment counts and percentages by publication date."""
    return articles.totals_by_day(_read_labeled_articles(spark, data_dir))


def sentiment_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headline volume and sentiment counts by news site."""
    return articles.totals_by_site(_read_labeled_articles(spark, data_dir))


def subreddit_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume, mean score and title sentiment by subreddit."""
    return articles.totals_by_forum(read_table(spark, data_dir, "posts"))


def sentiment_trigger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that trigger the sentiment rule, including false positives."""
    return articles.count_trigger_words(_read_labeled_articles(spark, data_dir))


def sentiment_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of rule-based sentiment against human labels."""
    return articles.rule_confusion_matrix(
        read_table(spark, data_dir, "labeled_texts", spread=True)
    )


def sentiment_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment classifier, then score the texts excluded from training."""
    return _classify_holdout(spark, data_dir).select(
        "text_id", "predicted", "confidence"
    )


def sentiment_method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class accuracy of the keyword rule and the classifier on the holdout set."""
    return articles.evaluate_sentiment_methods(_classify_holdout(spark, data_dir))


def _classify_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    texts_df = read_table(spark, data_dir, "labeled_texts", spread=True).dropna(
        subset=["text"]
    )
    has_valid_label = F.coalesce(F.col("sentiment").isin(*SENTIMENTS), F.lit(False))
    is_training_row = has_valid_label & ~is_holdout("text_id")
    classifier = SentimentClassifier.fit(texts_df.filter(is_training_row))
    if classifier is None:
        return empty_table(
            spark, f"{LABELED_TEXTS}, predicted string, confidence double"
        )
    model_path = scratch_folder(spark, "classifier")
    classifier.save(model_path)
    return SentimentClassifier.load(model_path).label(texts_df.filter(~is_training_row))


def _read_labeled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.label(read_table(spark, data_dir, "headlines", spread=True))


def _prepare_processed_csv(spark: SparkSession, data_dir: str) -> str:
    processed_path = scratch_folder(spark, "processed")
    write_processed_csv(_read_labeled_articles(spark, data_dir), processed_path)
    return processed_path


def _searches(spark: SparkSession, data_dir: str) -> search.SearchMatcher:
    return search.SearchMatcher(read_table(spark, data_dir, "feed_searches"))
