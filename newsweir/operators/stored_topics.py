"""Reports on the topics table."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweir.operators.components import connected_components
from newsweir.operators.lookups import join_lookup, join_null_safe
from newsweir.operators.ranking import first_per_key
from newsweir.operators.rows import row_count
from newsweir.storage import materialize


def deduplicate_posts(topics: DataFrame) -> DataFrame:
    """Keep the first row for each post, since file storage cannot enforce a unique key."""
    return first_per_key(topics, ["post_id"], ["id"]).drop("id")


def posts_per_topic(topics: DataFrame) -> DataFrame:
    """Summarize each topic ID with its post count, subreddit count and most frequent word list."""
    words = F.col("topic_words")
    word_lists = topics.groupBy("topic_id", words).agg(
        F.count("*").alias("posts"), F.max("processed_at").alias("processed_at")
    )
    frequency_order = F.when(words.isNotNull(), F.struct(-F.col("posts"), words))
    topic_stats = word_lists.groupBy("topic_id").agg(
        F.sum("posts").alias("posts"),
        F.count(words).alias("word_lists"),
        F.min_by(words, frequency_order).alias("top_words"),
        F.max("processed_at").alias("last_processed_at"),
    )
    subreddit_counts = topics.groupBy("topic_id").agg(
        F.count_distinct("subreddit").alias("subreddits")
    )
    return join_null_safe(topic_stats, subreddit_counts, ["topic_id"]).select(
        "topic_id",
        "posts",
        (F.col("posts") / row_count(topics)).alias("share"),
        "subreddits",
        "word_lists",
        "top_words",
        "last_processed_at",
    )


def topics_per_forum(topics: DataFrame) -> DataFrame:
    """Return the distribution of each subreddit's posts across topic IDs."""
    counts = topics.groupBy("subreddit", "topic_id").agg(F.count("*").alias("posts"))
    subreddit_window = Window.partitionBy("subreddit")
    rank_window = subreddit_window.orderBy(
        F.desc("posts"), F.asc_nulls_last("topic_id")
    )
    return counts.withColumns(
        {
            "share": F.col("posts") / F.sum("posts").over(subreddit_window),
            "place": F.row_number().over(rank_window),
        }
    )


def find_topic_lineages(
    topics: DataFrame, num_words: int, min_overlap: int
) -> DataFrame:
    """Group word lists into lineages by linking those that share at least ``min_overlap`` words.

    Only lists of exactly ``num_words`` words, all distinct, are included. Each list is indexed by
    its subsets of size ``min_overlap`` and linked only to the lexicographically smallest list per
    subset. This gives the same connected components as an all-pairs comparison, with a linear
    number of edges.
    """
    tokens = F.col("pieces")
    word_lists = materialize(
        topics.groupBy("topic_words")
        .agg(F.count("*").alias("posts"))
        .withColumn("pieces", F.sort_array(F.split("topic_words", ",")))
        .filter(
            (F.size(tokens) == num_words)
            & (F.size(F.array_distinct(tokens)) == num_words)
        )
    )
    token_cols = [tokens[i] for i in range(num_words)]
    subsets = F.array(
        *(F.concat_ws(",", *cols) for cols in combinations(token_cols, min_overlap))
    )
    indexed = word_lists.select(
        F.col("topic_words").alias("a"), F.explode(subsets).alias("subset")
    )
    representatives = indexed.groupBy("subset").agg(
        F.min("a").alias("b"), F.count("*").alias("lists")
    )
    representatives = materialize(representatives.filter(F.col("lists") > 1))
    edges = join_lookup(indexed, representatives, ["subset"], frequency="lists").select(
        "a", "b"
    )
    roots = connected_components(edges)

    members = word_lists.join(
        roots, F.col("topic_words") == F.col("node"), "left"
    ).select("topic_words", "posts", F.coalesce("root", "topic_words").alias("root"))
    totals = members.groupBy("root").agg(
        F.min("topic_words").alias("lineage"),
        F.count("*").alias("lineage_topics"),
        F.sum("posts").alias("lineage_posts"),
    )
    return join_lookup(
        members, materialize(totals), ["root"], frequency="lineage_topics"
    ).drop("posts", "root")
