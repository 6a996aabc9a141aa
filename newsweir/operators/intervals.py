"""Reconstruct the post stream's micro-batch intervals from arrival times.

Both operators have a sequential step. It runs per day, over at most 2,880 interval counts, and
then over one summary per day, so it scales with the date range rather than the number of posts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.functions.dates import interval_start, utc_day
from newsweir.operators.lookups import join_lookup
from newsweir.operators.messages import decode
from newsweir.storage import materialize

INTERVAL_SECONDS = 30


def interval_counts(post_messages: DataFrame) -> DataFrame:
    """Return message, post and cumulative post counts for each interval that contains a post."""
    counts = materialize(
        decode(post_messages, {"text": "string"})
        .groupBy(_arrival_interval())
        .agg(F.count("*").alias("messages"), F.count("text").alias("posts"))
        .filter(F.col("posts") > 0)
        .withColumn("day", utc_day(F.col("interval_start")))
    )
    daily = counts.groupBy("day").agg(F.sum("posts").alias("day_posts"))
    prior_days_total = F.sum("day_posts").over(Window.orderBy("day")) - F.col(
        "day_posts"
    )
    day_cumsum = F.sum("posts").over(
        Window.partitionBy("day").orderBy("interval_start")
    )
    return counts.join(
        daily.select("day", prior_days_total.alias("earlier")), "day"
    ).select(
        "interval_start",
        "messages",
        "posts",
        (F.col("earlier") + day_cumsum).alias("posts_so_far"),
    )


def assign_training_sets(documents: DataFrame, min_size: int) -> DataFrame:
    """Group consecutive whole intervals into sets that close on reaching ``min_size`` documents.

    A set's boundary depends on all earlier intervals, but only through the number of pending
    documents, which is below ``min_size``. Each day's end state is therefore precomputed for every
    possible pending count, the days are chained, and each is replayed from its actual start state.
    """
    bucketed = documents.select("post_no", _arrival_interval())
    intervals = materialize(
        bucketed.groupBy("interval_start")
        .agg(F.count("*").alias("documents"))
        .withColumn("day", utc_day(F.col("interval_start")))
    )
    daily = intervals.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct("interval_start", "documents"))).alias(
            "intervals"
        )
    )
    numbered = (
        daily.join(_states_at_midnight(daily, min_size), "day")
        .select(F.inline(_assign_set_numbers(min_size)))
        .withColumn("set_size", F.sum("documents").over(Window.partitionBy("set_no")))
    )
    sets = join_lookup(
        bucketed, materialize(numbered), ["interval_start"], frequency="documents"
    )
    return sets.select(
        "post_no", "set_no", "set_size", (sets.set_size >= min_size).alias("ready")
    )


def _arrival_interval() -> Column:
    return interval_start(F.col("arrived_at"), INTERVAL_SECONDS).alias("interval_start")


def _advance_state(state: Column, doc_count: Column, min_size: int) -> Column:
    """Add an interval to the state, encoded as ``closed sets * min_size + pending documents``."""
    return F.least(state + doc_count, state - state % min_size + min_size)


def _states_at_midnight(daily: DataFrame, min_size: int) -> DataFrame:
    def simulate_day(pending: Column) -> Column:
        return F.aggregate(
            "intervals",
            pending,
            lambda acc, x: _advance_state(acc, x.documents, min_size),
        )

    def advance_day(state: Column, day: Column) -> Column:
        pending = state % min_size
        return state - pending + F.get(day.outcomes, pending.cast("int"))

    end_states = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.lit(min_size - 1)), simulate_day
    )
    transitions = daily.select("day", end_states.alias("outcomes")).agg(
        F.sort_array(F.collect_list(F.struct("day", "outcomes"))).alias("days")
    )
    states = _states_before(F.col("days"), F.lit(0).cast("bigint"), advance_day)
    return transitions.select(
        F.inline(F.arrays_zip(F.col("days.day"), states.alias("state")))
    )


def _assign_set_numbers(min_size: int) -> Column:
    intervals = F.col("intervals")
    states = _states_before(
        intervals,
        F.col("state"),
        lambda acc, x: _advance_state(acc, x.documents, min_size),
    )
    return F.zip_with(
        intervals,
        states,
        lambda interval, state: interval.withField(
            "set_no", F.call_function("div", state, F.lit(min_size)) + 1
        ),
    )


def _states_before(steps: Column, initial_state: Column, transition) -> Column:
    """Return the state before each element of ``steps`` (an exclusive prefix scan)."""
    states = F.aggregate(
        steps,
        F.array(initial_state),
        lambda acc, x: F.concat(acc, F.array(transition(F.element_at(acc, -1), x))),
    )
    return F.slice(states, 1, F.size(steps))
