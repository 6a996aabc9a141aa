"""Time-bounded message deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions.dates import MICROS_PER_SECOND, micros_between
from newsweir.operators.lookups import join_lookup
from newsweir.operators.messages import ARRIVAL_ORDER
from newsweir.operators.ranking import top_per_group
from newsweir.operators.rows import union_all
from newsweir.storage import materialize

# Maximum number of messages scanned per ID and period in one iteration.
MESSAGES_PER_PERIOD = 500


def is_period_expired(passed_at: Column, now: Column, seconds: int) -> Column:
    """Check whether the deduplication period starting at ``passed_at`` has expired by ``now``."""
    return _periods_between(passed_at, now, seconds) > 0


def latest_pass_times(emitted: DataFrame) -> DataFrame:
    """Return the arrival time of each ID's latest emitted message as ``passed_at``."""
    return emitted.groupBy("id").agg(F.max("arrived_at").alias("passed_at"))


def deduplicate_within_period(
    messages: DataFrame,
    last_emitted: DataFrame,
    seconds: int,
    depth: int = MESSAGES_PER_PERIOD,
) -> DataFrame:
    """Emit each message unless one with the same ``id`` was emitted less than ``seconds`` earlier.

    Each decision depends on the last emitted message, so an ID's messages must be scanned in
    order, without sending a burst of duplicates to a single task. With periods measured from its
    last emitted message, a hot ID emits again early in every period, so only the first ``depth``
    messages of each period are shuffled and scanned. If those do not resolve a period, the ID is
    rescanned from its last emitted message, which keeps the result exact.

    Args:
        messages: Rows with ``id``, ``arrived_at`` and ``message_id``. Read once per iteration.
        last_emitted: One ``passed_at`` per ``id`` that was emitted before these messages.
        seconds: The length of the deduplication period.
        depth: See ``MESSAGES_PER_PERIOD``.
    """
    results = []
    pending = join_lookup(messages, last_emitted, ["id"], "left")
    while True:
        emitted = materialize(_scan_pending_messages(pending, seconds, depth))
        results.append(emitted.select(*messages.columns))
        unresolved = emitted.filter("unsettled")
        if unresolved.isEmpty():
            return union_all(results)
        pending = join_lookup(messages, latest_pass_times(unresolved), ["id"])


def _scan_pending_messages(pending: DataFrame, seconds: int, depth: int) -> DataFrame:
    """Return confirmed non-duplicates, flagged ``unsettled`` if their ID needs another scan."""

    def update_state(state: Column, message: Column) -> Column:
        last = F.element_at(state.passed, -1)
        expired = is_period_expired(last.arrived_at, message.arrived_at, seconds)
        # Emitting a message suppresses the rest of its period. An unseen ID has no periods yet.
        is_suppressed = message.period.isNotNull() & (
            expired | (last.period == message.period)
        )
        emitted = F.when(expired, F.concat(state.passed, F.array(message))).otherwise(
            state.passed
        )
        next_state = _state_struct(emitted, (message.place == depth) & ~is_suppressed)
        return F.when(state.unsettled, state).otherwise(next_state)

    period = _periods_between(F.col("passed_at"), F.col("arrived_at"), seconds)
    eligible = pending.withColumn("period", period).filter(
        period.isNull() | (period > 0)
    )
    earliest = top_per_group(
        eligible.drop("passed_at"), ["id", "period"], ARRIVAL_ORDER, depth
    )
    value_cols = earliest.drop("id", *ARRIVAL_ORDER).columns
    initial_state = _state_struct(F.slice("run", 1, 1), F.lit(False))
    return (
        earliest.groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER, *value_cols))).alias(
                "run"
            )
        )
        .select(
            "id", F.inline(F.array(F.aggregate("run", initial_state, update_state)))
        )
        .select("id", "unsettled", F.inline("passed"))
    )


def _state_struct(emitted: Column, unresolved: Column) -> Column:
    return F.struct(emitted.alias("passed"), unresolved.alias("unsettled"))


def _periods_between(start: Column, end: Column, seconds: int) -> Column:
    return F.call_function(
        "div", micros_between(start, end), F.lit(seconds * MICROS_PER_SECOND)
    )
