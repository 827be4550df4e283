"""The waiting rule: a per-key state machine used for ride pairing and deduplication.

Each key has at most one pending row, and each row is on one of two sides. In ``seq`` order, a row

* *waits* (becomes pending) if there is no pending row,
* *replaces* the pending row if it arrived at least ``timeout_us`` after it,
* is *ignored* if the pending row is on the same side, and otherwise
* *completes* a pair with the pending row, which clears the state.

Nearly all keys have few rows and are folded in the JVM by a single window expression. Hot keys,
such as a placeholder id or a record that a stuck producer keeps resending, are handled by
:mod:`spokeflow.operators.waiting_slices`. Both paths produce the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.numbers import or_zero, unit_hash
from spokeflow.functions.times import micros_between
from spokeflow.operators.hot_keys import has_key_hash, key_hash
from spokeflow.operators.joins import lookup_join
from spokeflow.operators.waiting_slices import match_in_slices
from spokeflow.runtime.settings import FOLD_THRESHOLD_ROWS, MAX_IN_LIST_KEYS
from spokeflow.runtime.workspace import materialize_with_metrics

WAITS = "waits"
REPLACES = "replaces"
IGNORED = "ignored"
COMPLETES = "completes"

# Key sizes are estimated from a sample, with this many rows expected for a key at the row limit.
# A key ten times that size is misclassified as small with a probability below 1e-12.
SAMPLES_AT_LIMIT = 4

# Folding a key is quadratic in its row count. Hot keys are still folded, which saves a scan, if
# their combined cost is at most that of a single key this many times the row limit.
TOLERATED_EXCESS = 16


def apply_waiting_rule(
    df: DataFrame, keys: Sequence[str], side: Column, timeout_us: int
) -> DataFrame:
    """Return one state transition per input row.

    Rows need a unique ``seq`` and an ``arrived_at``, which need not increase with ``seq``. ``side``
    is a boolean expression and ``timeout_us`` is in microseconds.

    Each transition has the key columns, the row's other columns in the ``own`` struct, those of the
    previously pending row in ``holder`` (null if none), the ``outcome``, and ``is_last``, which
    marks the last row of each key.
    """
    payload_cols = [
        name for name in df.columns if name not in {*keys, "seq", "arrived_at"}
    ]
    current = F.struct("seq", "arrived_at", side.alias("side"), *payload_cols)
    regular_df, hot_df = split_by_key_size(
        df.select(*keys, "seq", current.alias("own")), keys
    )
    transitions = _match_in_windows(regular_df, keys, timeout_us)
    if hot_df is not None:
        transitions = transitions.unionByName(match_in_slices(hot_df, keys, timeout_us))
    return transitions.select(
        *keys,
        F.col("own").dropFields("side").alias("own"),
        F.col("holder").dropFields("side").alias("holder"),
        _classify_outcome(F.col("own"), F.col("holder"), timeout_us).alias("outcome"),
        "is_last",
    )


def pending_row() -> Column:
    """Return the row still pending after a key's last transition, or null on other transitions."""
    outcome = F.col("outcome")
    next_pending = F.when(outcome == IGNORED, F.col("holder")).when(
        outcome != COMPLETES, F.col("own")
    )
    return F.when(F.col("is_last"), next_pending)


def _has_expired(current: Column, pending: Column, timeout_us: int) -> Column:
    return micros_between(pending["arrived_at"], current["arrived_at"]) >= timeout_us


def _classify_outcome(current: Column, pending: Column, timeout_us: int) -> Column:
    return (
        F.when(pending.isNull(), WAITS)
        .when(_has_expired(current, pending, timeout_us), REPLACES)
        .when(current["side"] == pending["side"], IGNORED)
        .otherwise(COMPLETES)
    )


def split_by_key_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into keys small enough for a quadratic fold and hot keys (None if not needed)."""
    row_limit = FOLD_THRESHOLD_ROWS.of(df.sparkSession)
    max_keys = MAX_IN_LIST_KEYS.of(df.sparkSession)
    sample_limit = min(SAMPLES_AT_LIMIT, row_limit)
    df = df.withColumn("hash", key_hash(keys))
    sample_df = df.filter(unit_hash("seq") < sample_limit / row_limit)
    hot_keys = sample_df.groupBy("hash").count().filter(F.col("count") > sample_limit)
    hot_keys, (num_hot_keys, fold_cost) = materialize_with_metrics(
        hot_keys, F.count("*"), or_zero(F.sum(F.pow("count", 2)))
    )
    if num_hot_keys > max_keys:
        df = lookup_join(df, hot_keys, ["hash"])
        is_hot = F.isnotnull("count")
    elif fold_cost > (TOLERATED_EXCESS * sample_limit) ** 2:
        is_hot = has_key_hash(
            keys, (hash_value for hash_value, _ in hot_keys.collect())
        )
    else:
        return df, None
    return df.filter(~is_hot), df.filter(is_hot)


def _match_in_windows(df: DataFrame, keys: Sequence[str], timeout_us: int) -> DataFrame:
    def update_pending(pending: Column, current: Column) -> Column:
        becomes_pending = pending.isNull() | _has_expired(current, pending, timeout_us)
        return F.when(becomes_pending, current).when(
            current["side"] == pending["side"], pending
        )

    window = Window.partitionBy(*keys).orderBy("seq")
    preceding_rows = F.col("earlier")
    initial_state = F.lit(None).cast(df.schema["own"].dataType)
    pending = F.when(
        F.size(preceding_rows) > 1,
        F.aggregate(preceding_rows, initial_state, update_pending),
    )
    return df.withColumns(
        {
            "earlier": F.collect_list("own").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": F.lead("seq").over(window).isNull(),
        }
    ).select(
        *keys,
        "own",
        pending.otherwise(F.get(preceding_rows, 0)).alias("holder"),
        "is_last",
    )
