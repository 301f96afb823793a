"""Run a sequential state machine, such as a self-resetting alert, in parallel over blocks of a time series."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tidebook.functions.clock import WEEK, period_start
from tidebook.session import materialize, materialize_as_table

Transition = Callable[[Column, Column], Column]

_STRETCH = 64


@dataclass(frozen=True)
class StateMachine:
    """A state machine defined by column expressions over a ``state`` struct and a ``point`` struct.

    ``summarise`` reduces a block's points to a small summary. ``leap`` computes the block's exit state from an entry
    state and that summary, or returns null if the summary is insufficient. ``restarts`` indicates that firing resets
    the machine to its initial state. All three are optimizations and do not affect the result.
    """

    initial: Column
    advance: Transition
    fires: Transition
    summarise: Callable[[Column], Column] = size
    leap: Transition = lambda state, summary: lit(None)
    restarts: bool = False


def scan_states(items: Column | str, entry: Column, advance: Transition) -> Column:
    """Return the state before each element of a non-empty array (an exclusive prefix scan).

    Spark copies the ``aggregate`` accumulator at every step, so the states are collected in small chunks.
    """

    def scan(elements: Column, initial: Column, transition: Transition) -> Column:
        def append_state(acc: Column, item: Column) -> Column:
            return array_append(acc, transition(element_at(acc, -1), item))

        return F.slice(
            aggregate(elements, array(initial), append_state), 1, size(elements)
        )

    chunk_starts = sequence(lit(1), size(items), lit(_STRETCH))
    chunks = transform(chunk_starts, lambda start: F.slice(items, start, _STRETCH))
    entry_states = scan(
        chunks, entry, lambda state, chunk: aggregate(chunk, state, advance)
    )
    return flatten(
        zip_with(chunks, entry_states, lambda chunk, state: scan(chunk, state, advance))
    )


def propagate_block_states(
    blocks: DataFrame, keys: Sequence[str], initial: Column, transition: Transition
) -> DataFrame:
    """Compute the ``entry`` state of each ``block``.

    ``transition`` maps an entry state and a block's row, passed as a struct, to the block's exit state.
    This is the only step that collects an entire series, using one small row per block.
    """
    block_struct = struct(
        "block", *(name for name in blocks.columns if name not in (*keys, "block"))
    )
    series = blocks.groupBy(*keys).agg(
        sort_array(collect_list(block_struct)).alias("rows")
    )
    entry_states = arrays_zip("rows.block", scan_states("rows", initial, transition))
    return series.select(*keys, inline(entry_states).alias("block", "entry"))


def run_state_machine(
    windows: DataFrame,
    keys: Sequence[str],
    time: str,
    machine: StateMachine,
    block_seconds: int = WEEK,
) -> DataFrame:
    """Return one row for each ``point`` at which the machine fires, with the ``state`` before that point.

    ``windows`` has at most one row per key and 30-second window, so a one-week block has at most 20,160 points
    regardless of the raw row count. Each block is first evaluated from the initial state, then recomputed from its
    propagated entry state until every entry state equals the previous block's exit state. This fixed point is the
    result of a sequential run.

    One iteration is usually enough: the state in an active block quickly becomes independent of its entry state, and
    any number of inactive blocks can be fast-forwarded in one pass. A machine that resets at regular intervals stays
    dependent on its entry state, so if the first iteration does not converge, each block's transitions are
    precomputed once for all its likely entry states.
    """
    point = struct(
        time, *(name for name in windows.columns if name not in (*keys, time))
    )
    exit_state = aggregate("points", "entry", machine.advance)
    blocks = materialize(
        windows.groupBy(*keys, period_start(time, block_seconds).alias("block"))
        .agg(sort_array(collect_list(point)).alias("points"))
        .withColumns(
            {"summary": machine.summarise(col("points")), "entry": machine.initial}
        )
        .withColumn("exit", exit_state)
    )

    def estimate_exit(state: Column, block: Column) -> Column:
        entry_changed = ~state.eqNullSafe(block["entry"])
        return coalesce(
            when(entry_changed, machine.leap(state, block["summary"])), block["exit"]
        )

    def lookup_exit(state: Column, block: Column) -> Column:
        transition = get(
            F.filter(
                block["phases"],
                lambda transition: transition["entry"].eqNullSafe(state),
            ),
            0,
        )
        return coalesce(transition["exit"], estimate_exit(state, block))

    points = blocks.select(*keys, "block", "points")
    states = blocks.drop("points")
    join_keys = [*keys, "block"]
    expected_entry = coalesce(
        lag("exit").over(Window.partitionBy(*keys).orderBy("block")), machine.initial
    )
    iterations, transitions = 0, None
    while (
        not states.withColumn("due", expected_entry)
        .filter("due IS DISTINCT FROM entry")
        .isEmpty()
    ):
        if machine.restarts and iterations == 1:
            transitions = materialize(_compute_block_transitions(points, keys, machine))
        if transitions is None:
            entry_states = propagate_block_states(
                states, keys, machine.initial, estimate_exit
            )
        else:
            entry_states = propagate_block_states(
                states.join(transitions, join_keys), keys, machine.initial, lookup_exit
            )
        iterations += 1
        updated = states.withColumnRenamed("entry", "tried").join(
            entry_states, join_keys
        )
        recomputed = (
            updated.filter("entry IS DISTINCT FROM tried")
            .join(points, join_keys)
            .withColumn("exit", exit_state)
        )
        states = materialize_as_table(
            updated.filter("entry <=> tried")
            .unionByName(recomputed.drop("points"))
            .drop("tried")
        )

    state_point_pairs = arrays_zip(
        scan_states("points", col("entry"), machine.advance), "points"
    )
    steps = points.join(states, join_keys).select(
        *keys, inline(state_point_pairs).alias("state", "point")
    )
    return steps.filter(machine.fires(col("state"), col("point")))


def _compute_block_transitions(
    points: DataFrame, keys: Sequence[str], machine: StateMachine
) -> DataFrame:
    """Compute each block's ``exit`` for every ``entry`` reachable from a reset in the previous block's last chunk."""

    def replay_suffix(length: Column) -> Column:
        return aggregate(
            F.slice("points", size("points") - length + 1, length),
            machine.initial,
            machine.advance,
        )

    def build_transition(entry: Column) -> Column:
        return struct(
            entry.alias("entry"),
            aggregate("points", entry, machine.advance).alias("exit"),
        )

    lengths = sequence(lit(0), least(size("points"), lit(_STRETCH)))
    exit_states = points.select(
        *keys,
        "block",
        array_distinct(transform(lengths, replay_suffix)).alias("endings")
    )
    entry_states = exit_states.withColumn(
        "entries", lag("endings").over(Window.partitionBy(*keys).orderBy("block"))
    )
    return entry_states.join(points, [*keys, "block"]).select(
        *keys, "block", transform("entries", build_transition).alias("phases")
    )
