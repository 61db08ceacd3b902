"""Mobility: where people are by time of day, and how congested roads are.

Cell pings become (user, day type, half-hour slot, cell) visit counts; the
dominant cell of each (user, day type, slot) is picked by an aggregate
(``min`` over ``(-count, cell)``), not a sorted window, so ties and hot users
cost one partial aggregation.  Road readings become rounded mean levels per
(link, day type, hour) and a per-link profile string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.math import round_half_up
from strata.functions.numbering import dense_index, next_in_order
from strata.functions.time import half_hour_slot, weekday_flag


def time_slots(pings: DataFrame) -> DataFrame:
    """Weekday flag and half-hour slot of every parsed ping."""
    return pings.select("user_id", "ts", "cell_id", weekday_flag("ts").alias("work_flag"),
                        half_hour_slot("ts").alias("slot"))


def slot_visits(slotted: DataFrame) -> DataFrame:
    """Pings per (user, day type, slot, cell), repeats included."""
    return slotted.groupBy("user_id", "work_flag", "slot", "cell_id").agg(F.count(F.lit(1)).cast("long").alias("n"))


def dominant_cell(visits: DataFrame) -> DataFrame:
    """The most visited cell of each (user, day type, slot); ties go to the lowest cell id."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("cell_id").alias("cell_id")))
    return visits.groupBy("user_id", "work_flag", "slot").agg(best.alias("_b")).select(
        "user_id", "work_flag", "slot", F.col("_b.cell_id").alias("cell_id"), (-F.col("_b.neg_n")).alias("n")
    )


def trajectories(dominant: DataFrame) -> DataFrame:
    """``slot:cell`` entries of the observed slots, in slot order, joined by ``;``.

    A (user, day type) list holds at most 48 slots.
    """
    entries = F.sort_array(F.collect_list(F.struct("slot", "cell_id")))
    return dominant.groupBy("user_id", "work_flag").agg(entries.alias("_e")).select(
        "user_id", "work_flag",
        F.array_join(F.transform("_e", lambda e: F.concat(e["slot"], F.lit(":"), e["cell_id"].cast("string"))), ";")
        .alias("trajectory"),
    )


def cell_dictionary(dominant: DataFrame) -> DataFrame:
    """Distinct dominant cells numbered densely from 1 in ascending cell id."""
    return dense_index(dominant, ["cell_id"], "code", start=1)


def cell_moves(pings: DataFrame) -> DataFrame:
    """Moves and distinct movers per (day type, cell left, cell entered), from parsed pings.

    A user's pings are taken in order of time, then cell; two neighbours in
    different cells are a move on the day of the later one.  Moves are counted
    per user first, so counting the movers needs no distinct.
    """
    steps = next_in_order(pings.select("user_id", "ts", "cell_id"), ["user_id"], ["ts", "cell_id"], ["ts", "cell_id"])
    per_user = steps.filter(F.col("next_cell_id") != F.col("cell_id")).groupBy(
        weekday_flag("next_ts").alias("work_flag"), F.col("cell_id").alias("from_cell"),
        F.col("next_cell_id").alias("to_cell"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("work_flag", "from_cell", "to_cell").agg(
        F.sum("n").cast("long").alias("n_moves"), F.count(F.lit(1)).cast("long").alias("n_users"))


def home_work_cells(pings: DataFrame) -> DataFrame:
    """Each user's most visited cell on weekday nights (22 to 6) and in weekday office hours (9 to 18).

    Ties go to the lowest cell id; a cell is null without a ping in its hours.
    """
    hour, weekday = F.hour("ts"), weekday_flag("ts") == 1
    visits = pings.groupBy("user_id", "cell_id").agg(
        F.count_if(weekday & ((hour >= 22) | (hour < 6))).alias("night"),
        F.count_if(weekday & hour.between(9, 17)).alias("office"))

    def most(count: str) -> Column:
        return F.min(F.when(F.col(count) > 0, F.struct(-F.col(count), F.col("cell_id"))))["cell_id"]

    return visits.groupBy("user_id").agg(most("night").alias("home_cell"), most("office").alias("work_cell"))


def congestion_slots(readings: DataFrame) -> DataFrame:
    """Mean level per (link, day type, hour) rounded half up, over rows with all four fields."""
    rows = readings.filter(
        F.col("link_id").isNotNull() & F.col("work_flag").isNotNull() & F.col("hour").isNotNull()
        & F.col("level").isNotNull()
    )
    return rows.groupBy("link_id", "work_flag", "hour").agg(
        round_half_up(F.avg(F.col("level").cast("double"))).cast("int").alias("level")
    )


def congestion_from_sums(sums: DataFrame) -> DataFrame:
    """Rounded mean level from kept (link, day type, hour, level_sum, n) totals."""
    return sums.select("link_id", "work_flag", "hour",
                       round_half_up(F.col("level_sum").cast("double") / F.col("n")).cast("int").alias("level"))


def congestion_profile(slots: DataFrame) -> DataFrame:
    """Per link, ``work_flag:level`` entries ordered by numeric hour then day type, joined by ``;``."""
    entries = F.sort_array(F.collect_list(F.struct("hour", "work_flag", "level")))
    return slots.groupBy("link_id").agg(entries.alias("_e")).select(
        "link_id",
        F.array_join(
            F.transform("_e", lambda e: F.concat(e["work_flag"].cast("string"), F.lit(":"), e["level"].cast("string"))),
            ";",
        ).alias("profile"),
    )
