"""Which machines a task may run on, by its placement constraints.

Pairing tasks with machines would grow with both.  Instead each distinct
constraint is matched with the machines once for every state that its attribute
was in, giving a set of machines as bits.  Tasks with the same constraints at the
same states share one intersection of these sets.

How values compare:

- EQUAL and NOT_EQUAL compare text.  Without a value, they ask for machines that
  lack the attribute, or have it.
- LESS_THAN and GREATER_THAN compare whole numbers.  A machine whose value is
  missing or no number does not qualify.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.asof import asof_join, validity_intervals
from taskpulse.operators.lifecycle import TASK_KEY
from taskpulse.operators.ordered import ordered_buckets, with_scan
from taskpulse.operators.planning import machine_spans

EQUAL, NOT_EQUAL, LESS_THAN, GREATER_THAN = range(4)
#: Being in the cluster is treated as one more attribute, which every task asks for.
PRESENCE = ""
LANE_BITS = 63
ITEM = ("comparison_operator", "attribute_name", "attribute_value", "state")


def attribute_spans(machine_attributes: DataFrame, machine_events: DataFrame) -> DataFrame:
    """``machine_ID, attribute_name, value, valid_from, valid_to``, with presence among the attributes."""
    latest = F.max(F.struct("attribute_deleted", "attribute_value"))
    known = validity_intervals(machine_attributes, ["machine_ID", "attribute_name"], "time", {"latest": latest})
    held = known.where(~F.col("latest.attribute_deleted")).select(
        "machine_ID", "attribute_name", F.col("latest.attribute_value").alias("value"), "valid_from", "valid_to"
    )
    present = machine_spans(machine_events).select("machine_ID", F.lit(PRESENCE), F.lit(PRESENCE), "start", "stop")
    return held.union(present)


def _machine_sets(items: DataFrame, spans: DataFrame) -> DataFrame:
    """Per item and lane of 63 machines, those that qualify or, for ``excludes``, those that do not, as bits."""
    machines = ordered_buckets(spans.select("machine_ID").distinct(), ["machine_ID"])
    numbers = with_scan(machines, ["machine_ID"], ["machine_ID"]).select("machine_ID", "seq")
    held = spans.join(numbers, "machine_ID")
    wanted, number = F.col("attribute_value"), lambda c: F.col(c).try_cast("long")
    same = wanted.isNull() | (F.col("value") == wanted)
    fits = (
        F.when(F.col("comparison_operator") == LESS_THAN, number("value") < number("attribute_value"))
        .when(F.col("comparison_operator") == GREATER_THAN, number("value") > number("attribute_value"))
        .otherwise(same)
    )
    current = (F.col("valid_from") <= F.col("state")) & (F.col("valid_to").isNull() | (F.col("state") < F.col("valid_to")))
    bit = F.expr(f"shiftleft(1L, CAST(seq % {LANE_BITS} AS INT))")
    lane = F.floor(F.col("seq") / LANE_BITS).alias("lane")
    return items.join(held, "attribute_name").where(current & fits).groupBy(*ITEM, lane).agg(F.bit_or(bit).alias("bits"))


def constraint_eligible_machines(task_constraints: DataFrame, machine_attributes: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per task and time of its constraints: how many it has, and how many machines in the cluster met them all then."""
    task = (*TASK_KEY, "time")
    asked = task_constraints.select(*task, *ITEM[:3]).distinct()
    present = asked.select(*task).distinct().select(*task, F.lit(EQUAL), F.lit(PRESENCE), F.lit(PRESENCE))
    spans = attribute_spans(machine_attributes, machine_events)
    changes = machine_attributes.select("attribute_name", "time").union(machine_events.select(F.lit(PRESENCE), "time"))
    states = validity_intervals(changes, ["attribute_name"], "time", {"state": F.max("time")})
    placed = asof_join(asked.union(present), states, ["attribute_name"], "time")
    tasks = placed.groupBy(*task).agg(F.sort_array(F.collect_list(F.struct(*ITEM))).alias("asked"))

    sets = tasks.select("asked").distinct()
    items = sets.select("asked", F.explode("asked").alias("item")).select("asked", "item.*")
    operator, no_value = F.col("comparison_operator"), F.col("attribute_value").isNull()
    excludes = ((operator == EQUAL) & no_value) | ((operator == NOT_EQUAL) & ~no_value)
    found = _machine_sets(items.select(*ITEM).distinct(), spans)
    same = [items[c].eqNullSafe(found[c]) for c in ITEM]
    lanes = items.withColumn("excludes", excludes).join(found, same).select("asked", "excludes", "lane", "bits")
    lanes = lanes.groupBy("asked", "lane").agg(
        F.count_if(~F.col("excludes")).alias("sets"),
        F.bit_and(F.when(~F.col("excludes"), F.col("bits"))).alias("in"),
        F.coalesce(F.bit_or(F.when(F.col("excludes"), F.col("bits"))), F.lit(0).cast("long")).alias("out"),
    )
    needed = items.groupBy("asked").agg(F.count_if(~excludes).alias("needed"))
    # A lane without a row for some set has no machine in that set.
    whole = lanes.join(needed, "asked").where(F.col("sets") == F.col("needed"))
    eligible = whole.groupBy("asked").agg(F.sum(F.bit_count(F.col("in").bitwiseAND(F.bitwise_not("out")))).alias("eligible"))
    return tasks.join(eligible, "asked", "left").select(
        *task,
        (F.size("asked") - 1).cast("long").alias("constraints"),
        F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible_machines"),
    )
