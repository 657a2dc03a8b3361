"""Customers over time: dated states, monthly trends, and what came after a score.

A customer's state is the greatest of what each change adds to it (see
``changes``), so its history is a running maximum over its changes. Other events,
such as scores, can stand between the changes: they add nothing and read the state
at their own moment, and what comes next is a running minimum from the other side.
No score is ever paired with a change.

Running totals are taken in two steps. Every customer's months are summed up first
and the sums carried from month to month; then each month's rows are run through on
their own. So a customer with very many changes is spread over its months. Where the
customers with that many rows are known, only they take both steps: the rows of all
others are shuffled once and run through in one go.

Rows with states grow as they are sorted, so they lie in parts by their number rather
than by the size of what was shuffled.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import col_, is_exactly, pct_half_up, round_ratio
from churnlens.operators.changes import UPDATABLE, base_events, change_events, present, state_parts, value
from churnlens.operators.customers import distinct_customers

CUSTOMER_MONTH = ["customer_id", "month"]
EVENTS_A_TASK = 100_000
_DAY = 86_400_000_000  # microseconds
_AFTER_CHANGES = (1 << 63) - 1  # place of other events among changes of the same moment
_JOINED = {"max": F.greatest, "min": F.least,
           "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}


def month_number(micros: str | Column) -> Column:
    """Months since year 0 of a UTC time in microseconds."""
    day = F.date_from_unix_date(F.floor(col_(micros) / _DAY).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    """First day of the month with that number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def month_micros(number: Column) -> Column:
    """Start of the month with that number, UTC, in microseconds."""
    return F.unix_date(month_start(number)).cast("long") * _DAY


def timeline(subscribers: DataFrame, updates: DataFrame, columns: list[str] = UPDATABLE) -> DataFrame:
    """The extract's customers as events of month 0, then every change in its month, with the given columns."""
    base = base_events(subscribers, columns=columns).withColumn("month", F.lit(0))
    return base.unionByName(change_events(updates, columns=columns).withColumn("month", month_number("pos.t")))


def parts_for(*tables: DataFrame) -> int:
    """In how many parts the rows of these tables lie as events, with some ``EVENTS_A_TASK`` in each."""
    width = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(width, math.ceil(sum(t.count() for t in tables) / EVENTS_A_TASK))


def busy_customers(*tables: DataFrame) -> list[str]:
    """Customers with more than ``EVENTS_A_TASK`` rows in these tables together.

    Those with less than a thousandth of all rows may be left out, so the list stays
    short however large the tables are.
    """
    ids = reduce(DataFrame.unionByName, [t.select("customer_id") for t in tables]).where("customer_id IS NOT NULL")
    most = ids.agg(F.expr("approx_top_k(customer_id, 5000, 10000)")).first()[0]
    return [r["item"] for r in most or [] if r["count"] > EVENTS_A_TASK]


def accumulate(events: DataFrame, upto: dict[str, tuple[str, Column]], after: dict[str, tuple[str, Column]] | None = None,
               stretch: str = "month", parts: int | None = None, busy: list[str] | None = None) -> DataFrame:
    """Add totals over each customer's events in the order of ``pos``.

    ``upto`` names totals up to and with each row, ``after`` those of the rows after
    it, as (max, min or sum; column). ``stretch`` is a column that rises with ``pos``;
    a customer's rows are run through one stretch at a time. If ``busy`` customers are
    named, only theirs are, and the rows of others all at once. What is shuffled here
    lies in ``parts`` parts, if given. Events without customer or stretch are left out.
    """
    after = after or {}
    totals = upto | after
    valued = lambda rows: rows.select("*", *[part.alias(f"_{c}") for c, (_, part) in totals.items()])
    pieces = ["customer_id", stretch]
    if busy is None:
        dealt = stretched = valued(events)
    else:
        placed = events.where(F.col("customer_id").isNotNull() & F.col(stretch).isNotNull())
        if busy:
            is_busy = F.col("customer_id").isin(busy)
            placed = placed.withColumn("_stretch", F.when(is_busy, F.col(stretch)))
            pieces, stretch = ["customer_id", "_stretch"], "_stretch"
            stretched = valued(placed.where(is_busy))
        else:
            pieces, stretched = ["customer_id"], None
        dealt = valued(placed.repartition(*[parts] if parts else [], *pieces))

    def over(keys: list[str], order: str, last: int) -> dict[str, Column]:
        window = lambda by, end: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, end)
        own = "" if order == stretch else "_"
        return ({c: getattr(F, kind)(own + c).over(window(F.asc(order), last)) for c, (kind, _) in upto.items()}
                | {c: getattr(F, kind)(own + c).over(window(F.desc(order), -1)) for c, (kind, _) in after.items()})

    if stretched is not None:
        sums = stretched.groupBy(*pieces).agg(*[getattr(F, kind)(f"_{c}").alias(c) for c, (kind, _) in totals.items()])
        sums = sums.repartition(parts, "customer_id") if parts else sums
        carried = sums.select(*pieces, *[total.alias(f"_carried_{c}") for c, total in over(["customer_id"], stretch, -1).items()])
        dealt = dealt.join(carried, pieces, "inner" if busy is None else "left")
    carried_in = lambda c: F.col(f"_carried_{c}") if stretched is not None else F.lit(None)
    return dealt.select(*events.columns, *[
        _JOINED[totals[c][0]](total, carried_in(c)).alias(c) for c, total in over(pieces, "pos", 0).items()])


def subscriber_history(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer and period, from one of its changes to the next.

    Of changes at the same moment only the state after the last one shows. A deleted
    customer has no row until an upsert creates it again.
    """
    parts = parts_for(subscribers, updates)
    events = timeline(subscribers, updates).repartition(parts, *CUSTOMER_MONTH)
    following = F.lead("pos.t").over(Window.partitionBy(*CUSTOMER_MONTH).orderBy("pos"))
    events = events.withColumn("_shown", (F.col("op") == "upsert") & (F.coalesce(following > F.col("pos.t"), F.lit(True))))
    states = accumulate(events, {c: ("max", part) for c, part in state_parts().items()}
                        | {"version": ("sum", F.col("_shown").cast("int"))}, {"next": ("min", F.col("pos.t"))}, parts=parts)
    return states.where("_shown").select(
        "customer_id", F.col("version").cast("int").alias("version"),
        F.when(F.col("change_id").isNotNull(), F.timestamp_micros("pos.t")).alias("valid_from"),
        F.timestamp_micros("next").alias("valid_to"), *[value(c).alias(c) for c in UPDATABLE],
        F.col("last.id").alias("last_change_id"))


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customers as they stood at a moment, from their history."""
    at = F.lit(moment)
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("version", "valid_from", "valid_to")


def staying() -> Column:
    """Whether a state row's customer exists and hasn't left."""
    return present() & ~is_exactly(value("churn"), "Yes")


def monthly_trend(subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """Active customers, their monthly revenue, gains, losses and churn rate at the end of every month.

    Each customer gives one row per month in which it changed, so what it adds to a
    month is the step from its last state. Steps summed over the calendar, months
    without changes included, give the totals.
    """
    events = timeline(subscribers, updates)
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    parts = state_parts(["churn", "monthly_charges"])
    ends = events.groupBy(*CUSTOMER_MONTH).agg(*[F.max(part).alias(c) for c, part in parts.items()])
    ends = ends.select(*CUSTOMER_MONTH, *[F.max(c).over(upto).alias(c) for c in parts])
    ends = ends.select(*CUSTOMER_MONTH, staying().cast("int").alias("active"),
                       F.when(staying(), value("monthly_charges")).alias("charge"))
    before = Window.partitionBy("customer_id").orderBy("month")
    none = F.lit(0).cast("decimal(8,2)")
    steps = ends.select(
        "month", (F.col("active") - F.lag("active", 1, 0).over(before)).alias("step"),
        (F.coalesce("charge", none) - F.coalesce(F.lag("charge").over(before), none)).alias("revenue"))
    months = steps.groupBy("month").agg(F.count_if(F.col("step") == 1).alias("gained"), F.count_if(F.col("step") == -1).alias("lost"),
                                        F.sum("revenue").alias("revenue"))
    bounds = updates.agg(F.min(month_number(F.unix_micros("changed_at"))).alias("first"),
                         F.max(month_number(F.unix_micros("changed_at"))).alias("last")).where("first IS NOT NULL")
    calendar = bounds.select(F.explode(F.concat(F.array(F.lit(0)), F.sequence("first", "last"))).alias("month"))
    # From here on there is one row per calendar month.
    total = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    out = calendar.join(months, "month", "left").select(
        "month", F.coalesce("gained", zero).alias("gained"), F.coalesce("lost", zero).alias("lost"),
        F.sum(F.coalesce("gained", zero) - F.coalesce("lost", zero)).over(total).alias("active_customers"),
        F.coalesce(F.sum("revenue").over(total), zero).cast("decimal(18,2)").alias("monthly_revenue"))
    previous = F.col("active_customers") - F.col("gained") + F.col("lost")
    return out.where("month > 0").select(
        month_start(F.col("month")).alias("month"), "active_customers", "monthly_revenue", "lost", "gained",
        pct_half_up(F.col("lost"), previous).alias("churn_pct")).orderBy("month")


def _left_after(events: DataFrame, moments: DataFrame, tables: list[DataFrame], upto: dict | None = None) -> DataFrame:
    """Events ``moments`` (customer_id, t, other columns) with their customer's state and ``left_at``, when it next left.

    ``tables`` are those that the events and moments come from.
    """
    others = [c for c in moments.columns if c not in ("customer_id", "t")]
    probes = moments.select(
        "customer_id", F.struct("t", F.lit(_AFTER_CHANGES).alias("i")).alias("pos"), month_number("t").alias("month"),
        F.lit("probe").alias("op"), *others)
    rows = events.unionByName(probes, allowMissingColumns=True)
    left = F.when((F.col("op") == "upsert") & is_exactly("churn", "Yes") & F.col("change_id").isNotNull(), F.col("pos.t"))
    states = {c: ("max", part) for c, part in state_parts(["churn"]).items()}
    return accumulate(rows, states | (upto or {}), {"left_at": ("min", left)}, parts=parts_for(*tables),
                      busy=busy_customers(*tables)).where("op = 'probe'")


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _last_change(updates: DataFrame) -> int:
    return updates.agg(F.max(F.unix_micros("changed_at"))).first()[0] or -(1 << 62)


def score_backtest(subscribers: DataFrame, updates: DataFrame, scores: DataFrame,
                   horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Share of scored customers who left within the horizon, beside what was predicted, by model version and tier.

    A score counts if its customer had not left when it was made and the change feed
    covers the whole horizon.
    """
    events = timeline(subscribers, updates, ["churn"])
    moments = scores.where(F.unix_micros("scored_at") + _micros(horizon) <= _last_change(updates)).select(
        "customer_id", F.unix_micros("scored_at").alias("t"), "model_version", "risk_tier", "churn_probability")
    counted = _left_after(events, moments, [subscribers, updates, scores]).where(staying())
    left = F.coalesce(F.col("left_at") <= F.col("pos.t") + _micros(horizon), F.lit(False))
    sums = counted.groupBy("model_version", "risk_tier").agg(
        F.count("*").alias("scores"), F.count_if(left).alias("churned"), F.sum("churn_probability").alias("p"))
    return sums.select("model_version", "risk_tier", "scores", "churned", pct_half_up("churned", "scores").alias("observed_pct"),
                       round_ratio(F.col("p") * 10_000 * 100, F.col("scores") * 10_000).alias("predicted_pct"))


def action_lift(subscribers: DataFrame, updates: DataFrame, scores: DataFrame, actions: DataFrame,
                window: dt.timedelta = dt.timedelta(days=30), horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Who left after a score, contacted within ``window`` of it or not, by risk tier.

    Each score is looked at once ``window`` has passed, among customers still there.
    """
    events = timeline(subscribers, updates, ["churn"])
    # An action counts from the end of its day, so that one on the day of the checkpoint comes after it.
    end = (F.unix_date("action_date").cast("long") + 1) * _DAY
    contacts = actions.select("customer_id", "action_date").distinct().select(
        "customer_id", F.struct(end.alias("t"), F.lit(0).cast("long").alias("i")).alias("pos"), month_number(end).alias("month"),
        F.lit("action").alias("op"), F.unix_date("action_date").alias("day"))
    moments = scores.where(F.unix_micros("scored_at") + _micros(window + horizon) <= _last_change(updates)).select(
        "customer_id", (F.unix_micros("scored_at") + _micros(window)).alias("t"), "risk_tier",
        F.floor(F.unix_micros("scored_at") / _DAY).alias("scored_day"))
    counted = _left_after(events.unionByName(contacts, allowMissingColumns=True), moments,
                          [subscribers, updates, scores, actions], {"contacted_on": ("max", F.col("day"))}).where(staying())
    contacted = F.coalesce(F.col("contacted_on") >= F.col("scored_day"), F.lit(False))
    left = F.coalesce(F.col("left_at") <= F.col("pos.t") + _micros(horizon), F.lit(False))
    sums = counted.groupBy("risk_tier").agg(
        F.count_if(contacted).alias("contacted"), F.count_if(contacted & left).alias("contacted_left"),
        F.count_if(~contacted).alias("uncontacted"), F.count_if(~contacted & left).alias("uncontacted_left"))
    a, b = F.col("uncontacted").cast("decimal(19,0)"), F.col("contacted").cast("decimal(19,0)")
    gap = F.col("uncontacted_left") * b - F.col("contacted_left") * a
    return sums.withColumn("points_saved", round_ratio(gap * 100, a * b))


def observed_months(updates: DataFrame, horizon: dt.timedelta) -> tuple[int | None, int | None]:
    """Numbers of the first and last month whose start has changes before it and the whole horizon after it."""
    return updates.agg(F.min(month_number(F.unix_micros("changed_at"))) + 1,
                       F.max(month_number(F.unix_micros("changed_at") - _micros(horizon)))).first()


def _true_and_known(events: DataFrame) -> DataFrame:
    """Customers' true and known states from each month start that brought news to the ``next``, and when they left after it."""
    # A change is seen from the first month start at or after it, the extract from the beginning.
    seen = lambda micros: month_number(micros - 1) + 1
    when = lambda true, known, month: F.struct(F.lit(true).alias("true"), F.lit(known).alias("known"), month.alias("month"))
    events = events.select("*", F.inline(F.when(F.col("change_id").isNull(), F.array(when(True, True, F.lit(0)))).otherwise(F.array(
        when(True, False, seen(F.col("pos.t"))), when(False, True, seen(F.greatest("pos.t", F.unix_micros("loaded_at"))))))))
    states = {f"{kind}_{c}": F.when(F.col(kind), part) for kind, columns in (("true", ["churn"]), ("known", UPDATABLE))
              for c, part in state_parts(columns).items()}
    left = F.when(F.col("true") & (F.col("op") == "upsert") & is_exactly("churn", "Yes") & F.col("change_id").isNotNull(), F.col("pos.t"))
    months = events.groupBy(*CUSTOMER_MONTH).agg(*[F.max(part).alias(c) for c, part in states.items()], F.min(left).alias("left_at"))
    order = Window.partitionBy("customer_id").orderBy("month")
    later = Window.partitionBy("customer_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    return months.select(
        *CUSTOMER_MONTH, *[F.max(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in states],
        F.min("left_at").over(later).alias("left_at"), F.lead("month").over(order).alias("next"))


def examples(subscribers: DataFrame, updates: DataFrame, horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """Customers as known at past month starts, labelled by whether they left within the horizon.

    A late change belongs to a customer's true state from when it happened, but to the
    known one only from when it arrived. Both are carried from month to month, with one
    row per customer and month that brought news, and only then spread over the months.
    """
    first, last = observed_months(updates, horizon)
    changes = change_events(updates.where("change_id IS NOT NULL"), columns=[*UPDATABLE, "loaded_at"])
    events = base_events(subscribers).unionByName(changes, allowMissingColumns=True)
    busy = busy_customers(subscribers, updates)
    is_busy = F.coalesce(F.col("customer_id").isin(busy), F.lit(False))
    # What fits into one task isn't spread over many.
    parts = parts_for(subscribers, updates) if subscribers.count() + updates.count() > EVENTS_A_TASK else 1
    # Events dealt out by customer need no further shuffle. Those of busy customers are first summed up by month where they lie.
    carried = _true_and_known(events.where(~is_busy).repartition(parts, "customer_id"))
    if busy:
        carried = carried.unionByName(_true_and_known(events.where(is_busy)))

    def state(kind: str, columns: list[str]) -> list[Column]:
        return [F.col(f"{kind}_{c}").alias(c) for c in state_parts(columns)]

    there = carried.select("customer_id", "month", "next", "left_at", F.struct(*state("true", ["churn"])).alias("true"),
                           *state("known", UPDATABLE)).where(staying())
    known = there.select("customer_id", "month", "next", "left_at", "true.*",
                         *[value(c).alias(f"_{c}") for c in UPDATABLE if c != "churn"]).where(staying())
    start, end = F.greatest("month", F.lit(first)), F.least(F.col("next") - 1, F.lit(last))
    spread = known.where(start <= end).withColumn("month", F.explode(F.sequence(start, end)))
    at = month_micros(F.col("month"))
    return spread.select(F.timestamp_micros(at).alias("observed_at"), "customer_id",
                         *[F.col(f"_{c}").alias(c) for c in UPDATABLE if c != "churn"],
                         F.coalesce((F.col("left_at") <= at + _micros(horizon)).cast("int"), F.lit(0)).alias("label"))


def survival_curve(subscribers: DataFrame) -> DataFrame:
    """Estimated share of customers still subscribed after each month of tenure, per contract (Kaplan-Meier)."""
    counts = (distinct_customers(subscribers, ["contract", "tenure", "churn"]).where("tenure >= 0").groupBy("contract", "tenure")
              .agg(F.count("*").alias("n"), F.count_if(is_exactly("churn", "Yes")).alias("left_count")))
    # One row per contract and month of tenure from here on.
    longer = Window.partitionBy("contract").orderBy(F.desc("tenure"))
    upto = Window.partitionBy("contract").orderBy("tenure")
    return (counts.withColumn("at_risk", F.sum("n").over(longer))
            .withColumn("survival", F.product(1 - F.col("left_count") / F.col("at_risk")).over(upto))
            .select("contract", "tenure", "at_risk", "left_count", "survival"))
