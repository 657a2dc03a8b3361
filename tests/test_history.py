"""Customers over time against a plain replay of their changes, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from churnlens.operators import history
from churnlens.operators.changes import UPDATABLE, merge_updates
from churnlens.sources.tables import SCHEMAS

UTC = dt.timezone.utc
START = dt.datetime(2025, 1, 20, tzinfo=UTC)
DAYS = dt.timedelta(days=90)
TIERS = ["Low Risk", "High Risk"]


@pytest.fixture(scope="module")
def tables(spark):
    """Few customers with many changes: shared moments, late and repeated ones, deletes, month starts, a busy customer."""
    draw = random.Random(11)

    def moment():
        t = START + dt.timedelta(hours=draw.randrange(24 * 400))
        return t.replace(day=1, hour=0) if draw.random() < 0.2 else t

    some = lambda *values: draw.choice(values)
    base = {f"c{i}": (some(1, 2, None), "One year", "DSL", "Mailed check", some(Decimal("20.50"), None), " ", some("Yes", "No", None))
            for i in range(12)}
    changes = []
    for i in range(260):
        customer = "c3" if i % 3 == 0 else f"c{draw.randrange(16)}"
        at, op = moment(), some("upsert", "upsert", "upsert", "delete")
        values = (some(5, None), some("Two year", None), None, None, some(Decimal("99.00"), None), some("1.5", None),
                  some("Yes", "No", "No", "yes", None)) if op == "upsert" else (None,) * 7
        changes.append((i, customer, op, at, at + dt.timedelta(days=some(0, 0, 0, 25)), *values))
    scores = [(i, f"c{draw.randrange(16)}", Decimal("0.1234") * some(1, 2), Decimal("1.0"), some(*TIERS), some("v1", "v2"),
               some(moment(), moment(), None)) for i in range(400)]
    actions = [(i, f"c{draw.randrange(16)}", "Escalation", moment().date(), None, None, None) for i in range(60)]
    frame = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)
    subscribers = [(k, None, None, None, None, v[0], *(None,) * 2, v[2], *(None,) * 6, v[1], None, *v[3:], None) for k, v in base.items()]
    return {"base": base, "changes": changes, "scores": scores, "actions": actions,
            "subscribers": frame("subscribers", subscribers + subscribers[:3]),
            "updates": frame("subscriber_updates", changes + changes[:9]), "score_rows": frame("customer_risk_scores", scores),
            "action_rows": frame("retention_actions", actions + [(900 + a[0], *a[1:]) for a in actions[:5]])}


def replay(tables, upto, known=None):
    """Customers after all changes made by ``upto`` and loaded by ``known``: seven values and the last change."""
    now = {k: [*v, None] for k, v in tables["base"].items()}
    for number, customer, op, at, loaded, *values in sorted(tables["changes"], key=lambda c: (c[3], c[0])):
        if at > upto or (known and loaded > known):
            continue
        if op == "delete":
            now.pop(customer, None)
            continue
        state = now.setdefault(customer, [None] * 8)
        for i, v in enumerate(values):
            state[i] = v if v is not None else state[i]
        state[7] = number
    return {k: tuple(v) for k, v in now.items()}


def left_after(tables, customer, at, span=DAYS):
    return any(c[1] == customer and c[2] == "upsert" and c[-1] == "Yes" and at < c[3] <= at + span for c in tables["changes"])


def utc(t):
    return t and t.replace(tzinfo=UTC)


def test_history_holds_every_state(tables):
    rows = history.subscriber_history(tables["subscribers"], tables["updates"]).collect()
    moments = sorted({c[3] for c in tables["changes"]})
    for at in [START - DAYS, *moments, *(m + dt.timedelta(minutes=1) for m in moments)]:
        shown = [r for r in rows if (r.valid_from is None or utc(r.valid_from) <= at) and (r.valid_to is None or utc(r.valid_to) > at)]
        assert len(shown) == len({r.customer_id for r in shown})
        assert {r.customer_id: (*[r[c] for c in UPDATABLE], r.last_change_id) for r in shown} == replay(tables, at)
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.version)):
        by_customer.setdefault(r.customer_id, []).append(r)
    for customer, own in by_customer.items():
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert all(a.valid_to <= b.valid_from for a, b in zip(own, own[1:]))
        own_moments = {c[3] for c in tables["changes"] if c[1] == customer}
        assert {utc(r.valid_to) for r in own} - {None} <= own_moments


def test_open_periods_are_the_merged_table(tables):
    rows = history.subscriber_history(tables["subscribers"], tables["updates"])
    merged = merge_updates(tables["subscribers"], tables["updates"])
    last = rows.where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0
    then = dt.datetime(2025, 8, 1, tzinfo=UTC)
    seen = history.as_of(rows, then)
    assert seen.exceptAll(merge_updates(tables["subscribers"], tables["updates"], then)).count() == 0


def month_starts(first, last):
    at = dt.datetime(first.year, first.month, 1, tzinfo=UTC)
    while at <= last:
        yield at
        at = (at + dt.timedelta(days=32)).replace(day=1)


def test_monthly_trend(tables):
    times = [c[3] for c in tables["changes"]]
    active = lambda state: {k: v for k, v in state.items() if v[6] != "Yes"}
    previous, expected = active({k: (*v, None) for k, v in tables["base"].items()}), []
    for month in month_starts(min(times), max(times)):
        end = (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(microseconds=1)
        now = active(replay(tables, end))
        lost = len(previous.keys() - now.keys())
        expected.append((month.date(), len(now), sum((v[4] or Decimal(0) for v in now.values()), Decimal(0)), lost,
                         len(now.keys() - previous.keys()), len(previous)))
        previous = now
    found = history.monthly_trend(tables["subscribers"], tables["updates"]).collect()
    assert [tuple(r)[:5] for r in found] == [e[:5] for e in expected]
    assert all(abs(r.churn_pct - 100 * e[3] / e[5]) < 0.00501 for r, e in zip(found, expected))


def _counted(tables, wait=dt.timedelta(0)):
    latest = max(c[3] for c in tables["changes"])
    for score in tables["scores"]:
        if score[6] and score[6] + wait + DAYS <= latest:
            state = replay(tables, score[6] + wait).get(score[1])
            if state and state[6] != "Yes":
                yield score, left_after(tables, score[1], score[6] + wait)


def test_backtest(tables):
    expected = {}
    for score, left in _counted(tables):
        row = expected.setdefault((score[5], score[4]), [0, 0, Decimal(0)])
        row[0], row[1], row[2] = row[0] + 1, row[1] + left, row[2] + score[2]
    found = history.score_backtest(tables["subscribers"], tables["updates"], tables["score_rows"]).collect()
    assert {(r.model_version, r.risk_tier): (r.scores, r.churned) for r in found} == {k: tuple(v[:2]) for k, v in expected.items()}
    for r in found:
        n, left, p = expected[r.model_version, r.risk_tier]
        assert abs(r.observed_pct - 100 * left / n) < 0.00501 and abs(r.predicted_pct - 100 * float(p) / n) < 0.00501


def test_action_lift(tables):
    wait, expected = dt.timedelta(days=30), {}
    for score, left in _counted(tables, wait):
        contacted = any(a[1] == score[1] and score[6].date() <= a[3] < (score[6] + wait).date() for a in tables["actions"])
        row = expected.setdefault(score[4], [0, 0, 0, 0])
        row[0 if contacted else 2] += 1
        row[1 if contacted else 3] += left
    found = history.action_lift(tables["subscribers"], tables["updates"], tables["score_rows"], tables["action_rows"]).collect()
    assert {r.risk_tier: list(r)[1:5] for r in found} == expected
    for r in found:
        gap = 100 * (r.uncontacted_left / r.uncontacted - r.contacted_left / r.contacted)
        assert abs(r.points_saved - gap) < 0.00501


def test_examples_know_only_what_had_arrived(tables):
    times, expected = [c[3] for c in tables["changes"]], set()
    for at in month_starts(min(times), max(times)):
        if at > min(times) and at + DAYS <= max(times):
            known = replay(tables, at, known=at)
            for customer, state in replay(tables, at).items():
                if state[6] != "Yes" and customer in known and known[customer][6] != "Yes":
                    expected.add((at, customer, *known[customer][:6], int(left_after(tables, customer, at))))
    found = [(utc(r[0]), *r[1:]) for r in history.examples(tables["subscribers"], tables["updates"]).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_examples_shuffle_events_once_and_sum_up_busy_customers_first(spark, tables, monkeypatch):
    """Made-up rows are added: changes of no customer, and copies that were loaded again later."""
    added = [(900 + i, None, *c[2:]) for i, c in enumerate(tables["changes"][:30])]
    added += [(*c[:4], c[4] + dt.timedelta(days=40), *c[5:]) for c in tables["changes"][:30]]
    updates = tables["updates"].unionByName(spark.createDataFrame(added, SCHEMAS["subscriber_updates"]))
    monkeypatch.setattr(history, "EVENTS_A_TASK", 200)
    found = history.examples(tables["subscribers"], updates)
    # One shuffle for each table with repeated rows, one for all events.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    expected = Counter(found.collect())
    assert {r for r in expected if r.customer_id} == set(history.examples(tables["subscribers"], tables["updates"]).collect())
    assert any(r.customer_id is None for r in expected)
    monkeypatch.setattr(history, "EVENTS_A_TASK", 70)
    assert history.busy_customers(tables["subscribers"], updates) == ["c3"]
    assert Counter(history.examples(tables["subscribers"], updates).collect()) == expected


def test_survival_by_hand(spark):
    rows = [("a", 1, "Yes"), ("b", 2, "No"), ("c", 3, "Yes"), ("d", None, "Yes"), ("e", -1, "No"), ("f", 2, None)]
    frame = spark.createDataFrame([(k, t, "One year" if k != "f" else None, c) for k, t, c in rows + rows[:1]],
                                  "customer_id string, tenure int, contract string, churn string")
    found = {(r.contract, r.tenure): (r.at_risk, r.left_count, round(r.survival, 4)) for r in history.survival_curve(frame).collect()}
    assert found == {("One year", 1): (3, 1, 0.6667), ("One year", 2): (2, 0, 0.6667), ("One year", 3): (1, 1, 0.0), (None, 2): (1, 0, 1.0)}


def test_no_changes(spark, tables):
    none = tables["updates"].limit(0)
    assert history.subscriber_history(tables["subscribers"], none).count() == 12
    for made in (history.monthly_trend(tables["subscribers"], none), history.examples(tables["subscribers"], none),
                 history.score_backtest(tables["subscribers"], none, tables["score_rows"])):
        assert made.count() == 0


@pytest.mark.parametrize("job", ["score_backtest", "action_lift"])
def test_scores_lie_in_parts_by_their_number(tables, monkeypatch, job):
    parts, left_after = [], history._left_after

    def counted(*args):
        rows = left_after(*args)
        parts.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(history, "EVENTS_A_TASK", 50)
    monkeypatch.setattr(history, "_left_after", counted)
    logs = [tables["score_rows"], tables["action_rows"]][:2 if job == "action_lift" else 1]
    getattr(history, job)(tables["subscribers"], tables["updates"], *logs)
    rows = sum(t.count() for t in (tables["subscribers"], tables["updates"], *logs))
    assert parts == [-(-rows // 50)]


@pytest.mark.parametrize("job", ["score_backtest", "action_lift"])
def test_events_are_shuffled_once_and_busy_customers_by_months(spark, tables, monkeypatch, job):
    """Made-up scores of no customer are added; they count nowhere."""
    nobody = spark.createDataFrame([(900 + i, None, *s[2:]) for i, s in enumerate(tables["scores"][:9])], SCHEMAS["customer_risk_scores"])
    given = [tables["subscribers"], tables["updates"], tables["score_rows"].unionByName(nobody), tables["action_rows"]]
    made = lambda: getattr(history, job)(*given[:4 if job == "action_lift" else 3])
    # One shuffle for each table with repeated rows, one for all events, one for the groups.
    assert made()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == (5 if job == "action_lift" else 4)
    expected = sorted(made().collect())
    monkeypatch.setattr(history, "EVENTS_A_TASK", 70)
    assert "c3" in history.busy_customers(*given)
    assert sorted(made().collect()) == expected


def test_periods_lie_in_parts_by_their_number(tables, monkeypatch):
    monkeypatch.setattr(history, "EVENTS_A_TASK", 20)
    rows = tables["subscribers"].count() + tables["updates"].count()
    assert history.subscriber_history(tables["subscribers"], tables["updates"]).rdd.getNumPartitions() == -(-rows // 20)
