"""Networks, forecasts, spikes and changes on small tables made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from retail_audit.operators import changes, networks, report
from retail_audit.operators.movements import MOVEMENTS_SCHEMA
from retail_audit.plans import audit_jobs as A

DAY = dt.datetime(2025, 1, 1)


def movements(spark, rows):
    """Movements from (kind, sku, store, user_id, event_ts); row ids follow the order."""
    ranks = {"return": 0, "adjustment": 1, "cancellation": 2}
    full = [(ranks[k], i, sku, store, user, ts, None, None, None, k) for i, (k, sku, store, user, ts) in enumerate(rows, 1)]
    return spark.createDataFrame(full, MOVEMENTS_SCHEMA)


def plain_networks(rows):
    counts = Counter(user for *_, user, _ in rows if user is not None)
    cells = defaultdict(set)
    for _, sku, store, user, ts in rows:
        if None not in (sku, store, user, ts) and counts[user] >= 3:
            cells[sku, store, ts.date()].add(user)
    linked = defaultdict(set)
    for own in cells.values():
        for user in own:
            linked[user] |= own - {user}
    found = {}
    for user in [u for u in linked if linked[u]]:
        reached, new = {user}, {user}
        while new:
            new = set().union(*(linked[u] for u in new)) - reached
            reached |= new
        found[user] = (min(reached), len(linked[user]), len(reached))
    return found


@pytest.mark.parametrize("max_subset_cells, block_members", [(5, 4096), (2, 3), (0, 2)])
def test_networks_equal_all_pairs(spark, max_subset_cells, block_members):
    rng = random.Random(1)
    rows = [("return", rng.choice("abcde"), rng.choice("xy"), f"u{int(rng.expovariate(0.03))}", DAY + dt.timedelta(hours=rng.randrange(240))) for _ in range(500)]
    rows += [("return", "hot", "x", f"v{i % 40}", DAY) for i in range(120)]
    rows += [("return", None, "x", "n1", DAY)] * 3 + [("return", "a", None, "n2", DAY)] * 3 + [("return", "a", "x", "n3", None)] * 3
    # A chain in which each customer meets only the next one.
    rows += [("adjustment", f"chain{i + k}", "x", f"c{i:02}", DAY) for i in range(40) for k in (0, 1, 1)]
    found = networks.customer_networks(movements(spark, rows), max_subset_cells=max_subset_cells, block_members=block_members)
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == plain_networks(rows)


@pytest.mark.parametrize("max_subset_cells, max_paired_cells", [(1, 4), (0, 64)])
def test_networks_by_cell_pairs_equal_all_pairs(spark, max_subset_cells, max_paired_cells):
    rng = random.Random(2)
    rows = [("return", rng.choice("abc"), "x", f"u{int(rng.expovariate(0.05))}", DAY + dt.timedelta(days=rng.randrange(9))) for _ in range(400)]
    # Families that are always seen together.
    rows += [("return", "b", "x", f"f{i % 7}{i % 2}", DAY + dt.timedelta(days=i % 2 + k)) for i in range(14) for k in range(4)]
    found = networks.customer_networks(movements(spark, rows), max_subset_cells=max_subset_cells, max_paired_cells=max_paired_cells)
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == plain_networks(rows)


def test_links_in_busy_places_are_not_listed(spark, monkeypatch):
    # Ten customers meet 300 others, different ones on each of eight days.
    rows = [("return", "a", "x", f"many{i}", DAY + dt.timedelta(days=d)) for i in range(10) for d in range(8)]
    rows += [("return", "a", "x", f"u{d}-{i}", DAY + dt.timedelta(days=d)) for d in range(8) for i in range(300) for _ in range(3)]
    written = []
    write = networks.materialize
    monkeypatch.setattr(networks, "materialize", lambda *args: written.append(write(*args)) or written[-1])
    found = {r.user_id: r.n_links for r in networks.customer_networks(movements(spark, rows)).collect()}
    assert found["many0"] == 8 * 300 + 9 and found["u0-0"] == 299 + 10
    assert max(df.count() for df in written) <= 8 * 310


def test_networks_of_no_links(spark):
    assert networks.customer_networks(movements(spark, [("return", "a", "x", "u", DAY)] * 4)).count() == 0
    assert networks.customer_networks(movements(spark, [])).count() == 0


def test_changes_pair_up_repeated_findings(spark):
    def findings(*risks):
        rows = [("repeat_customers", 6, risk, None, None, user, None, None, None, None) for user, risk in risks]
        schema = "finding_type string, type_rank int, risk string, sku string, store string, user_id string, first_kind string, first_row_id long, second_kind string, second_row_id long"
        return spark.createDataFrame(rows, schema)

    earlier = findings(("a", "HIGH"), ("b", "MEDIUM"), ("c", "HIGH"), ("d", "MEDIUM"), ("d", "MEDIUM"), ("e", "HIGH"), (None, "HIGH"))
    later = findings(("a", "HIGH"), ("b", "HIGH"), ("c", "MEDIUM"), ("d", "MEDIUM"), ("d", "HIGH"), ("d", "HIGH"), ("f", "HIGH"), (None, "HIGH"))
    found = changes.audit_changes(earlier, later).collect()
    assert Counter((r.user_id, r.change, r.old_risk, r.new_risk) for r in found) == Counter(
        [
            ("b", "raised", "MEDIUM", "HIGH"),
            ("c", "lowered", "HIGH", "MEDIUM"),
            ("d", "raised", "MEDIUM", "HIGH"),
            ("d", "new", None, "HIGH"),
            ("e", "gone", "HIGH", None),
            ("f", "new", None, "HIGH"),
        ]
    )


def test_new_less_gone_findings_is_the_difference(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    moment = dt.datetime(2025, 5, 1)
    found = Counter(r.change for r in A.audit_changes_job(spark, tables, moment).collect())
    earlier = report.fraud_findings(changes.movements_before(A.load_movements(spark, tables), moment)).count()
    assert found["new"] - found["gone"] == A.fraud_findings_job(spark, tables).count() - earlier
