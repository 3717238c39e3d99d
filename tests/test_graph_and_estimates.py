"""Deal grouping against union-find, approximate reports against exact ranks,
and the lead scorer against its held-out quality rule."""

import bisect
import math
from collections import defaultdict

import duckdb
import pytest

from conftest import data_dir
from frames import frame
from costline import runs
from costline.operators import graph, scoring
from costline.sources import read_table


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(60)] + ["solo"]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 59, 1) if i != 30]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.label for r in graph.component_labels(ndf, edf).collect()}
    want = _union_find(nodes, edges)
    assert got == {n: w[0] for n, w in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deal_groups_match_union_find(spark, scale):
    d = data_dir(scale)
    con = duckdb.connect()
    leads = con.sql(f"select lead_id, job_id from '{d}/leads.parquet'").fetchall()
    ests = con.sql(f"select estimate_id, lead_id, job_id from '{d}/estimates.parquet'").fetchall()
    jobs = con.sql(f"select job_id from '{d}/jobs.parquet'").fetchall()
    nodes = ({f"L:{l}" for l, _ in leads if l} | {f"E:{e}" for e, _, _ in ests if e}
             | {f"J:{j}" for (j,) in jobs if j})
    edges = [(f"E:{e}", f"L:{l}") for e, l, _ in ests if l] + \
            [(f"E:{e}", f"J:{j}") for e, _, j in ests if j] + \
            [(f"L:{l}", f"J:{j}") for l, j in leads if j]
    edges = [(a, b) for a, b in edges if a in nodes and b in nodes]
    want = _union_find(sorted(nodes), edges)
    got = {r.node: (r.group_id, r.group_size) for r in runs.deal_groups(spark, d).collect()}
    assert got == want


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, math.ceil(0.01 * n))
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_hours_quantiles_within_rank_tolerance(spark, sf001):
    got = runs.approx_hours_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    rows = con.sql(f"""select person, list(hours) from (select distinct on (entry_id) * from
                       '{sf001}/time_entries.parquet' where kind = 'Job') group by person""").fetchall()
    exact = dict(rows)
    assert {r.person for r in got} == set(exact)
    for r in got:
        vals = exact[r.person]
        assert r.entries == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95), r.person


def test_approx_distinct_clients_within_five_percent(spark, sf001):
    got = {r.month: r for r in runs.approx_distinct_clients_monthly(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.sql(f"""select cast(date_trunc('month', lead_date) as date), count(*),
        count(distinct lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))))
        from '{sf001}/leads.parquet' group by 1""").fetchall()
    assert len(exact) == len(got)
    for month, leads, distinct in exact:
        assert got[month].leads == leads
        assert abs(got[month].distinct_clients - distinct) <= 0.05 * distinct


def test_approx_margin_quantiles_within_rank_tolerance(spark, sf001):
    margins = runs.job_margins(spark, sf001).filter("margin_pct is not null").collect()
    by_type = defaultdict(list)
    for r in margins:
        by_type[r.job_type].append(r.margin_pct)
    got = runs.approx_margin_quantiles(spark, sf001).collect()
    assert {r.job_type for r in got} == set(by_type)
    for r in got:
        assert r.jobs == len(by_type[r.job_type])
        assert _rank_ok(by_type[r.job_type], r.p50, 0.5)
        assert _rank_ok(by_type[r.job_type], r.p90, 0.9)


def _auc(scores):
    """Chance that a won lead scores above a lost one, ties counting half."""
    won = [s for s, w in scores if w]
    lost = sorted(s for s, w in scores if not w)
    below = sum(bisect.bisect_left(lost, s) + bisect.bisect_right(lost, s) for s in won)
    return below / (2 * len(won) * len(lost))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lead_scorer_is_as_good_as_source_rates(spark, scale):
    leads = read_table(spark, data_dir(scale), "leads")
    rows = duckdb.sql(f"""select coalesce(source, 'Unknown'), status = 'Won',
        lead_date < date '2025-01-01' from '{data_dir(scale)}/leads.parquet'
        where status in ('Won', 'Lost')""").fetchall()
    seen = defaultdict(list)
    for source, won, early in rows:
        if early:
            seen[source].append(won)
    overall = sum(map(sum, seen.values())) / sum(map(len, seen.values()))
    held_out = [(sum(seen[s]) / len(seen[s]) if seen.get(s) else overall, won)
                for s, won, early in rows if not early]
    m = sum(won for _, won in held_out)
    n = len(held_out) - m
    check = scoring.check_win_model(leads)
    assert (check.won, check.lost) == (m, n)
    assert check.source_rate_auc == pytest.approx(_auc(held_out), abs=1e-9)
    assert check.model_auc >= _auc(held_out) - 2 * math.sqrt((m + n + 1) / (3 * m * n))


def test_lead_scorer_learns_from_more_than_the_source(spark):
    # Made-up leads: the service decides nine outcomes in ten, the source none.
    leads = frame(spark, "leads", [
        {"lead_id": f"l{i}", "lead_date": f"202{4 + i % 2}-03-01", "name": "n", "source": "Web",
         "service": "Roof" if i % 4 < 2 else "Deck",
         "status": "Won" if (i % 4 < 2) != (i % 10 == 0) else "Lost"} for i in range(400)])
    check = scoring.check_win_model(leads)
    assert check.source_rate_auc == 0.5 and check.model_auc > 0.8
    assert scoring.check_win_model(leads.limit(0)).model_auc is None


def test_leads_without_any_outcome_score_one_half(spark):
    leads = frame(spark, "leads", [{"lead_id": "a", "lead_date": "2025-01-01", "name": "n"}])
    assert [tuple(r) for r in scoring.score_open_leads(leads).collect()] == [("a", 0.5)]


def test_scores_cover_open_leads(spark, sf001):
    got = runs.lead_win_scoring(spark, sf001).collect()
    con = duckdb.connect()
    open_ids = {r[0] for r in con.sql(
        f"select lead_id from '{sf001}/leads.parquet' where status not in ('Won', 'Lost')"
    ).fetchall()}
    assert {r.lead_id for r in got} == open_ids
    assert all(0.0 <= r.win_probability <= 1.0 for r in got)


def test_deal_groups_with_a_hot_job(spark):
    leads = frame(spark, "leads", [
        {"lead_id": f"l{i:03d}", "lead_date": "2024-01-01", "name": "n",
         "job_id": "hot" if i < 200 else None} for i in range(210)])
    estimates = frame(spark, "estimates", [
        {"estimate_id": "e1", "client_name": "c", "lead_id": "l205", "job_id": "other"},
        {"estimate_id": "e2", "client_name": "c", "lead_id": "missing"}])
    jobs = frame(spark, "jobs", [{"job_id": "hot", "client_name": "c"},
                                 {"job_id": "other", "client_name": "c"}])
    got = {r.node: (r.group_id, r.group_size) for r in
           graph.deal_groups(leads, estimates, jobs).collect()}
    assert got["J:hot"] == ("J:hot", 201) and got["L:l000"] == ("J:hot", 201)
    assert got["E:e1"] == ("E:e1", 3) and got["J:other"] == ("E:e1", 3)
    assert got["E:e2"] == ("E:e2", 1) and got["L:l209"] == ("L:l209", 1)
    assert len(got) == 210 + 2 + 2


def test_records_are_grouped_by_numbers_not_long_ids(spark, monkeypatch):
    leads = frame(spark, "leads", [{"lead_id": i, "name": i, "lead_date": "2024-01-01", "email": "x@example.com"} for i in "cab"])
    estimates = frame(spark, "estimates", [{"estimate_id": "e", "client_name": "e", "lead_id": "c"}])
    jobs = frame(spark, "jobs", [{"job_id": "j", "client_name": "j"}])
    seen, star = set(), graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda e: seen.update(t for _, t in e.dtypes) or star(e))
    got = {r.node: r.client_id for r in graph.client_members(leads, estimates, jobs).collect()}
    assert got == {"L:a": "E:e", "L:b": "E:e", "L:c": "E:e", "E:e": "E:e", "J:j": "J:j"}
    assert seen == {"bigint"}
