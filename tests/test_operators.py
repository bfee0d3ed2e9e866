"""Operators on small invented tables: skew-split joins agree with plain joins."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from collision_analytics.operators.joins import having_match, having_match_split


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_split_existence_join_equals_plain_join_with_a_hot_key(spark):
    # One invented key holds almost all rows; NULL key parts never match.
    left = spark.createDataFrame(
        [(1, 1, "a")] * 3000 + [(2, 1, "b"), (3, None, "c"), (None, 1, "d"), (4, 2, "e")],
        "C long, U int, x string",
    )
    right = spark.createDataFrame([(1, 1), (4, 2), (None, 1), (3, None)], "C long, U int")
    for negate in (False, True):
        plain = having_match(left, right, ["C", "U"], negate).groupBy("C", "U", "x").count()
        split = having_match_split(left, right, ["C", "U"], negate).groupBy("C", "U", "x").count()
        assert _bag(plain) == _bag(split)


def test_pair_counts_with_one_crash_holding_a_third_of_the_rows(spark):
    from collections import Counter

    from collision_analytics.operators.counting import grouped_pair_count

    # Invented rows: crash 1 holds a third of units and persons, with repeats and NULL ids around.
    units = [(1, f"S{i % 4}") for i in range(600)] + [(c, f"S{c % 3}") for c in range(2, 1200)] + [(None, "S0")] * 5
    persons = [(1, f"E{i % 5}") for i in range(500)] + [(c, "E1") for c in range(2, 1000)] + [(None, "E0")] * 5
    u = spark.createDataFrame(units, "CRASH_ID long, STYLE string")
    p = spark.createDataFrame(persons, "CRASH_ID long, ETH string")
    got = {(r.STYLE, r.ETH): r.N for r in grouped_pair_count([(u, ["STYLE"]), (p, ["ETH"])], ["CRASH_ID"], "N").collect()}
    want = Counter()
    by_crash = {}
    for c, e in persons:
        if c is not None:
            by_crash.setdefault(c, []).append(e)
    for c, s in units:
        for e in by_crash.get(c, []) if c is not None else []:
            want[(s, e)] += 1
    assert got == dict(want)
    plan = grouped_pair_count([(u, ["STYLE"]), (p, ["ETH"])], ["CRASH_ID"], "N")._jdf.queryExecution().optimizedPlan().toString()
    # Both sides are aggregated per (crash, value) below the join.
    join_at = plan.index("Join Inner")
    assert plan.count("Aggregate [CRASH_ID", join_at) >= 2


def _brute_force_pairs(sides):
    from collections import Counter

    out = Counter()

    def walk(i, crash, keys):
        if i == len(sides):
            out[tuple(keys)] += 1
            return
        for c, k in sides[i]:
            if c is not None and c == crash:
                walk(i + 1, crash, keys + ([k] if k != "-" else []))

    crashes = {c for c, _ in sides[0] if c is not None}
    for crash in crashes:
        walk(0, crash, [])
    return dict(out)



_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a", "b", None])), max_size=25)


@settings(max_examples=10, deadline=None)
@given(_rows, _rows, _rows)
def test_pair_and_triple_counts_match_brute_force(spark, left, middle, right):
    """Invented rows with NULL crash ids, NULL values and repeats, counted two ways."""
    from collision_analytics.operators.counting import grouped_pair_count

    def frame(rows, name):
        return spark.createDataFrame(rows, f"CRASH_ID long, {name} string")

    a, b, c = frame(left, "A"), frame(middle, "B"), frame(right, "C")
    pairs = grouped_pair_count([(a, ["A"]), (b, ["B"])], ["CRASH_ID"], "N").collect()
    assert {(r.A, r.B): r.N for r in pairs} == _brute_force_pairs([left, middle])
    triples = grouped_pair_count([(a, ["A"]), (b, []), (c, ["C"])], ["CRASH_ID"], "N").collect()
    want = _brute_force_pairs([left, [(x, "-") for x, _ in middle], right])
    assert {(r.A, r.C): r.N for r in triples} == want
