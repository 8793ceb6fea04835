"""Near repeats at cell borders, crowded corners, and suggestions for made-up misspellings."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from blotter.operators import nearby as N
from blotter.operators import timing as T
from blotter.operators.spelling import suggest_names

DAY = dt.date(2014, 3, 1)


def _typed(spark, rows):
    return spark.createDataFrame(rows, "offense_code int, cmplnt_num string, report_date date, x_coord double, y_coord double")


def _brute(rows) -> set:
    return {(o, k) for o, k, d, x, y in rows for o2, k2, d2, x2, y2 in rows
            if k.strip() and k2.strip() and o == o2 and k != k2 and abs((d - d2).days) <= 14
            and (x - x2) ** 2 + (y - y2) ** 2 <= 660**2}


def test_near_repeats_equal_comparing_all_pairs(spark):
    chance = random.Random(4)
    rows = [(chance.choice([101, 102]), str(chance.randrange(900)), DAY + dt.timedelta(chance.randrange(120)),
             float(chance.randrange(-6000, 6000)), float(chance.randrange(6000))) for _ in range(1000)]
    # Exactly at both limits, just beyond either, and one complaint's own rows only.
    rows += [(200, "a", DAY, 10_000.0, 0.0), (200, "b", DAY + dt.timedelta(14), 10_660.0, 0.0),
             (201, "a", DAY, 10_000.0, 0.0), (201, "b", DAY + dt.timedelta(15), 10_000.0, 0.0),
             (202, "a", DAY, 10_000.0, 0.0), (202, "b", DAY, 10_660.5, 0.0),
             (203, "a", DAY, 0.0, 0.0), (203, "a", DAY, 1.0, 0.0), (203, " ", DAY, 0.0, 0.0)]
    found = {tuple(r) for r in N.near_repeats(_typed(spark, rows * 2)).collect()}
    assert found == _brute(rows)
    assert {k for o, k in found if o >= 200} == {"a", "b"} and all(o == 200 for o, _ in found if o >= 200)
    rates = {r.offense_code: r for r in N.near_repeat_rate(_typed(spark, rows)).collect()}
    assert (rates[200].share, rates[203].n, rates[203].near_repeats) == (1.0, 1, 0)
    assert N.near_repeat_rate(_typed(spark, [])).count() == 0


def test_crowded_corner_is_not_compared_pair_by_pair(spark):
    """A third of all complaints at one corner: comparing its pairs would take 400 million steps."""
    rows = spark.range(60_000).selectExpr(
        "101 AS offense_code", "cast(id AS string) AS cmplnt_num", "date'2014-03-01' AS report_date",
        "cast(if(id % 3 = 0, id % 7, id * 700) AS double) AS x_coord", "0D AS y_coord")
    assert N.near_repeat_rate(rows).first().near_repeats == 20_000


def test_lone_complaints_are_copied_to_few_blocks(spark):
    points = spark.range(5000).selectExpr("101 AS offense_code", "cast(id AS string) AS cmplnt_num", "cast(id * 11 AS int) AS day",
                                          "id * 777D AS x_coord", "id * 1234.5D AS y_coord")
    assert N._in_blocks(points, 14, 660, within_reach=True).count() < 9 * 5000


def _removals(records: list[tuple], i: int, j: int) -> tuple:
    given = [(r[i], r[j]) for r in records if r[i].strip()]
    most = {}
    for (x, _), n in Counter(given).items():
        most[x] = max(n, most.get(x, 0))
    commonest = max(Counter(y for _, y in given).values(), default=0)
    return len(given), len(most), len(given) - sum(most.values()), len(given) - commonest


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    chance = random.Random(9)
    listed = ["".join(chance.choices("ABÉ ", k=chance.randint(1, 9))) for _ in range(60)] + ["", "X" * 300]
    names = {"".join(chance.choices("ABÉ 1", k=chance.randint(1, 11))) for _ in range(400)} | {"X" * 298, "Y" * 5000}
    found = suggest_names(spark.createDataFrame([(n, 2) for n in sorted(names)], "name string, n int"),
                          spark.createDataFrame([(n,) for n in listed], "name string")).collect()
    assert len(found) == len(names)
    for r in found:
        near = min(((_distance(r.name, n), n) for n in listed if n and abs(len(n) - len(r.name)) < 3), default=(9, ""))
        assert (r.distance, r.suggestion) == (near if near[0] <= 2 else (None, None))


def _best_split(values: np.ndarray) -> list[int]:
    """The levels found by trying every split."""
    price = 3 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2

    def tries(begin: int):
        yield ((values[begin:] - values[begin:].mean()) ** 2).sum(), [begin]
        for end in range(begin + 12, len(values) - 11):
            own = ((values[begin:end] - values[begin:end].mean()) ** 2).sum()
            yield from ((own + price + cost, [begin, *starts]) for cost, starts in tries(end))
    return min(tries(0))[1]


def test_levels_equal_trying_every_split():
    chance = np.random.default_rng(5)
    for n in (5, 23, 24, 37, 50):
        for step in (0.0, 0.5, 4.0):
            values = chance.normal(size=n) + step * (np.arange(n) >= n // 2)
            assert T.split_levels(values) == (_best_split(values) if n >= 24 else [0])
    assert T.split_levels(np.full(60, 0.1)) == [0]
    assert T.split_levels(np.repeat([0.1, 0.3, 0.2], 20) + chance.normal(size=60) * 1e-3) == [0, 20, 40]


def test_levels_cover_all_months(spark):
    rows = [(p, dt.date(2010 + m // 12, m % 12 + 1, 3)) for m in range(48) for p, n in ((1, 3 if m < 24 else 9), (2, 9 if m < 24 else 3))
            for _ in range(n + m % 2) if m != 30]
    found = sorted(tuple(r) for r in T.level_changes(spark.createDataFrame(rows, "precinct int, report_date date")).collect())
    assert [(r[0], r[1].year, r[2].year) for r in found] == [(1, 2010, 2011), (1, 2012, 2013), (2, 2010, 2011), (2, 2012, 2013)]
    assert sum(r[3] for r in found) == len(rows)
    assert T.level_changes(spark.createDataFrame([], "precinct int, report_date date")).count() == 0


def test_block_estimates_of_every_span(spark):
    chance = random.Random(8)
    rows = [(b, dt.date(2012 + m // 12, m % 12 + 1, 9), 40.5 + chance.randrange(60 * m + 9) / 1000 + 0.0004, -74.0)
            for b, months in (("X", range(14)), ("Y", (3, 9))) for m in months for _ in range(150)]
    typed = spark.createDataFrame(rows * 2, "borough string, report_date date, latitude double, longitude double")
    found = {(r.borough, r.first_month, r.last_month): r.blocks for r in T.blocks_hit(T.monthly_block_sketches(typed)).collect()}
    months = sorted({d.replace(day=1) for _, d, *_ in rows})
    expected = {}
    for borough in "XY":
        for i, a in enumerate(months):
            for b in months[i:]:
                hit = {lat for name, d, lat, _ in rows if name == borough and a <= d.replace(day=1) <= b}
                if hit:
                    expected[borough, a, b] = len(hit)
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(n, rel=0.05, abs=1) for k, n in expected.items())
