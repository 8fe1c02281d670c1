"""The model of hires within a set against its likelihood, written out."""

import math
import random

import pytest

from tallyspark.operators.choice import fit_hire_choice

SCHEMA = "recommendation_id long, tasker_id long, position int, hourly_rate double, num_completed_tasks int, hired int"


def log_likelihood(sets, b):
    total = 0.0
    for rows in sets:
        u = [b[0] * r[2] + b[1] * r[4] + b[2] * r[3] for r in rows]
        total += u[[r[5] for r in rows].index(1)] - math.log(sum(map(math.exp, u)))
    return total


def test_estimate_is_the_maximum(spark):
    draw = random.Random(3)
    sets = []
    for s in range(400):
        rows = [[s, t, t + 1, draw.uniform(20, 60), draw.randint(0, 300), 0] for t in range(draw.randint(2, 6))]
        weights = [math.exp(-0.4 * r[2] + 0.004 * r[4] - 0.05 * r[3]) for r in rows]
        draw.choices(rows, weights)[0][5] = 1
        sets.append(rows)
    unused = [[900, 1, 1, 30.0, 5, 0], [900, 2, 2, 35.0, 5, 0], [901, 1, 1, 30.0, 5, 1], [902, 1, 1, 30.0, 5, 1], [902, 2, 2, 31.0, 5, 1],
              [903, 1, 1, 30.0, 5, 1], [903, 2, 2, None, 5, 0], [None, 1, 1, 30.0, 5, 1], [None, 2, 2, 30.0, 5, 0]]
    rows = [tuple(r) for rows in sets for r in rows]
    found = {r.term: r for r in fit_hire_choice(spark.createDataFrame(rows + rows[:50] + [tuple(r) for r in unused], SCHEMA)).collect()}
    terms = ["position", "num_completed_tasks", "hourly_rate"]
    b = [found[t].coef for t in terms]
    best = log_likelihood(sets, b)
    for i, term in enumerate(terms):
        moved = lambda by: log_likelihood(sets, [c + by * (i == j) for j, c in enumerate(b)])
        h = found[term].std_err / 10
        assert abs(moved(h) - moved(-h)) < 1e-4 and best > moved(h) and best > moved(-h)
        assert found[term].sets == 400 and found[term].z == pytest.approx(b[i] / found[term].std_err)
        assert found[term].rate_equivalent == pytest.approx(-b[i] / b[2])
        # Other measures being free, the error is at least that of the measure alone.
        assert found[term].std_err >= 0.999 * h / math.sqrt(2 * best - moved(h) - moved(-h))


def test_two_equal_choices(spark):
    """With one measure and sets of two, the odds are those of the counts: three to one."""
    rows = [(s, t, t, 30.0, 5, int((t == 1) == (s % 4 > 0))) for s in range(40) for t in (1, 2)]
    found = {r.term: r for r in fit_hire_choice(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found["position"].coef == pytest.approx(-math.log(3), rel=1e-9)
    assert found["position"].std_err == pytest.approx(1 / math.sqrt(40 * 0.75 * 0.25), rel=1e-9)
    assert found["hourly_rate"].coef is None and found["position"].rate_equivalent is None


def test_no_choice(spark):
    assert [(r.coef, r.sets) for r in fit_hire_choice(spark.createDataFrame([], SCHEMA)).collect()] == [(None, 0)] * 3
