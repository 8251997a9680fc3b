"""Hidden counts cannot be worked out from the shown ones."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cohortlake.operators.disclosure import ALL, BREAKDOWNS, shown_counts
from cohortlake.plans import jobs


def check_table(counts: dict, shown: dict) -> None:
    """``counts`` by place; ``shown`` says which are published. Solves the equations between parts and totals."""
    cells = [p for p, n in counts.items() if n and ALL not in p]
    rows = {p: [all(a in (ALL, b) for a, b in zip(p, cell)) for cell in cells] for p, n in counts.items() if n}
    known = np.array([rows[p] for p in rows if shown[p]] or [[0] * len(cells)], dtype=float)
    rank = np.linalg.matrix_rank(known)
    for p, n in counts.items():
        assert shown[p] if n == 0 else not (n < 5 and shown[p])
        if not shown[p]:
            assert np.linalg.matrix_rank(np.vstack([known, rows[p]])) == rank + 1, f"{p} can be worked out"
    if not any(0 < n < 5 for n in counts.values()):
        assert all(shown.values())
    total = (ALL,) * len(next(iter(counts)))
    assert shown[total] or counts[total] < 5


@pytest.mark.parametrize("n_people", [3, 12, 60, 400, 5000])
def test_no_hidden_count_follows_from_the_shown(n_people):
    rng = random.Random(n_people)
    people = [(rng.choice("FM"), rng.choice("abcd"), str(min(int(rng.expovariate(0.5)), 6))) for _ in range(n_people)]
    held = [rng.random() < 0.4 for _ in people]
    counts = Counter()
    for person, has in zip(people, held):
        for place in itertools.product(*[(x, ALL) for x in person]):
            counts[place] += has
    places = list(counts)
    shown = shown_counts(np.array(places), np.array([counts[p] for p in places]))
    check_table(counts, dict(zip(places, shown)))


def test_published_comorbidities(spark, sf001):
    rows = jobs.publishable_comorbidity_counts(spark, sf001).collect()
    prevalence = {r.comorbidity: r.n_with for r in jobs.comorbidity_prevalence(spark, sf001).collect()}
    totals = {r.comorbidity: r.n_persons for r in rows if {r[c] for c in BREAKDOWNS} == {ALL}}
    assert totals == {c: n if n == 0 or n >= 5 else None for c, n in prevalence.items() if n is not None} | {
        "Cohort": jobs.disease_cohort(spark, sf001).count()}
    places = Counter(tuple(r[c] for c in BREAKDOWNS) for r in rows)
    assert set(places.values()) == {len(totals)} and len(rows) == len(totals) * len(places)
