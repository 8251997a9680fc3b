"""A stored hierarchy equals one built afresh after any change of links and concepts."""

import random

import pytest

from cohortlake.operators.vocabulary import ancestor_closure
from cohortlake.plans.hierarchy import StoredHierarchy

CONCEPT = "concept_id long, standard_concept string"
LINK = "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"


def release(spark, ids, links):
    return (spark.createDataFrame([(i, "S") for i in ids], CONCEPT),
            spark.createDataFrame([(a, b, "Is a", None) for a, b in links], LINK))


def test_updates_equal_a_full_rebuild(spark, tmp_path):
    rng = random.Random(5)
    possible = [(child, parent) for child in range(1, 25) for parent in range(max(0, child - 6), child)]
    ids, links = set(range(20)), set(rng.sample(possible, 35))
    stored = StoredHierarchy(spark, str(tmp_path), buckets=4)
    stored.create(*release(spark, ids, links))
    before = {r[:2]: r[2:] for r in stored.closure().collect()}
    for _ in range(3):
        links = (links - set(rng.sample(sorted(links), 3))) | set(rng.sample(possible, 3))
        ids = (ids - {rng.choice(sorted(ids))}) | {rng.randrange(25)}
        now = release(spark, ids, links)
        changes = {r[:2]: r[2:] for r in stored.update(*now).collect()}
        after = {r[:2]: r[2:] for r in ancestor_closure(*now).collect()}
        rows = StoredHierarchy(spark, str(tmp_path), buckets=4).closure().collect()
        assert len(rows) == len(after) and {r[:2]: r[2:] for r in rows} == after
        assert changes == {
            p: ("added" if p not in before else "removed" if p not in after else "moved",
                *before.get(p, (None, None)), *after.get(p, (None, None)))
            for p in before.keys() | after.keys() if p[0] != p[1] and before.get(p) != after.get(p)}
        before = after
    state = stored.store.state.rows()
    assert stored.update(*now).count() == 0 and stored.store.state.rows() == state


def test_a_release_with_a_cycle_is_rejected(spark, tmp_path):
    stored = StoredHierarchy(spark, str(tmp_path), buckets=2)
    stored.create(*release(spark, range(4), [(1, 0), (2, 1), (3, 2)]))
    with pytest.raises(ValueError, match="cycle"):
        stored.update(*release(spark, range(4), [(1, 0), (2, 1), (3, 2), (1, 3)]))
    assert stored.closure().count() == 10
