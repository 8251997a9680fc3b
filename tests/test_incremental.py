"""Deliveries into a stored model give the tables of one full load, and keep every id.

All records are made up for the test.
"""

import datetime as dt
import random
from collections import Counter

import pytest

from cohortlake.operators.cdm import CdmSource
from cohortlake.plans import incremental as inc
from cohortlake.schemas import EXTRACT_SCHEMAS
from cohortlake.session import new_work_dir
from cohortlake.sources.buckets import BucketStore
from tests.fixtures import study_tables


class Exporter:
    """Patient records that change at random; deliveries hold all rows of the patients that changed."""

    def __init__(self, spark, seed=4):
        self.spark, self.rng, self.rows, self.known, self.next = spark, random.Random(seed), {}, set(), 0

    def update(self, patients):
        for p in patients:
            r = self.rng
            rows = {name: [] for name in inc.EXTRACTS}
            if p != "ghost":  # its records name a patient that no table holds
                rows["patients"] = [(p, dt.date(1950, 1, 1), None, "F", None, None, None, None, None)] * r.choice([1, 2])
            for k in range(r.randint(0, 3)):
                day = dt.datetime(2010, 1, 1 + k, 8)
                rows["encounters"].append((f"{p}-e{k}", day, None, p, None, None, None, "wellness", "E", None, None))
            for k in range(r.randint(0, 5)):
                # own encounter, another patient's, one that nobody has, or none
                link = r.choice([f"{p}-e{r.randint(0, 2)}", f"{r.choice('abcdef')}-e0", "nowhere", None])
                day = dt.date(2011, 1, r.randint(1, 3))
                moment = dt.datetime.combine(day, dt.time(9))
                rows["conditions"] += [(day, None, p, link, "69896004", "RA")] * r.choice([1, 1, 3])
                rows["medications"].append((moment, None, p, link, "MTX-TAB", "mtx", 1, None))
                rows["observations"].append((moment, p, link, "laboratory", "1988-5", "7", "mg/L", r.choice(["numeric", "text"])))
            self.rows[p] = rows

    def tables(self, patients):
        return {name: self.spark.createDataFrame([x for p in patients for x in self.rows[p][name]], EXTRACT_SCHEMAS[name])
                for name in inc.EXTRACTS}


def contents(tables, persons, visits):
    """Rows of the model tables with source Ids in place of person and visit ids, and without row ids."""
    found = {}
    for name, df in tables.items():
        columns = [c for c in df.columns if c not in (f"{name}_id", "observation_period_id")]
        found[name] = Counter(
            tuple(persons[r[c]] if c == "person_id" else visits.get(r[c]) if c == "visit_occurrence_id" else r[c] for c in columns)
            for r in df.collect())
    return found


def model_contents(model):
    visits = {r.visit_occurrence_id: r.Id for r in model.store.rows(inc.VISIT_KEYS).collect()}
    persons = {r.person_id: r.Id for r in model.store.rows(inc.PERSON_KEYS).collect()}
    return contents({n: model.table(n) for n in inc.MODEL_TABLES}, persons, visits)


def full_load(extracts, vocabulary):
    src = CdmSource(extracts | vocabulary)
    builders = inc.KEYED | inc.EVENTS
    return contents({n: builders[n](src) for n in inc.MODEL_TABLES}, {r.person_id: r.Id for r in src.person_rows.collect()},
                    {r.visit_occurrence_id: r.Id for r in src.visit_rows.collect()})


@pytest.fixture(scope="module")
def vocabulary(spark):
    tables = study_tables(spark)
    return {n: tables[n] for n in ("concept", "concept_relationship")}


def stored_keys(model):
    return {(registry, r[0], r[1]) for registry in (inc.PERSON_KEYS, inc.VISIT_KEYS)
            for r in model.store.rows(registry).collect()}


def test_deliveries_equal_one_full_load(spark, vocabulary, monkeypatch):
    exporter = Exporter(spark)
    folder = new_work_dir(spark, "model")
    exporter.update("abc")
    first = inc.StoredModel(spark, folder, vocabulary, buckets=64)
    assert first.apply("first", exporter.tables("abc"))
    keys, before = stored_keys(first), model_contents(first)

    # Patient d is new, b has changed, a is withdrawn; other patients' records may name their encounters.
    changed = ["d", "b", "ghost"]
    exporter.update(changed)
    del exporter.rows["a"]
    withdrawn = spark.createDataFrame([("a",)], "Id string")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setitem(inc.KEYED, "death", stop)
    with pytest.raises(RuntimeError):
        first.apply("second", exporter.tables(changed), withdrawn)
    monkeypatch.undo()
    model = inc.StoredModel(spark, folder, vocabulary, buckets=64)
    assert model.store.state == first.store.state and model_contents(model) == before

    assert model.apply("second", exporter.tables(changed), withdrawn)
    assert model_contents(model) == full_load(exporter.tables(exporter.rows), vocabulary)
    now = stored_keys(model)
    assert now > keys and len({(registry, number) for registry, _, number in now}) == len(now)
    person_c = model.table("person").where("person_source_value = 'c'").select(model.store.bucket("person_id")).first()[0]
    assert model.store.state.folders["person", person_c] == first.store.state.folders["person", person_c]

    # Applied again, by name or by content, the delivery changes no row and no id.
    rows = {n: sorted(map(str, model.table(n).collect())) for n in inc.MODEL_TABLES}
    assert not model.apply("second", exporter.tables(changed), withdrawn)
    assert model.apply("second once more", exporter.tables(changed), withdrawn)
    assert {n: sorted(map(str, model.table(n).collect())) for n in inc.MODEL_TABLES} == rows
    for name in inc.EVENTS:
        ids = [r[0] for r in model.table(name).select(f"{name}_id").collect()]
        assert len(set(ids)) == len(ids)


def test_kept_rows_are_stored_beside_new_ones_without_being_moved(spark):
    store, everywhere = BucketStore(spark, new_work_dir(spark, "kept"), 4), {0, 1, 2, 3}
    change = store.change()
    store.replace(change, "numbers", "k", spark.range(100).toDF("k"), everywhere)
    store.commit(change)
    change = store.change()
    store.replace(change, "numbers", "k", spark.range(200, 210).toDF("k"), everywhere, store.rows("numbers").where("k < 50"))
    assert store.rows("numbers").count() == 100
    assert sorted(r.k for r in store.rows("numbers", state=change).collect()) == [*range(50), *range(200, 210)]
    for bucket in everywhere:
        assert {r[0] for r in store.rows("numbers", {bucket}, change).select(store.bucket("k")).collect()} == {bucket}
