"""The rewriting stages of the corpus pipeline on odd rows and on an empty table."""

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double"
LONG = "\n".join(f"line {i} tells of harbour {i * 7} and its {i * 13} boats" for i in range(40))
# Missing values, repeated rows, copies, and a column whose name the classifier uses itself.
ROWS = [(1, LONG, "en", "web", 1, 0.5), (2, LONG, "en", None, 1, 0.5), (3, None, None, None, None, None),
        (4, "", "en", "web", 0, 0.1), (5, "a few words", "en", "books", 11, 0.9), (5, "a few words", "en", "books", 11, 0.9)]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize("step", [s for _, s in corpus_pipeline.STAGES[1:4]], ids=lambda s: s.__name__)
def test_stage_keeps_columns_and_invents_nothing(spark, sf0001, step, rows):
    got = step(spark, spark.createDataFrame(rows, DOCUMENT), sf0001)
    assert got.columns == [c.split()[0] for c in DOCUMENT.split(", ")]
    ids = {r.doc_id for r in got.collect()}
    assert ids <= {r[0] for r in rows}
    if rows and step is corpus_pipeline.keep_one_of_each_group:
        assert len(ids & {1, 2}) == 1 and 5 in ids
