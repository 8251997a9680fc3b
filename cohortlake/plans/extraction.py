"""Disease population extraction: sample patients and cut every extract down.

The pool is every patient with the exact disease code; a seeded sample of
``n`` is persisted once, so every extract is subset by the same patients,
and each subset is written next to unchanged copies of the vocabulary and
reference tables. The output folder has the same layout as the input, so
later stages read it like any other table folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortlake.operators import population
from cohortlake.session import checkpoint_root
from cohortlake.sources import sinks
from cohortlake.sources.tables import table_path


def extract_population(tables: Mapping[str, DataFrame], code: str, n: int, seed: int,
                       out_dir: str | None = None) -> DataFrame:
    """Sampled patients (column ``patient``); write the subsets when ``out_dir`` is set.

    Fails when fewer than ``n`` patients carry ``code``. Extracts keep the
    rows of sampled patients (repeats kept); other tables pass unchanged.
    """
    pool = population.qualifying_patients(tables["conditions"], code)
    sample = population.checked_sample(pool, n, seed)
    checkpoint_root(sample.sparkSession)
    sample = sample.checkpoint(eager=True)
    if out_dir:
        for name, df in population.subset_tables(tables, sample).items():
            sinks.write_table(df, table_path(out_dir, name))
    return sample
