"""cohortlake: clinical data preparation and cohort analytics on Apache Spark.

The package maps raw patient-record extracts and a medical vocabulary to a
person-centred common data model and computes disease cohorts, comorbidity
prevalence, lab marker trajectories and treatment patterns. Every operator is
a DataFrame-to-DataFrame function, so Catalyst plans whole studies at once.

Layout:

- ``sources``: readers and writers for extracts, vocabulary and results.
- ``functions``: column expressions (date parsing, numbers, rounding, joins).
- ``operators``: keys, vocabulary, population selection, model mapping,
  interval merging, cohort analytics and data-quality reports.
- ``plans``: multi-stage jobs (model load, study run, extraction, runner).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
