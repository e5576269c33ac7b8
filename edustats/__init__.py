"""edustats: school-census statistics on Spark.

Computes the education statistics of a school census (students, repeaters,
new entrants, teachers and qualified teachers by ISCED level, age, grade,
sex and sector) as Spark DataFrame plans, and lays them out as the cells
of a statistical questionnaire.

Layout of the package:

* ``sources``   - declared schemas, readers (Parquet, JDBC) and writers.
* ``functions`` - column expressions: code normalisation, level schemes,
  census age and age bands, labels.
* ``operators`` - reusable DataFrame steps: counting, roll-ups, size-aware
  dimension joins, validation, latest-version merges.
* ``plans``     - the reports and jobs built from those pieces.
* ``streaming`` - Structured Streaming versions of the collection jobs.
* ``jobs``      - one entry point per job, taking ``(spark, census_dir)``.
"""

__version__ = "0.1.0"
