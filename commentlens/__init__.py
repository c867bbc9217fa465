"""commentlens: measure how negative large collections of user comments are, on Spark.

The package is organised by role:

* ``functions``  - Column expressions (text cleaning, hashing, statistics).
* ``sources``    - readers and writers: Parquet tables, CSV, score dumps, stored pages.
* ``operators``  - DataFrame transformations: lemmatisation, scoring, corpora, the model.
* ``plans``      - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the store and scoring jobs.
"""

from commentlens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
