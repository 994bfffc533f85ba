"""tabulary: supervised learning on large delimited tables with Spark.

The library cleans text-typed numeric columns, encodes categories by
frequency, splits rows by a seeded key hash, trains Spark ML models and
evaluates them, all as DataFrame plans that Spark partitions and shuffles.

Subpackages:

* ``functions`` - column expressions (sentinel handling, strict numeric
  parsing, clamping, split hashing).
* ``sources`` - parquet table access and delimited text reading/writing.
* ``operators`` - role resolution, cleaning, dictionaries and encoding,
  splitting, models, metrics, data-quality checks and version merging.
* ``plans`` - whole jobs and the per-query entry points that read a folder
  of tables.
* ``streaming`` - Structured Streaming versions of merging, preparation,
  run metrics and scoring.
"""

__version__ = "0.1.0"
