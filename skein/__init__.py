"""skein: link analysis, incident analytics, trending tags, keyed tables and
recommenders, written as DataFrame jobs for Apache Spark.

Subpackages:

- ``sources``   readers for the raw tables and delimited sinks
- ``functions`` Column expressions (Java-style trim, numeral tests, hashtag tokens)
- ``operators`` reusable DataFrame -> DataFrame operators (aggregates, modes, top-k,
  graph steps, keyed-table edits, recommender wrappers)
- ``plans``     the named jobs, each a function of ``(spark, root)`` that reads the
  tables under ``root`` and returns a DataFrame
- ``streaming`` Structured Streaming jobs over the post stream
"""

__version__ = "0.1.0"
