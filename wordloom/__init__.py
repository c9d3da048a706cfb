"""wordloom: text analytics and knowledge graphs as Spark DataFrame jobs.

The package is organised by role:

- ``sources``: readers and writers (tables, message files, word lists, concept
  replies, ontology documents, text and feature sinks).
- ``functions``: column expressions shared by many jobs (terms, words, labels,
  seeded splits, question keys).
- ``operators``: reusable DataFrame operators (per-document term counting,
  TF-IDF, top-k per group, gazetteer tagging, fixpoint closure, graph ranking,
  Naive Bayes, near-duplicate search, vector scoring).
- ``plans``: the named jobs, each a function ``(spark, data_dir) -> DataFrame``
  that reads its tables and composes operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
