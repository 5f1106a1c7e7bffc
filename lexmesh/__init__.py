"""lexmesh: word-frequency and friend-recommendation analytics on Spark.

Subpackages:

* :mod:`lexmesh.functions`: column expressions (tokenizers, line validation,
  report formats);
* :mod:`lexmesh.sources`: readers and writers (tables, adjacency lines, text);
* :mod:`lexmesh.operators`: DataFrame-to-DataFrame operators (word counts,
  sketches, graph pairs and candidates, ranking, traversals);
* :mod:`lexmesh.plans`: whole jobs over a data folder, batch and incremental;
* :mod:`lexmesh.streaming`: Structured Streaming versions of the jobs.
"""
