"""DataFrame-to-DataFrame operators: word counts, sketches, graph pairs and
candidates, ranking and reports, traversals."""
