"""DataFrame-to-DataFrame building blocks the jobs are composed from: text and
record operators, keyed aggregates, lexicon scoring, ordering and top-k, sketches
and graph components."""
