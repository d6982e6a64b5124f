"""Jobs: whole pipelines that read inputs, run operators and write tables."""
