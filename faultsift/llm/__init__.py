"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Column names are parameters. An operator that adds columns overwrites input columns of the same
  name and passes all others through; its temporary columns never collide with input columns.
- Null text is treated as having no words, and empty input gives an empty result with the usual
  schema.
- All randomness comes from hashing a seed and a key, so reruns and task retries are deterministic.
- Intermediate results are checkpointed to `spark.checkpoint.dir`, so they survive executor loss.
"""
