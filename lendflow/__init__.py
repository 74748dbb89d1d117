"""lendflow: incremental credit-default classification on Spark tables and streams.

The package decodes keyed JSON application messages, scores them with a rule
scorecard, fits and applies feature encodings, trains a logistic-regression
model batch by batch with distributed gradient steps, and keeps model versions
and per-batch metrics in tables that survive restarts.

Sub-packages:
    functions  column expressions (decoding, event time, scorecard, hashing)
    operators  DataFrame operators (features, learning, evaluation, sketches, audits)
    sources    readers and writers (topic, archive, model store)
    streaming  Structured Streaming jobs (ingest, trainer, stateful views)
    plans      ready-made queries, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
