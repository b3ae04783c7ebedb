"""Text classification of short messages on Spark.

The package reads labelled messages, prepares them, turns them into hashed
word-bigram counts, trains multinomial Naive Bayes and one-vs-rest linear SVM
models, evaluates them on reproducible holdouts, saves and reloads models, and
labels new messages (in batch or as a stream) with named intents.

Layout:

* ``functions``  column expressions: text tokens, bigrams, label parsing.
* ``sources``    readers: parquet tables, CSV upload files, request feeds.
* ``operators``  DataFrame-in, DataFrame-out building blocks: preparation,
                 splits, features, models, metrics, corpus profiles.
* ``plans``      end-to-end jobs composed from the operators.
* ``streaming``  Structured Streaming versions of the labelling and ingest jobs.
"""

__version__ = "0.1.0"
