"""costforest: train and serve a health-expense regression forest on Spark.

The library ingests headered CSV landing files, validates and types their
lines, encodes the categorical fields, fits a random forest regressor with
MLlib, evaluates it, and scores new records in batch and from a message
stream with one saved pipeline.  Every step is a DataFrame transformation
that runs on the executors; nothing but small model metadata reaches the
Spark driver.

Layout:

* ``spec``        column roles and types of the expense schema
* ``functions``   column expressions: field parsing, CSV text, timestamps
* ``sources``     table loading, landing-zone file rules, message sources
* ``operators``   reusable DataFrame operators (validation, features,
                  splits, forest, metrics, profiles, sequence helpers)
* ``plans``       the end-to-end jobs, each a function of (spark, folder)
* ``streaming``   Structured Streaming scoring, sinks and stateful steps
"""
