"""Workforce attrition analytics on Apache Spark.

The package is layered; each layer depends only on those above it in this list:

``functions``  column expressions (derived features, CSV fields, exact fractions, risk tiers)
``sources``    reading input tables, writing artifacts, shared scratch space
``operators``  DataFrame-in, DataFrame-out building blocks
``models``     preprocessing, estimators, cross-validation and explanations
``plans``      batch jobs and reports, each a function of ``(spark, data_dir)``
``streaming``  Structured Streaming jobs with the same signature
``llm``        optional: turning a document corpus into training data for language models
"""

__version__ = "0.2.0"
