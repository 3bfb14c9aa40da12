"""Spark-native audit of retail returns, stock adjustments and cancellations.

The package cleans exported CSV cells, unifies the three movement tables,
ranks and counts activity, runs rule-based fraud detectors and reports on
their findings.  It also keeps a chat log, answers logged questions in
batch and builds a retrieval corpus.  Every public function takes and
returns Spark DataFrames; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
