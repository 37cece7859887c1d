"""Customer-retention analytics on Spark.

Validates and cleans customer extracts, derives features, scores customers with a
stored calibrated model, measures scores with tie-aware ranking metrics, picks the
campaign cut-off that maximises profit, explains scores, audits fairness and
detects drift. Every operator takes and returns Spark DataFrames.
"""

__all__ = ["session", "preset"]
