"""Election-results analytics on Spark.

The package turns raw turnout, candidate-vote, crime and job-seeker deliveries
into a star-schema warehouse, derives per-station feature marts and runs
correlation, classification and clustering on them. Every step is a function
from DataFrames to DataFrames, so one city and a whole country run the same
plan.
"""

__version__ = "0.1.0"
