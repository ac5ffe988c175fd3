"""claimwatch: claims-fraud analytics on Spark.

Parse, validate and enrich streams of healthcare-claim messages into a warehouse fact table
and a dead-letter table, answer investigator queries over an operational store, monitor data
quality, train and evaluate a class-balanced random forest, score claims in batch or as they
arrive, and decide with distribution-drift tests when to retrain.

Every operator is a DataFrame-to-DataFrame function; jobs in ``claimwatch.plans`` and
``claimwatch.streaming`` compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
