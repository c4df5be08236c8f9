"""Card-payment fraud detection on Spark: ingest, flag, train, score and monitor."""

__version__ = "0.1.0"
