"""An idempotent music-listening data warehouse on Spark: ingest, normalize, refresh, report."""

__version__ = "0.1.0"
