"""Customer analytics for online shops on Apache Spark: enrichment, churn and segmentation."""

__version__ = "0.1.0"
