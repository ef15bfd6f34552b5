"""Model training, scoring and evaluation. All passes over customer data run in Spark."""
