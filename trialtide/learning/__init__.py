"""Model training with Spark ML, plus DataFrame implementations of algorithms it does not provide."""
