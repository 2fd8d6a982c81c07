"""Models trained on the loans to impute missing values and flag anomalies for review."""
