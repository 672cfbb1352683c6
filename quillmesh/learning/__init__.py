"""Feature engineering, classifiers and hyperparameter tuning built on Spark ML."""
