"""Feature preprocessing, demand models and hyperparameter tuning."""
