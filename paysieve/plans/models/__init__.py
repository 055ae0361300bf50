"""Machine learning models trained on clean payments and events."""
