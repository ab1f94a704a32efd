"""Machine learning models trained on the listening history."""
