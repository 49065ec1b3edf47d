"""Machine learning models trained on the movement history."""
