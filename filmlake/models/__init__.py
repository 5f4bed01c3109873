"""Training, inspection and persistence of the recommendation, prediction and clustering models."""
