"""Training and validation of success classifiers: folds, preprocessing, three model families, tuning and stacking."""
