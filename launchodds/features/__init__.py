"""Feature engineering: transform the raw catalogue into the feature table used by models and profiles."""
