"""Multi-job pipelines that pass data between jobs through persisted outputs."""
