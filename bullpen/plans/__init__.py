"""The project's models, metrics, reports, checks and build jobs."""
