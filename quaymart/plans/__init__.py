"""The batch jobs: extraction, loading, run control and the published reports."""
