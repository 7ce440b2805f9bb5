"""Multi-step batch jobs that publish tables. Each job is safe to rerun after an interruption."""
