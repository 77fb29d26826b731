"""Feed definitions, load orchestration, and maintenance jobs for the target tables."""
