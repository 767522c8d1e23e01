"""End-to-end jobs: building a target, publishing it, and running the daily refresh."""
