"""The append-only history of raw offers: storage, table maintenance, and version tracking."""
