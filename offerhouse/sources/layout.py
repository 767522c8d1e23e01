"""Warehouse directory layout. Each directory is a separate table store."""

HISTORY = "raw/history"
POSTAL = "raw/postal"
CURRENT = "live/current_offers"
LIVE_METRIC = "live/metric"
LIVE_OFFERS = "live/offers"
LIVE_REGION_COUNTS = "live/region_counts"
RUN_PROGRESS = "live/run_progress"
DEV, PROD = "dev", "prod"
TARGETS = (DEV, PROD)

# Subdirectory of prod with the manifests that external readers use to locate its models.
PUBLISHED = "published"
