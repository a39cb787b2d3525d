"""The end-to-end jobs that a scheduler calls: load, refresh, backfill and publish."""
