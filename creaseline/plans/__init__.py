"""Multi-stage jobs: the backfill, the warehouse build and the weekly refresh."""
