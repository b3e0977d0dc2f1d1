"""Multi-step DataFrame operators shared by the jobs (joins, reshape, quality, series, graphs)."""
