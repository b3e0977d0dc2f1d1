"""Incremental jobs: raw deliveries read as file streams, masters kept current batch by batch."""
