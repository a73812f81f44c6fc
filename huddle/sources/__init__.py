"""Readers for the raw feeds and the season-partitioned lake."""
