"""Preparing text corpora for training: sharding, token counts, filters, near copies, scoring and secret scans."""
