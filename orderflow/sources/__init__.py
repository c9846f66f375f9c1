"""Scans of the delivered tables and file listings, and the partitioned store."""
