"""Composed jobs: loads with their writes, and one function per report taking (spark, feed_root)."""
