"""Runnable jobs of (spark, source_dir) and the pipelines built from them."""
