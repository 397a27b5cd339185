"""Runnable jobs of (spark, tables_dir) and the reference SQL that states what they return."""
