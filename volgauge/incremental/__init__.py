"""Incremental tables that apply inserts, updates and deletes without a full rebuild."""
