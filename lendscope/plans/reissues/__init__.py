"""Incremental table updates and change detection for reissued state files."""
