"""Whole dataflows: archive to report, star schema, merges, incremental refresh, exports."""
