"""Destinations: the versioned table store and report files."""
