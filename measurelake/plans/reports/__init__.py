"""Pollution levels by day, area and limit."""
