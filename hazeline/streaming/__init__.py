"""Structured Streaming jobs on the live weather and AQI feeds.

Each job keeps its checkpoint and tables in one folder. ``writer`` returns the stream writer to
start with any trigger, and ``result`` reads the output written so far. Every job resumes from its
folder after a restart, without losing or duplicating rows.
"""
