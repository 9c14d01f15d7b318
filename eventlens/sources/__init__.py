"""Readers for the event tables and the raw landing text, plus result sinks."""
