"""Readers for the position log and the text line tables, and result sinks."""
