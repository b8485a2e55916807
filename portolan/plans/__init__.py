"""The analyses, each a DataFrame transformation plus an entry point over stored tables."""
