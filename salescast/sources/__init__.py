"""Readers for the input tables: the raw feed, the typed export, the catalog and the stores."""
