"""DataFrame-to-DataFrame operators over holdings, feeds and raw tables."""
