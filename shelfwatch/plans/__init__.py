"""Report plans: derived tables and reports over crawl tables and a period."""
