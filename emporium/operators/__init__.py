"""DataFrame-to-DataFrame steps: bronze typing, cleansing, integrity, facts, marts,
quality checks, serving pages and dashboard reports."""
