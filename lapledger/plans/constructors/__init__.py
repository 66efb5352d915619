"""Constructor tables, the season feature panel, its incremental refresh and reports on past champions."""
