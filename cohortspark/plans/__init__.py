"""End-to-end jobs over one site's tables, each taking (spark, site_dir)."""
