"""Declared schemas, readers of site tables and write-once stores."""
