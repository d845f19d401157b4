"""The weekly management report, its components and historical backfills."""
