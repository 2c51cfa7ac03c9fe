"""MLlib models for probability of default: per source (level 0) and across sources (level 1)."""
