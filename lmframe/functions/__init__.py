"""Column-level helpers: prompts, text rules, JSON schema checks and vectors."""
