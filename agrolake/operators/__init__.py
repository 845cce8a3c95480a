"""Reusable DataFrame operators: row rules, checks, audits, dedup, KPIs, graphs."""
