"""Reusable DataFrame operators: profiles, quantile buckets and relational helpers."""
