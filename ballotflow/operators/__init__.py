"""Reusable relational steps: tallies, the fused runoff plan, ranking, de-duplication."""
