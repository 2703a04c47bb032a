"""End-to-end batch jobs, which connect sources, operators and stored results."""
