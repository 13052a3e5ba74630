"""The shop's batch jobs, from loading raw feeds to building Gold reports."""
