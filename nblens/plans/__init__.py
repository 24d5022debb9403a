"""Multi-step batch plans: full refresh, incremental trends, score upserts and publishing."""
