"""End-to-end plans: rendered sections, digests, the outbox and backfills."""
