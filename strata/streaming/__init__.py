"""Structured Streaming versions of the loads: incremental silver and gold, continuous
bronze landing, and hourly arrival monitoring. Progress lives in each query's
checkpoint; every sink is idempotent per micro-batch, so a restart neither loses nor
repeats data."""
