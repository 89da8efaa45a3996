"""Runtime utilities for all jobs: session setup, shared storage, size checks, partitioning and concurrent actions."""
