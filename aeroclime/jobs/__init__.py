"""Idempotent batch jobs that read and write folders. Rerunning an interrupted job produces the same output."""
