"""Declared schemas, typed reads, snapshots and id assignment."""
