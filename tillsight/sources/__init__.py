"""Readers: landing files, CSV folders, the fact table and report snapshots."""
