"""Readers, the ad-log schema and sinks."""
