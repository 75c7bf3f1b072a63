"""Readers and explicit schemas for all job inputs."""
