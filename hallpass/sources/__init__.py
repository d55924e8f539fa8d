"""Readers for the domain tables and the stored video-server replies."""
