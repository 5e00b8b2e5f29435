"""Readers and writers for survey inputs, export folders, clean CSV, wave tables and the model."""
