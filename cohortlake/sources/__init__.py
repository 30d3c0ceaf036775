"""Readers for raw source data: API responses, attendance marks, webhook deliveries and files."""
