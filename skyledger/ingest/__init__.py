"""Ingestion: plan requests and parse archive responses and city files into typed rows."""
