"""Readers: shop tables, text lines, headerless CSV click tables and Kafka topics."""
