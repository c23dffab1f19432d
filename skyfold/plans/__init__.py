"""End-to-end jobs over a folder of landing tables, and their durable outputs."""
