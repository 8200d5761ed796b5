"""Jobs that write to the warehouse: ingestion, staging, marts, the quality-gated build and repairs."""
