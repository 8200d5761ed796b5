"""Read-only reports on deliveries, raw rows and the staged history."""
