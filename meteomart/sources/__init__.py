"""Reading landed payloads and reading or writing the warehouse tables."""
