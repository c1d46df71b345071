"""Reading warehouse tables with their schemas checked, and ingest-side cleaning."""
