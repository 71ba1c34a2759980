"""Writers for warehouse tables and their data lake copies."""
