"""Sales reports: calendar rollups, pricing and market basket analysis."""
