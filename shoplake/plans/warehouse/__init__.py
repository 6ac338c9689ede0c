"""Refresh jobs, summaries, SQL queries and audits for the five warehouse tables."""
