"""Readers for the warehouse tables and the Bronze inputs, and the table writer."""
