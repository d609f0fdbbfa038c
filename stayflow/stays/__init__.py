"""Occupancy, revenue, demand and rating trends, with bookings deduplicated by ID."""
