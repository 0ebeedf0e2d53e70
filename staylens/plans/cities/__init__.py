"""Searches, bookings and stays per destination city."""
