"""Carts, bookings, cancellations and stays."""
