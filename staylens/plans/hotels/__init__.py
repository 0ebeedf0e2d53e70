"""Reports on hotels and visitor navigation between them."""
