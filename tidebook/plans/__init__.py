"""Jobs that build and maintain the landing, bronze, silver and gold tables."""
