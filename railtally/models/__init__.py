"""The warehouse's bronze, silver and gold tables, defined as lazy DataFrame transformations."""
