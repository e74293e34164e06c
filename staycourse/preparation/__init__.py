"""Transform raw extracts and the click log into one validated, pseudonymised row per registration."""
