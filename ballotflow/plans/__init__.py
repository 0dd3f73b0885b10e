"""User-facing reports, each a DataFrame function over the raw ballot rows."""
