"""Load, update and inspect the two lookup stores."""
