"""Column expressions for payloads, keys, lookup verdicts and timestamps."""
