"""Tables in and out: input tables, bronze JSON, silver and gold storage,
publishing and the shared work folder."""
